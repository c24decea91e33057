import random

import numpy as np
from pyspark.sql import functions as F
from shelfcast.llm import quality_scores as Q


def labelled(spark, prose, n):
    """Made-up good prose and bad texts (marks after words, or one word over and over)."""
    rng, rows = random.Random(5), []
    for k in range(n):
        text = prose(k, 60)
        if k % 4 == 0:
            text = " ".join(w + rng.choice(("!!", " |", "&&&")) for w in text.split()) if k % 8 else " ".join(text.split()[:2] * 40)
        rows.append((k, text, int(k % 4 != 0)))
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id long, text string, _good string")
    return docs, spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark, prose):
    docs, labels = labelled(spark, prose, 240)
    model = Q.fit_quality_scores(docs, labels, F.col("doc_id") < 160)
    found = {r.doc_id: r for r in Q.score_quality(docs, model).collect()}
    right = [found[k].predicted == int(k % 4 != 0) for k in range(160, 240)]
    assert len(found) == 240 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_and_repeated_rows_get_scores(spark, frame, prose):
    docs, labels = labelled(spark, prose, 80)
    model = Q.fit_quality_scores(docs, labels, F.lit(True))
    odd = frame([None, "", " \n", "a\0b", "é漢😀", "word " * 100_000]).union(frame([prose(1)], 7)).union(frame([prose(1)], 7))
    rows = sorted((r.doc_id, r.score) for r in Q.score_quality(odd, model).collect())
    assert len(rows) == 8 and all(0 <= s <= 1 for _, s in rows)
    assert rows[0][1] == rows[1][1] == rows[2][1] and rows[6] == rows[7]
    assert Q.score_quality(frame([]), model).count() == 0


def test_without_both_labels_there_is_no_model(spark, frame, prose):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    docs = frame([prose(1), prose(2)])
    assert Q.fit_quality_scores(docs, labels, F.lit(True)) is None
    assert {(r.score, r.predicted) for r in Q.score_quality(docs, None).collect()} == {(0.0, 0)}


def test_features_do_not_depend_on_the_batch():
    texts = ["One two, two!", "", "x", "  lead and trail  ", "漢字 漢字"]
    together = Q.token_sets(texts)
    assert all(np.array_equal(a, Q.token_sets([t])[0]) for a, t in zip(together, texts))


def test_coordinate_descent_meets_the_optimality_conditions():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(30, 6, replace=False)) for _ in range(80)]
    good = np.array([r[0] < 4 for r in rows])
    w = Q.hinge_machine(rows, np.ones(Q.BINS), good, np.ones(len(rows)), rounds=2000)

    def loss(v):
        margins = np.array([v[r].sum() / np.sqrt(6) + v[Q.BINS] for r in rows]) * np.where(good, 1, -1)
        return v @ v / 2 + np.maximum(0, 1 - margins).sum()

    for _ in range(200):
        step = np.zeros(Q.BINS + 1)
        step[[*range(30), Q.BINS]] = rng.standard_normal(31) * 0.1
        assert loss(w) <= loss(w + step) + 1e-2
