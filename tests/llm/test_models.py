"""Classifiers on made-up documents: they must hold on rows that they never saw."""

import numpy as np
from pyspark.sql import functions as F
from shelfcast.llm import language, quality, toxicity


def test_languages_are_told_apart_on_held_out_texts(frame, prose, spark):
    texts = [prose(k, 60) if k % 2 else prose(k, 60, ("gra", "lich", "ung", "sch", "ö", "keit")) for k in range(80)]
    docs = frame([*texts, None, "123"]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    model = language.fit_languages(docs, F.col("doc_id") <= 50)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert all(found[k] == ("aa" if k % 2 == 0 else "bb") for k in range(51, 81))
    assert found[81] == found[82] == "und"
    assert language.fit_languages(frame([]), F.lit(True)) is None


def test_quality_counts_and_verdicts(frame, prose, spark):
    texts = [prose(k) if k % 5 else prose(k).replace(" ", " | ") for k in range(100)]
    docs = frame([*texts, None, "a b c a b c", "x\nx \nx\n\n\n"])
    labels = docs.select("doc_id", ((F.col("doc_id") - 1) % 5 != 0).cast("int").alias("quality")).filter("doc_id <= 60")
    found = {r.doc_id: r for r in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(found[k].kept == ((k - 1) % 5 != 0) for k in range(61, 101))
    assert found[102].n_repeat_words == 6 and found[103].n_dup_lines == 1 and found[103].n_words == 3
    assert found[101].n_words == 0 and found[101].base_failed


def test_the_quality_threshold_counts_every_labelled_document(frame, prose, monkeypatch):
    taken, calibrate = [], quality.calibrate

    def watched(scores, good, bad, keep):
        taken.append((good.sum(), bad.sum()))
        return calibrate(scores, good, bad, keep)

    monkeypatch.setattr(quality, "calibrate", watched)
    few = [prose(k, 60) for k in range(50)]
    docs = frame([few[k % 50] + str(k) for k in range(9000)])
    labels = docs.select("doc_id", (F.col("doc_id") % 9 != 0).cast("int").alias("quality"))
    assert quality.fit_quality(docs, labels) is not None
    assert taken == [(8000, 1000)]


def test_toxic_words_are_found_with_inserted_characters(prose, frame):
    insults = ("stinkhead", "blockbrain", "muckface")  # made up for the test
    texts = [f"{prose(k)} you {insults[k % 3]} {prose(k + 999, 30)} {insults[k % 2]}" if k % 3 == 0 else prose(k) for k in range(240)]
    docs = frame([*texts, None])
    labels = docs.select("doc_id", ((F.col("doc_id") - 1) % 3 == 0).cast("int").alias("toxic")).filter("doc_id <= 180")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = [found[k].predicted == ((k - 1) % 3 == 0) for k in range(181, 241)]
    assert sum(right) >= 0.95 * len(right) and 0 <= found[241].score <= 1
    clean = model.margins([prose(k) for k in range(900, 920)])
    changed = np.concatenate(model.margins(["stinkh3ead", "stink-head", "bl0ckbrain"]))
    assert changed.min() > np.quantile(np.concatenate(clean), 0.95)


def test_rare_toxic_documents_are_kept_in_a_small_sample(prose, frame):
    toxic = F.col("doc_id") % 40 == 0
    insults = "stinkhead, you blockbrain and muckface"  # made up for the test
    texts = [f"{prose(k, 40)} {insults} {prose(k + 5000, 20)}" if k % 40 == 0 else prose(k, 60) for k in range(1, 1601)]
    docs = frame(texts)
    labels = docs.select("doc_id", toxic.cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") <= 1200, rows=120)
    found = toxicity.score_toxicity(docs.filter("doc_id > 1200"), model).filter("predicted = 1")
    assert {r.doc_id for r in found.collect()} == set(range(1240, 1601, 40))


def test_a_rare_language_late_in_long_texts_is_learned(frame, prose):
    other = ("gra", "lich", "ung", "sch", "ö", "keit")
    texts = [prose(k, 60, other) if k % 50 == 0 else prose(k, 60) for k in range(400)]
    docs = frame(texts).withColumn("lang", F.when((F.col("doc_id") - 1) % 50 == 0, "aa").otherwise("bb"))
    model = language.fit_languages(docs, F.lit(True), rows=60)
    new = frame([prose(k, 60, other) for k in range(900, 910)])
    assert {r.lang_pred for r in language.identify_languages(new, model).collect()} == {"aa"}
    assert language.identify_languages(frame([]), model).count() == 0
