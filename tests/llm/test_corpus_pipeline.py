"""The pipeline as a whole, on made-up documents and labels."""

import corpus_pipeline


def write_tables(frame, spark, texts, folder):
    docs = frame(texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int("|" not in (t or "|")), 0) for k, t in enumerate(texts, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_effect(frame, spark, prose, tmp_path):
    good = [prose(k, 120) for k in range(40)]
    bad = [prose(k + 500, 120).replace(" ", " | ") for k in range(10)]
    secret = f"{prose(77, 120)} password = hunter2xyz"
    texts = [*good, good[0], good[1] + " one more", *bad, secret, None, "", "123 456"]
    write_tables(frame, spark, texts, tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & set(range(1, 41))) >= 38 and not kept & {41, 42} and not kept & set(range(54, 57))
    assert not kept & set(range(43, 53)) and sum(r.length for r in rows) > 0


def test_empty_tables(frame, spark, tmp_path):
    write_tables(frame, spark, [], tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
