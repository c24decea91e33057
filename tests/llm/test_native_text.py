"""Fingerprints and pseudonyms against direct computations; personal data here is made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F
from shelfcast.llm import fingerprints, pseudonyms


def blocks(text):
    return set(re.findall(r"[^\n]{1,400}", text))


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_the_shared_share_of_paragraphs(frame, prose):
    texts = [*["\n".join(prose(10 * k + j, 20) for j in range(k + 1)) for k in range(9)], None, "", "é", "\n".join(prose(k, 20) for k in range(60))]
    found = fingerprints.compare_with_edits(frame(texts)).orderBy("doc_id").collect()
    texts = [t or "" for t in texts]
    for k, (row, text) in enumerate(zip(found, texts, strict=True)):
        after = texts[(k + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        assert abs(row.near_edited - jaccard(blocks(text), blocks(edited))) < 1e-9
        assert abs(row.near_next - jaccard(blocks(text), blocks(after))) < 1e-9
    assert found[9].fingerprint == found[10].fingerprint


def test_likeness_of_many_paragraphs_is_exact(spark):
    digests = lambda first: F.transform(F.sequence(first, first + 383), lambda i: F.xxhash64(i))
    rows = spark.range(0, 20_000, 1000).select(fingerprints.likeness(digests(F.col("id")), digests(F.col("id") + 150)).alias("x"))
    assert all(abs(r.x - 234 / 534) < 1e-9 for r in rows.collect())


def test_pseudonyms_keep_format_and_links(frame):
    text = "bob.92@mail.example 10.20.30.40 +1 (293) 555-9179 4111 1111 1111 1111 1984-02-29"
    docs = frame([text, f"again {text}", "300.1.1.1 4111111111111112 1984-02-30", None])
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert rows[2].text == f"again {rows[1].text}" and rows[1].links == rows[2].links and rows[1].n_replaced == 5
    assert not set(text.split()) & set(rows[1].text.split()) - {"+1"}
    assert re.fullmatch(r"[a-z]{3}\.\d\d@mail\.example [\d.]+ \+1 \(\d{3}\) \d{3}-\d{4} (\d{4} ){4}\d{4}-\d\d-\d\d", rows[1].text)
    assert rows[3].text == "300.1.1.1 4111111111111112 1984-02-30" and rows[4].text == ""


def test_phone_numbers_and_dates_of_other_countries(frame):
    forms = {  # made up for the test
        "+49 30 1234567": r"\+49 \d\d \d{7}", "+33 1 23 45 67 89": r"\+33 \d( \d\d){4}", "(415) 555-0134": r"\(4\d\d\) \d{3}-\d{4}",
        "415-555-0134": r"4\d\d-\d{3}-\d{4}", "030 1234567": r"03\d \d{7}", "030/1234567": r"03\d/\d{7}", "01 23 45 67 89": r"01( \d\d){4}",
        "612 34 56 78": r"6\d\d( \d\d){3}", "03.05.1990": r"\d\d\.[01]\d\.\d{4}", "3.5.1990": r"\d\.\d\.\d{4}",
        "25/12/1990": r"\d\d/[01]\d/\d{4}", "12/25/1990": r"[01]\d/(1[3-9]|[23]\d)/\d{4}",
    }
    kept = ["31.02.1990", "13/13/1990", "1.2.3", "12 000 000", "650 000 000"]
    rows = pseudonyms.pseudonymize(frame([f"on {v}, yes" for v in [*forms, *kept]]), "key").orderBy("doc_id").collect()
    for (value, form), row in zip(forms.items(), rows):
        assert re.fullmatch(f"on {form}, yes", row.text) and value not in row.text, (value, row.text)
    assert [r.text for r in rows[len(forms) :]] == [f"on {v}, yes" for v in kept]


def test_permutations_are_one_to_one_and_invertible(spark):
    value = F.lpad(F.col("id").cast("string"), 3, "0")
    new = pseudonyms.permuted(value, "k")
    rows = spark.range(1000).select(value.alias("v"), new.alias("p")).withColumn("back", pseudonyms.permuted(F.col("p"), "k", True))
    assert rows.select("p").distinct().count() == 1000 and rows.filter("v != back").count() == 0
    assert spark.range(365).select(pseudonyms.numbers_permuted(F.col("id"), 365, "k").alias("n")).distinct().filter("n between 0 and 364").count() == 365
