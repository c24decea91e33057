"""The text jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    extraction,
    fingerprints,
    language,
    lexical_search,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    quality_scores,
    secrets,
    subwords,
    toxicity,
    whitening,
)
from shelfcast.llm.documents import read_table


# the session setting that holds the secret of the pseudonyms
PSEUDONYM_KEY_CONF = "spark.shelfcast.pseudonymKey"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def with_held_out(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), *[c for c in docs.columns if c != "doc_id"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 2048 ids."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph sketches of every document and an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def pseudonymized_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced.

    Set ``spark.shelfcast.pseudonymKey`` to a secret of your own; without it
    the pseudonyms are consistent but anyone with this code can undo them.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, "shelfcast")
    return pseudonyms.pseudonymize(read_table(spark, tables_dir, "documents"), key)


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return subwords.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, plain and encoded."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_main_text(read_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether to keep it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality.judge_quality(docs, quality.fit_quality(docs, labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels, fold(3) != 1)
    return with_held_out(toxicity.score_toxicity(docs, model), fold(3) == 1)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, near_duplicates.Similarity(words=4, percent=80))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs, fold(5) != 0)
    return with_held_out(language.identify_languages(docs, model), fold(5) == 0)


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality_scores.fit_quality_scores(docs, labels, fold(5) != 0)
    return with_held_out(quality_scores.score_quality(docs, model), fold(5) == 0)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return lexical_search.search_documents(docs, items)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 main directions of all embeddings, with unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
