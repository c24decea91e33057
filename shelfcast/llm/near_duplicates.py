"""Near-duplicate documents: equal or similar sets of word shingles, linked into groups.

Texts with the same shingle set form one class and only one text of a class
goes on. One-permutation hashing cuts the hash range into bins and keeps each
bin's smallest shingle; empty bins borrow from a bin drawn for them (optimal
densification). Bands of bins name buckets. In a bucket every member is
compared with one hub only, so a group of n near copies makes n candidate
pairs, not n squared. Members that still share a bucket with another group are
then joined on their rarest shingles: sets that are similar enough must share
one of those, so no link between groups is missed, and members of one group are
not compared with each other again.
Every candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.documents import text_function, with_keys
from shelfcast.session import checkpoint_dir

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
SKETCH = "n_shingles long, set_a long, set_b long, bands array<long>"


@lru_cache(maxsize=8)
def odd_powers(n: int) -> np.ndarray:
    return np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(n)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle.

    ASCII letters are lower-cased and words end at ASCII blanks only.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    return np.unique(mix(sum(hashed[k : k + n] * m for k, m in enumerate(odd_powers(size)))))


@lru_cache(maxsize=1)
def bin_edges_and_donors() -> tuple[np.ndarray, np.ndarray]:
    edges = np.array([(k << 64) // BINS for k in range(BINS)], dtype=np.uint64)
    rng = np.random.default_rng(11)
    return edges, np.array([[k, *rng.permutation(np.delete(np.arange(BINS), k))] for k in range(BINS)])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of the densified one-permutation sketch."""
    edges, donors = bin_edges_and_donors()
    first = np.searchsorted(shingles, edges)
    filled = first < np.append(first[1:], len(shingles))
    source = np.arange(BINS) if filled.all() else donors[np.arange(BINS), filled[donors].argmax(1)]
    smallest = shingles[first[source]].reshape(BANDS, ROWS)
    return mix((smallest * odd_powers(ROWS)).sum(1, dtype=np.uint64) + odd_powers(BANDS))


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums that together name a shingle set."""
    sums = shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)
    return int(sums[0].astype(np.int64)), int(sums[1].astype(np.int64))


def sketch_texts(size: int) -> Callable[[list[str]], dict[str, list]]:
    def sketch(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"n_shingles": [], "set_a": [], "set_b": [], "bands": []}
        for text in texts:
            s = shingle_set(text, size)
            out["n_shingles"].append(len(s))
            a, b = set_digest(s)
            out["set_a"].append(a)
            out["set_b"].append(b)
            out["bands"].append(band_keys(s).astype(np.int64) if len(s) else np.zeros(0, dtype=np.int64))
        return out

    return sketch


def list_shingles(size: int) -> Callable[[list[str]], dict[str, list]]:
    def listed(texts: list[str]) -> dict[str, list]:
        sets = [shingle_set(t, size) for t in texts]
        a, b = zip(*map(set_digest, sets)) if sets else ((), ())
        return {"shingles": [s.astype(np.int64) for s in sets], "set_a": a, "set_b": b}

    return listed


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node reachable.

    Alternating large and small stars: neighbours are re-linked to the
    smallest known node until only stars remain. No group is gathered in one
    place; each step is stored.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u != v")
        links = small.union(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


class Similarity(NamedTuple):
    words: int  # words per shingle
    percent: int  # least size of the intersection in percent of the union


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    shared = pairs.join(right, "b").join(left, "a").select(
        "a", "b", F.size(F.array_intersect("_a", "_b")).alias("both"), (F.size("_a") + F.size("_b")).alias("sizes")
    )
    return shared.filter(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b")


def candidates(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs of a hub and another member of its bucket, if their set sizes allow the similarity."""
    hubs = hubs.select("bucket", F.col("hub.id").alias("hub_id"), F.col("hub.n").alias("hub_n"))
    met = members.join(hubs, "bucket").filter(
        (F.col("id") != F.col("hub_id")) & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
    )
    return met.select(F.least("id", "hub_id").alias("a"), F.greatest("id", "hub_id").alias("b")).distinct()


def rare_entries(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set that a similar set could share first, going from rare to frequent ones.

    ``sets``: id, root, shingles. Returns shingle, id, root, size of the set,
    and how many of its shingles are not rarer than this one. Shingles of a
    single set come first in that order, are never shared and are left out.
    """
    each = sets.select("id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often")).filter("often > 1")
    rarest_last = Window.partitionBy("id").orderBy(F.desc("often"), F.desc("shingle"))
    left = each.join(often, "shingle").withColumn("left", F.row_number().over(rarest_last))
    return left.filter(100 * F.col("left") >= percent * F.col("n")).select("shingle", "id", "root", "n", "left")


def pairs_across(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups (``root``) that may be similar enough; none that are is missing.

    Two sets share at most as many shingles as either has left from their first
    common one on. Per shingle, the sets of its largest group meet only those of
    other groups.
    """
    entries = rare_entries(sets, percent).checkpoint()
    groups = entries.groupBy("shingle", "root").agg(F.count("*").alias("size"))
    largest = groups.groupBy("shingle").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("groups"))
    entries = entries.join(largest.filter("groups > 1").drop("groups"), "shingle").checkpoint()
    others = entries.filter("root != main").select("shingle", *[F.col(c).alias(f"o_{c}") for c in ("id", "root", "n", "left")])
    apart = (F.col("root") != F.col("o_root")) & (
        (100 + percent) * F.least("left", "o_left") >= percent * (F.col("n") + F.col("o_n"))
    )
    return others.join(entries, "shingle").filter(apart).select(F.least("id", "o_id").alias("a"), F.greatest("id", "o_id").alias("b")).distinct()


def link_classes(classes: DataFrame, docs: DataFrame, like: Similarity, key: str, text: str) -> DataFrame | None:
    """(node, root) of the classes that are linked to others; None if no two share a bucket.

    ``classes``: id, n, bands, and the document (``class``, ``set_a``,
    ``set_b``) that has the text. The hub of a bucket is its most central
    member, the one that meets most others over all buckets: the original of
    a group of copies is closer to each than they are to one another.
    """
    member = classes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = member.join(shared, "bucket").checkpoint()
    if members.isEmpty():
        return None
    central = members.groupBy("id").agg(F.sum("size").alias("met")).checkpoint()
    members = members.join(central, "id").withColumn("rank", F.struct("met", -F.col("id"))).drop("met").checkpoint()
    which = ["class", "set_a", "set_b"]
    wanted = classes.select("id", *which).join(central.select("id"), "id").checkpoint()
    texts = docs.select(F.col(key).alias("class"), F.col(text).alias("_text"))
    shingles = text_function(list_shingles(like.words), "shingles array<long>, set_a long, set_b long")
    listed = with_keys(texts, wanted.select("class").distinct().checkpoint(), "class").select(
        "class", shingles("_text").alias("_found")
    )
    sets = listed.select("class", "_found.*").dropDuplicates(which).join(wanted, which).select("id", "shingles").checkpoint()

    hubs = members.groupBy("bucket").agg(F.max_by(F.struct("id", "n"), "rank").alias("hub"))
    links = confirmed(candidates(members, hubs, like.percent), sets, like.percent).checkpoint()
    roots = connected(links).withColumnRenamed("node", "id")
    grouped = members.select("id", "bucket").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).checkpoint()
    split = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    open_ = grouped.join(split, "bucket", "left_semi").select("id", "root").distinct().checkpoint()
    more = confirmed(pairs_across(sets.join(open_, "id"), like.percent), sets, like.percent).checkpoint()
    return roots if more.isEmpty() else connected(links.union(more)).withColumnRenamed("node", "id")


SAME = ["set_a", "set_b", "n_shingles"]  # equal for texts with the same shingle set


def grouped_rows(docs: DataFrame, like: Similarity, key: str, text: str) -> DataFrame:
    """Per row: id, its shingle set's digest, the smallest key of its group, and whether its set stands for the group.

    A key may come with several texts; each is linked by itself.
    """
    checkpoint_dir(docs.sparkSession)
    sketch = text_function(sketch_texts(like.words), SKETCH)
    sketched = docs.select(F.col(key).alias("id"), sketch(docs[text]).alias("_found")).select("id", "_found.*")
    sketched = sketched.checkpoint()
    classes = (
        sketched.filter("n_shingles > 0")
        .groupBy(*SAME)
        .agg(F.min("id").alias("class"), F.min_by("bands", "id").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    nodes = classes.select(F.col("node").alias("id"), F.col("n_shingles").alias("n"), "bands", "class", "set_a", "set_b")
    roots = link_classes(nodes, docs, like, key, text)
    of_class = classes.select(*SAME, "class", F.struct("class", "set_a", "set_b").alias("first"))
    if roots is not None:
        linked = classes.join(roots.withColumnRenamed("id", "node"), "node").select(
            *SAME, "root", F.struct("class", "set_a", "set_b").alias("own")
        ).checkpoint()
        firsts = linked.groupBy("root").agg(F.min("own").alias("group_first"))
        linked = linked.join(firsts, "root").select(*SAME, "group_first")
        of_class = of_class.join(linked, SAME, "left").withColumn("first", F.coalesce("group_first", "first"))
    found = sketched.select("id", *SAME).join(of_class.select(*SAME, "first"), SAME, "left")
    stands = (F.col("first.set_a") == F.col("set_a")) & (F.col("first.set_b") == F.col("set_b"))
    component = F.coalesce("first.class", "id")
    return found.select(
        "id", *SAME, component.alias("component_id"), ((component == F.col("id")) & F.coalesce(stands, F.lit(True))).alias("stands")
    )


def near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(5, 80), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: its set size, the smallest key of its group, and whether it is that one.

    Documents without words are linked with nothing. Repeated rows of a key
    get one answer each.
    """
    return grouped_rows(docs, like, key, text).select(
        F.col("id").alias(key), "n_shingles", "component_id", F.col("stands").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(5, 80), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of each group, one with the smallest key, with its columns unchanged.

    Rows that repeat a key are told apart by their texts: of equal ones a
    single row stays, and a copy does not take another text of its key along.
    """
    rows = grouped_rows(docs, like, key, text).checkpoint()
    repeated = rows.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("id").alias(key)).checkpoint()
    extra = rows.filter(~F.col("stands")).select(F.col("id").alias(key)).distinct()
    if repeated.isEmpty():
        return with_keys(docs, extra.checkpoint(), key, "left_anti")
    single = with_keys(docs, extra.union(repeated).distinct().checkpoint(), key, "left_anti")
    sketch = text_function(sketch_texts(like.words), SKETCH)
    several = with_keys(docs, repeated, key).select(F.struct(*docs.columns).alias("_row"), sketch(F.col(text)).alias("_set"))
    several = several.select("_row", F.col(f"_row.`{key}`").alias("id"), *[F.col(f"_set.{c}").alias(c) for c in SAME])
    stay = rows.filter("stands").select("id", *SAME).distinct()
    one = several.dropDuplicates(["id", *SAME]).join(stay, ["id", *SAME], "left_semi")
    return single.select(*docs.columns).union(one.select("_row.*"))
