"""Document fingerprints that tell how far two versions of a text differ.

A fingerprint is an invertible Bloom lookup sketch of the text's paragraphs
(long ones in blocks): each paragraph digest is added to three cells that
hold a count, the XOR of digests and the XOR of their checks. Subtracting two
sketches cancels all shared paragraphs; what is left is peeled cell by cell
and gives back the differing digests. If it does not come apart, both texts
are sketched again with more cells. Texts of many paragraphs are compared in
sections, so the work grows with their length and not with its square. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.session import checkpoint_dir

BLOCK = r"[^\n]{1,400}"
CELLS = 24  # of a stored fingerprint
SIZES = (CELLS, 48, 96, 384)  # cells tried in turn for a comparison
SECTION = 12  # paragraphs (of both texts) that are compared in one sketch; more are compared in sections
MOST_TURNS = 20


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs, in blocks of at most 400 characters."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0)), lambda b: F.xxhash64(b)))


def entry(digest: Column, cells: Column, sign: Column) -> Column:
    """A digest with its check and its three cells, one in each third of the sketch."""
    third = (cells / 3).cast("int")
    place = lambda bits, part: (F.pmod(F.shiftright(digest, bits), third) + part * third).cast("int")
    return F.struct(
        sign.cast("int").alias("n"),
        digest.alias("x"),
        F.xxhash64(digest, F.lit("check")).alias("k"),
        *[place(20 * part, part).alias(name) for part, name in enumerate("abc")],
    )


def cell(n: Column, x: Column, k: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), x.cast("long").alias("x"), k.cast("long").alias("k"))


def added(entries: Column, i: Column, to: Column, sign: int = 1) -> Column:
    """Cell ``i`` after adding (or taking away) the entries that belong to it."""
    return F.aggregate(
        F.filter(entries, lambda e: (e["a"] == i) | (e["b"] == i) | (e["c"] == i)),
        to,
        lambda c, e: cell(c["n"] + e["n"] * sign, c["x"].bitwiseXOR(e["x"]), c["k"].bitwiseXOR(e["k"])),
    )


def sketch(digests: Column, cells: Column) -> Column:
    """Cells (count, XOR of digests, XOR of checks) of a set of digests."""
    entries = F.array(F.transform(digests, lambda d: entry(d, cells, F.lit(1))))
    empty = cell(F.lit(0), F.lit(0), F.lit(0))
    # bound to a lambda variable, so the entries are made once
    return F.transform(entries, lambda e: F.transform(F.sequence(F.lit(0), cells - 1), lambda i: added(e, i, empty)))[0]


def peeled(difference: Column, cells: Column) -> Column:
    """Number of digests recovered from a difference of sketches; NULL if some stay entangled."""

    def turn(state: Column) -> Column:
        pure = F.array_distinct(
            F.transform(
                F.filter(
                    state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["k"] == F.xxhash64(c["x"], F.lit("check")))
                ),
                lambda c: entry(c["x"], cells, c["n"]),
            )
        )
        without = lambda found: F.transform(state["cells"], lambda c, i: added(found, i, cell(c["n"], c["x"], c["k"]), -1))
        return F.transform(
            F.array(pure),
            lambda p: F.struct(
                F.when(F.size(p) > 0, without(p)).otherwise(state["cells"]).alias("cells"),
                (state["found"] + F.size(p)).alias("found"),
                (F.size(p) > 0).alias("going"),
            ),
        )[0]

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_TURNS)),
        start,
        lambda s, _: F.when(s["going"], turn(s)).otherwise(s),
        lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), s["found"]),
    )


def differing(a: Column, b: Column, cells: Column) -> Column:
    """Number of digests in only one of two sets, if sketches of that many cells come apart."""
    difference = F.zip_with(
        sketch(a, cells),
        sketch(b, cells),
        lambda x, y: cell(x["n"] - y["n"], x["x"].bitwiseXOR(y["x"]), x["k"].bitwiseXOR(y["k"])),
    )
    return peeled(difference, cells)


def likeness(a: Column, b: Column) -> Column:
    """Shared share (0 to 1) of two sets of paragraph digests, by subtracting and peeling their sketches."""
    total = F.size(a) + F.size(b)
    sections = F.ceil(total / SECTION).cast("int")
    within = lambda digests, k: F.filter(digests, lambda d: F.pmod(F.shiftright(d, 47), sections) == k)  # bits that choose no cell
    retried = lambda x, y: F.aggregate(
        F.array(*map(F.lit, SIZES)), F.lit(None).cast("int"), lambda known, n: F.coalesce(known, differing(x, y, n))
    )
    counted = lambda x, y: F.size(F.array_except(x, y)) + F.size(F.array_except(y, x))
    # a section that stays entangled is counted directly
    section = lambda x, y: F.coalesce(retried(x, y), counted(x, y))
    apart = F.aggregate(
        F.sequence(F.lit(0), sections - 1), F.lit(0), lambda n, k: n + section(within(a, k), within(b, k))
    )
    return F.when(total == 0, F.lit(1.0)).otherwise(((total - apart) / (total + apart)).cast("double"))


def written(cells: Column) -> Column:
    """A sketch as hexadecimal text of fixed width per cell."""
    return F.array_join(
        F.transform(
            cells, lambda c: F.concat(F.lpad(F.hex(c["n"]), 4, "0"), F.lpad(F.hex(c["x"]), 16, "0"), F.right(F.lpad(F.hex(c["k"]), 16, "0"), F.lit(8)))
        ),
        "",
    )


def neighbours(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, before, room): each key's predecessor in key order (the first one's is the last) and its length.

    Keys are range-partitioned and ordered within partitions; only one row
    per partition takes part in linking the partitions.
    """
    lengths = docs.groupBy(F.col(key).alias("id")).agg(F.max(F.length(F.coalesce(text, F.lit("")))).alias("n"))
    ranged = lengths.repartitionByRange("id").withColumn("part", F.spark_partition_id()).checkpoint()
    last = ranged.groupBy("part").agg(F.max(F.struct("id", "n")).alias("end"))
    over = Window.orderBy("part")
    ends = last.select(
        "part", F.coalesce(F.lag("end").over(over), F.last("end").over(over.rowsBetween(0, Window.unboundedFollowing))).alias("end")
    )
    within = Window.partitionBy("part").orderBy("id")
    linked = ranged.withColumn("previous", F.lag(F.struct("id", "n")).over(within)).join(ends, "part")
    previous = F.coalesce("previous", "end")
    return linked.select(F.col("id"), previous["id"].alias("before"), previous["n"].alias("room"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version, and compare it with that and with the next document.

    The edited text has its last quarter replaced by as much from the start of
    the next document in key order (all of it if that is shorter). NULL texts
    count as empty. Of rows that repeat a key, one serves as the next document.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    start = F.substring(F.col("text"), F.lit(1), F.floor(F.col("room") / 4).cast("int"))
    following = (
        texts.join(neighbours(docs, key, text), "id")
        .select(F.col("before").alias("id"), start.alias("start"), paragraph_digests(F.col("text")).alias("next"))
    )
    if docs.groupBy(key).count().filter("count > 1").limit(1).count():
        following = following.groupBy("id").agg(F.max(F.struct("start", "next")).alias("one")).select("id", "one.*")
    n = F.length("text")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - F.floor(n / 4).cast("int")), F.col("start"))
    sketched = (
        texts.join(following, "id")
        .select("id", n.cast("long").alias("n_chars"), paragraph_digests(F.col("text")).alias("own"), edited.alias("edited"), "next")
        .select("id", "n_chars", "own", "next", F.sha2("edited", 256).alias("edited_sha256"), paragraph_digests(F.col("edited")).alias("new"))
    )
    return sketched.select(
        F.col("id").alias(key),
        "n_chars",
        "edited_sha256",
        written(sketch(F.col("own"), F.lit(CELLS))).alias("fingerprint"),
        written(sketch(F.col("new"), F.lit(CELLS))).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
