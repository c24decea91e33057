"""Ranked search for texts by their terms, with the Best Position Algorithm.

One pass over the documents keeps how often each of them holds the asked
terms; their impacts (rounded BM25) follow from counts over all documents.
Every task then searches its own documents, so no list of a frequent term is
gathered in one place. Per term it has an impact list, highest first. It reads
the lists side by side, and fetches every document that it meets from all lists
at once (direct access). Those fetches also tell positions further down the
lists. A list's best position is the last one above which all are seen, and
no unseen document can score more than the sum of the impacts there. Reading
stops when that sum is strictly below the kth score, since equal scores are
still ordered by document. The best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import text_function
from shelfcast.llm.sums import array_sum
from shelfcast.session import stored

ITEMS = 5000  # items searched together; more are taken in turns
ENTRIES = 2_000_000  # counts of one search: more documents are searched in parts
# ASCII letters in lower case, digits, and everything beyond ASCII stay; the rest ends a term
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(LETTERS).split()


def count_terms(place: dict[bytes, int]) -> Callable[[list[str]], dict[str, list]]:
    """Per text: its number of terms, and which known terms it holds how often."""

    def count(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"n": [], "terms": [], "times": []}
        for text in texts:
            found = Counter(words := terms_of(text))
            known = list(place.keys() & found.keys())
            out["n"].append(len(words))
            out["terms"].append([place[w] for w in known])
            out["times"].append([found[w] for w in known])
        return out

    return count


class Statistics(NamedTuple):
    documents: int  # with a term
    length: int  # of all documents, in terms
    weights: np.ndarray  # per term

    def impacts(self, n: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of ``n`` terms that holds it so many times."""
        m = 50 + (50 * n * self.documents) // max(self.length, 1)
        return self.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * m))


def corpus_statistics(counts: DataFrame, terms: int) -> Statistics:
    def add(batch: pa.RecordBatch) -> np.ndarray:
        n = batch.column("n").to_numpy()
        held = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        return np.concatenate([[np.count_nonzero(n), n.sum()], held]).astype(np.int64)

    documents, length, *held = array_sum(counts.select("n", "terms"), add, terms + 2, np.int64).tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held]
    return Statistics(documents, length, np.array(weights, dtype=np.int64))


class Best(NamedTuple):
    """The k best documents so far, best first."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        good = scores >= max(1, self.least(k))
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:k]
        return Best(scores[order], ids[order])

    def least(self, k: int) -> int:
        """The kth score, 0 while there are fewer documents."""
        return int(self.scores[-1]) if len(self.scores) == k else 0


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ImpactLists:
    """The documents of one part: what each holds, and per term the impacts from highest to lowest."""

    def __init__(self, ids: np.ndarray, held: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.held, self.terms, self.impacts = ids, held, terms, impacts
        self.first = np.cumsum(held) - held  # entries of a document start here
        self.owner = np.repeat(np.arange(len(ids)), held)
        self.order = np.lexsort((-impacts, terms))  # entries list by list
        self.begin = np.searchsorted(terms[self.order], np.arange(vocabulary + 1))
        self.position = np.empty(len(terms), dtype=np.int64)
        self.position[self.order] = np.arange(len(terms))
        self.slot = np.full(vocabulary, -1)

    def search(self, asked: np.ndarray, best: Best, k: int) -> Best:
        begin, end = self.begin[asked], self.begin[asked + 1]
        begin, end, asked = begin[end > begin], end[end > begin], asked[end > begin]
        slot, fetched = self.slot, np.zeros(len(self.ids), dtype=bool)
        slot[asked] = np.arange(len(asked))
        room = end - begin + 1  # the place after a list's end stays unseen
        shift, seen = np.cumsum(room) - room, np.zeros(room.sum(), dtype=bool)
        reached, depth, step = np.zeros(len(asked), dtype=np.int64), 0, max(k // 4, 4)
        while len(asked):
            low, high = np.minimum(begin + depth, end), np.minimum(begin + depth + step, end)
            met = self.owner[self.order[ranges(low, high - low)]]
            new = np.unique(met[~fetched[met]])
            depth, step = depth + step, 2 * step
            if len(new):
                fetched[new] = True
                entries = ranges(self.first[new], self.held[new])
                lists = slot[self.terms[entries]]
                own = lists >= 0
                scores = np.add.reduceat(np.where(own, self.impacts[entries], 0), np.cumsum(self.held[new]) - self.held[new])
                seen[shift[lists[own]] + self.position[entries[own]] - begin[lists[own]]] = True
                best = best.with_more(scores, self.ids[new], k)
            for j, at in enumerate(reached):
                reached[j] = at + seen[shift[j] + at : shift[j] + room[j]].argmin()
            unfinished = reached < end - begin
            last = self.order[begin[unfinished] + np.maximum(reached[unfinished] - 1, 0)]
            bound = int(self.impacts[last].sum())
            if not unfinished.any() or bound < best.least(k):
                break
        slot[asked] = -1
        return best


def search_parts(
    items: list[np.ndarray], statistics: Statistics, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best documents of a task for each item."""

    def lists(batches: list[pa.RecordBatch]) -> ImpactLists:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, n, held = (table[name].to_numpy() for name in ("id", "n", "held"))
        terms, times = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]).astype(np.int64) for name in ("terms", "times"))
        return ImpactLists(ids, held, terms, statistics.impacts(np.repeat(n, held), terms, times), len(statistics.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        found = [Best(none, none)] * len(items)
        waiting, entries = [], 0
        for batch in batches:
            waiting.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries > ENTRIES:
                part, waiting, entries = lists(waiting), [], 0
                found = [part.search(asked, best, k) for asked, best in zip(items, found)]
        if entries:
            part = lists(waiting)
            found = [part.search(asked, best, k) for asked, best in zip(items, found)]
        yield pa.RecordBatch.from_pydict({
            "item": np.repeat(np.arange(len(items), dtype=np.int32), [len(b.ids) for b in found]),
            "id": np.concatenate([none, *[b.ids for b in found]]),
            "score": np.concatenate([none, *[b.scores for b in found]]),
        })

    return run


def best_of(found: DataFrame, group: list[str], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def search_items(docs: DataFrame, texts: list[str], k: int, key: str, text: str) -> DataFrame:
    """(item, id, score, rank) for the items numbered as in ``texts``."""
    asked = [set(terms_of(t)) for t in texts]
    place = {w: i for i, w in enumerate(sorted(set().union(*asked)))}
    count = text_function(count_terms(place), "n long, terms array<int>, times array<int>")
    counts = docs.select(F.col(key).cast("long").alias("id"), count(docs[text]).alias("_found")).select("id", "_found.*")
    counts = stored(counts, "term-counts")
    statistics = corpus_statistics(counts, len(place))
    numbers = [np.array(sorted(place[w] for w in words), dtype=np.int64) for words in asked]
    held = counts.filter(F.size("terms") > 0).select("id", "n", "terms", "times", F.size("terms").cast("long").alias("held"))
    found = held.mapInArrow(search_parts(numbers, statistics, k), "item int, id long, score long")
    groups = math.isqrt(counts.rdd.getNumPartitions()) + 1
    some = best_of(found.withColumn("_part", F.spark_partition_id() % groups), ["item", "_part"], k)
    return best_of(some.drop("rank", "_part"), ["item"], k)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each item: (item key, rank, document key, score); ``key`` must be a whole number.

    Only scores above 0 count, and equal ones are ordered by document. An item
    in several rows asks for the terms of all of them. Items without terms,
    with NULL text, or with terms that no document holds, get no rows.
    Documents in repeated rows are ranked once for each row.
    """
    asked = items.groupBy(F.col(item_key).alias("_item")).agg(F.collect_set(item_text).alias("texts"))
    turns = max(1, -(-asked.count() // ITEMS))
    out = None
    for turn in range(turns):
        rows = asked.filter(F.pmod(F.xxhash64("_item"), F.lit(turns)) == turn).collect()
        kind = items.schema[item_key].dataType.simpleString()
        names = docs.sparkSession.createDataFrame([(i, r["_item"]) for i, r in enumerate(rows)], f"item int, _item {kind}")
        found = search_items(docs, [" ".join(r["texts"]) for r in rows], k, key, text).join(F.broadcast(names), "item")
        found = found.select(F.col("_item").alias(item_key), "rank", F.col("id").alias(key), "score")
        out = found if out is None else out.union(found)
    return out
