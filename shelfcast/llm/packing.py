"""Packing tokenized documents into fixed-length training sequences.

Each document becomes token ids closed by an end id; longer ones are cut into
sequence-long pieces. Which piece lengths share a sequence is a cutting-stock
problem over the length histogram (at most one count per possible length, so
it fits the driver at any corpus size). Its configuration linear program is
solved by multiplicative weights, each step pricing the best configuration
with a knapsack dynamic program, then rounded. The pieces themselves never
leave the executors: a piece finds its place from its rank among the pieces
of its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.session import checkpoint_dir

# how byte-level BPE vocabularies split a text before merging
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

SHARES = (1.0, 0.4, 0.2, 0.1, 0.0)  # of all pieces that the program's configurations may place, tried in turn
PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` file, run by the faster of the two public libraries.

    Such files number their tokens in merge order, so ids serve as merge
    ranks and both libraries give the same ids. Added tokens written out in a
    text get their own id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain}
    shown |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {
        bytes(shown[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added
    }
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: key, piece number, ids before it, length and CRC-32 of its ids.

    Only documents of more than ``capacity`` ids are cut. All their pieces are
    full but the first. A NULL or empty text is the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for k, t in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                ids = tokenizer.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() + end
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(ends):
                    rows.append((k, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text")).mapInPandas(
        cut, f"`{key}` {kind}, {PIECE_SCHEMA}"
    )


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Per room up to ``capacity``, the last length (its position; -1: none) of the filling worth most."""
    worth = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if k := fitting[room]:
            values = worth[room - lengths[:k]] + prices[:k]
            best = int(values.argmax())
            if values[best] > worth[room]:
                worth[room], last[room] = values[best], best
    return last


def configuration_program(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, steps: int, rate: float
) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences per configuration (positions in ``lengths``) that cover the counts.

    Multiplicative weights on the covering program. Each step solves one
    knapsack program at the current prices; it prices, for every length still
    behind its share, the best configuration that holds it. Lengths covered
    ahead of their share then get cheaper, those behind dearer.
    """
    prices = lengths / capacity
    covered = np.zeros(len(lengths))
    used: dict[tuple[int, ...], float] = {}
    for step in range(1, steps + 1):
        last = best_fillings(lengths, prices, capacity)
        due = counts * (step / steps)
        for k in range(len(lengths) - 1, -1, -1):
            if covered[k] >= due[k]:
                continue
            chosen, room = [k], capacity - int(lengths[k])
            while room > 0:
                if last[room] < 0:
                    room -= 1
                else:
                    chosen.append(int(last[room]))
                    room -= int(lengths[last[room]])
            times = (due[k] - covered[k]) / chosen.count(k)
            used[tuple(chosen)] = used.get(tuple(chosen), 0.0) + times
            for c in chosen:
                covered[c] += times
        prices *= np.exp(-rate * (covered - due) / (counts / steps)).clip(0.5, 2)
    return used


def best_fit_rest(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counted lengths: configurations (as lengths) with their multiplicity."""
    by_room: dict[int, dict[tuple[int, ...], int]] = {}
    rooms: list[int] = []

    def put(room: int, content: tuple[int, ...], n: int) -> None:
        if room not in by_room:
            rooms.insert(bisect_left(rooms, room), room)
            by_room[room] = {}
        by_room[room][content] = by_room[room].get(content, 0) + n

    for length, left in sorted(zip(lengths.tolist(), counts.tolist()), reverse=True):
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                each = capacity // length
                if left >= each:
                    put(capacity - each * length, (length,) * each, left // each)
                    left %= each
                if left:
                    put(capacity - left * length, (length,) * left, 1)
                break
            room = rooms[k]
            content, n = by_room[room].popitem()
            if not by_room[room]:
                del by_room[room], rooms[k]
            taken = min(n, left)
            if n > taken:
                put(room, content, n - taken)
            put(room - length, (*content, length), taken)
            left -= taken
    return [(c, n) for group in by_room.values() for c, n in group.items()]


def plan_sequences(
    histogram: dict[int, int], capacity: int, steps: int = 20, rate: float = 0.02
) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how often: configurations whose total equals the histogram.

    The program's configurations that fill a sequence to the last token are
    used most used first, each as often as the solution says, rounded up, while
    their pieces last. Best-fit decreasing places what remains. If that takes
    more sequences than the sum of all tokens needs, the program places fewer
    pieces, since small ones left for the end can be worth more there.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    full = lengths == capacity
    whole = [((capacity,), int(n)) for n in counts[full]]
    lengths, counts = lengths[~full], counts[~full]
    solution = configuration_program(lengths, counts.astype(float), capacity, steps, rate)
    solution = {c: x for c, x in solution.items() if lengths[list(c)].sum() == capacity}
    least = -(-int(lengths @ counts) // capacity)
    best, fewest = [], None
    for share in SHARES:
        plan = round_program(solution, share, lengths, counts, capacity)
        needed = sum(times for _, times in plan)
        if fewest is None or needed < fewest:
            best, fewest = plan, needed
        if fewest == least:
            break
    return whole + best


def round_program(
    solution: dict[tuple[int, ...], float], share: float, lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """The program's whole configurations for up to ``share`` of all pieces, then best-fit decreasing for the rest."""
    left, plan, room = counts.copy(), [], share * counts.sum()
    for chosen, times in sorted(solution.items(), key=lambda x: -x[1]):
        if room <= 0:
            break
        at, copies = np.unique(chosen, return_counts=True)
        whole = int(min(np.ceil(times), (left[at] // copies).min()))
        if whole > 0:
            left[at] -= copies * whole
            room -= len(chosen) * whole
            plan.append((tuple(lengths[list(chosen)].tolist()), whole))
    return plan + best_fit_rest(lengths[left > 0], left[left > 0], capacity)


def sequence_slots(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per run of equal slots: (length, first rank) as one sorted key, first sequence, offset."""
    slots, sequence = [], 0
    for content, times in plan:
        offset = 0
        for length in content:
            slots.append((length, times, sequence, offset))
            offset += length
        sequence += times
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    before = np.cumsum(table[:, 1]) - table[:, 1]
    starts = np.searchsorted(table[:, 0], table[:, 0])
    return (table[:, 0] << 48) + before - before[starts], table[:, 2], table[:, 3]


def pack_pieces(pieces: DataFrame, capacity: int = 2048, rows_per_group: int = 500_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every sequence is gapless from offset 0.

    ``pieces`` must be cheap to read again (a stored table). Ranks within a
    length are counted in groups of rows hashed by key, so a length that a
    third of all pieces share is spread over many tasks. An empty table
    gives an empty result.
    """
    key = pieces.columns[0]
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = sum(histogram.values()) // rows_per_group + 1
    keys, sequences, offsets = sequence_slots(plan_sequences(histogram, capacity))

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offset_of = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_group").orderBy(key, "piece", "start", "ids_crc32")
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(within) - 1)
        .join(offset_of, ["length", "_group"])
        .withColumn("_slot", F.shiftleft(F.col("length"), 48) + F.col("_before") + F.col("_rank"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(slot: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, slot.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + slot.to_numpy() - keys[at], "offset": offsets[at]})

    return ranked.withColumn("_at", place("_slot")).select(
        key, "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every document and pack all pieces into as few sequences as the plan needs.

    Repeated rows are packed once each.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, key, text).checkpoint()
    return pack_pieces(pieces, capacity)
