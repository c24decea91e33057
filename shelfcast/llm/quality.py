"""Document quality: text-rule statistics, an isolation forest over them, and fixed base rules.

Statistics of repetition, symbols, capitals, lengths and punctuation are
taken from each whole text. What counts is by how much each leaves the range
usual for good documents, so that ordinary documents look alike and random
splits isolate the odd ones in few steps. The usual ranges, and how short a path
is too short, come from all labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.documents import sample_by_key, text_function, with_keys
from shelfcast.session import stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words", "word_length", "symbols", "exclamations", "capitals", "digits", "stops", "duplicate_lines",
    "repeated_words", "line_words", "distinct_words",
)
TREES, TREE_ROWS = 200, 64
RANK_STEPS = 100_000  # the ends of a usual range are found to this share of the good documents
SCORE_DIGITS = 5
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def repeated_window_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that the text holds more than once (the first included)."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    windows = sum(words[k : k + n] * MULTIPLIERS[k] for k in range(size))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(size):
        inside[k : k + n] |= again
    return int(inside.sum())


def measure(text: str) -> tuple[tuple[int, ...], list[float]]:
    """(the counts of COUNTS, the ratios of FEATURES) of one text; words end at ASCII blanks only."""
    data = text.encode()
    words = data.split()
    n_words = len(words)
    if not n_words:
        return (0,) * len(COUNTS), [0.0] * len(FEATURES)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=n_words)
    word_chars = len(text) - sum(map(text.count, BLANKS))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat = repeated_window_words(hashed)
    codes = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    upper, lower = codes[65:91].sum(), codes[97:123].sum()
    features = [
        np.log(n_words),
        np.log(word_chars / n_words),
        n_symbols / n_words,
        codes[33] / n_words,
        upper / max(1, upper + lower),
        codes[48:58].sum() / word_chars,
        (codes[44] + codes[46]) / n_words,
        n_dup_lines / len(lines),
        n_repeat / n_words,
        np.log(n_words / len(lines)),
        len(np.unique(hashed)) / n_words ** 0.9,
    ]
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat), features


class Forest(NamedTuple):
    """Trees of equal size as arrays (tree, node): children of node k are 2k+1 and 2k+2."""

    feature: np.ndarray  # -1: leaf
    split: np.ndarray
    depth: np.ndarray  # path length that ends here
    usual: float  # expected path length of a sample


def expected_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    n = np.asarray(n, dtype=float)
    m = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7) -> Forest:
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    height = int(np.ceil(np.log2(max(2, sample))))
    size = 2 ** (height + 1) - 1
    feature, split, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        work = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
        while work:
            node, level, part = work.pop()
            low, high = part.min(0), part.max(0)
            open_ = np.flatnonzero(high > low)
            if level == height or len(part) < 2 or not len(open_):
                depth[t, node] = level + expected_path(len(part))
                continue
            f = rng.choice(open_)
            at = rng.uniform(low[f], high[f])
            feature[t, node], split[t, node] = f, at
            left = part[:, f] < at
            work += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
    return Forest(feature, split, depth, float(expected_path(sample)) or 1.0)


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Isolation score per row, 0 to 1: higher for rows that few splits isolate."""
    total, index = np.zeros(len(rows)), np.arange(len(rows))
    for feature, split, depth in zip(forest.feature, forest.split, forest.depth):
        node = np.zeros(len(rows), dtype=np.int64)
        while True:
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                break
            right = rows[index, np.maximum(f, 0)] >= split[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        total += depth[node]
    return 2.0 ** (-total / len(forest.feature) / forest.usual)


class QualityModel(NamedTuple):
    forest: Forest
    low: np.ndarray  # usual range of each feature among good documents
    high: np.ndarray
    threshold: float

    def anomaly(self, features: np.ndarray) -> np.ndarray:
        return anomaly(self.forest, excess(features, self.low, self.high))


def excess(features: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each feature lies outside its usual range, in (logarithmic) widths of that range."""
    outside = np.maximum(0, np.maximum(features - high, low - features))
    return np.log1p(outside / np.maximum(high - low, 0.02))


def base_rule_fails(counts: np.ndarray) -> np.ndarray:
    """Too short, or more than half of its words in repeated windows."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, keep: float) -> float:
    """The threshold with the best balanced accuracy among those that keep ``keep`` of the good rows.

    ``scores`` are distinct and ascending; ``good`` and ``bad`` count the rows of each.
    """
    good_kept = np.cumsum(good) / good.sum()
    bad_kept = np.cumsum(bad) / max(1, bad.sum())
    above = np.append((scores[1:] + scores[:-1]) / 2, scores[-1] + 10.0**-SCORE_DIGITS)
    return float(above[np.argmax(np.where(good_kept >= keep, good_kept - bad_kept, -np.inf))])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: float = 0.99,
    tail: float = 0.001,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel | None:
    """Fit on all labelled documents that pass the base rules.

    ``labels`` holds ``key`` and ``quality`` (1 good, 0 bad). ``tail`` is the
    share of good documents left outside the usual range on either side,
    ``keep`` the share of them that the threshold must keep. Each tree of the
    forest isolates a few rows of its own, drawn from all. Without good
    labelled documents the result is None: only the base rules apply.
    """
    known = labels.filter(F.col("quality").isNotNull()).select(key, (F.col("quality") == 1).alias("good"))
    measured = text_function(measure_texts, MEASURED)
    labelled = with_keys(docs.select(key, text), known, key, "inner")
    found = labelled.select(key, "good", measured(F.col(text)).alias("m")).select(key, "good", "m.base_failed", "m.features")
    found = stored(found.filter(~F.col("base_failed")).drop("base_failed"), "quality")
    good = found.filter("good")
    ends = [F.percentile_approx(F.col("features")[k], [tail, 1 - tail], RANK_STEPS) for k in range(len(FEATURES))]
    usual = good.agg(F.array(*ends).alias("ends")).first()["ends"]
    if usual[0] is None:
        return None
    low, high = np.array(usual, dtype=float).T
    seen = drawn_features(good, key, TREES * TREE_ROWS)
    rare = drawn_features(found.filter(~F.col("good")), key, max(1, len(seen) // 20))  # only what is rare gets isolated
    model = QualityModel(grow_forest(excess(np.vstack([seen, rare]), low, high)), low, high, 1.0)
    score = feature_score(model)(F.col("features"))
    counts = found.select("good", F.round(score, SCORE_DIGITS).alias("score")).groupBy("score").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    table = counts.toPandas().sort_values("score")  # one row per rounded score
    return model._replace(threshold=calibrate(*(table[c].to_numpy() for c in ("score", "good", "bad")), keep))


def drawn_features(rows: DataFrame, key: str, most: int) -> np.ndarray:
    drawn = sample_by_key(rows.select(key, "features"), key, most).toPandas()
    return np.array(drawn["features"].to_list(), dtype=float).reshape(-1, len(FEATURES))


def feature_score(model: QualityModel) -> Callable[[Column], Column]:
    """The isolation score as a function of a column of features."""

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.anomaly(np.vstack(features.to_list())) if len(features) else [], dtype=float)

    return score


MEASURED = "base_failed boolean, features array<double>"


def measure_texts(texts: list[str]) -> dict[str, list]:
    measured = [measure(t) for t in texts]
    counts = np.array([m[0] for m in measured], dtype=np.int64).reshape(-1, len(COUNTS))
    return {"base_failed": base_rule_fails(counts), "features": [m[1] for m in measured]}


def judge_texts(model: QualityModel | None) -> Callable[[list[str]], dict[str, np.ndarray]]:
    def judge(texts: list[str]) -> dict[str, np.ndarray]:
        measured = [measure(t) for t in texts]
        counts = np.array([m[0] for m in measured], dtype=np.int64).reshape(-1, len(COUNTS))
        failed = base_rule_fails(counts)
        odd = np.zeros(len(texts))
        if model and len(texts):
            odd = model.anomaly(np.array([m[1] for m in measured]))
        result = {c: counts[:, k] for k, c in enumerate(COUNTS)}
        return result | {"base_failed": failed, "kept": ~failed & (odd < (model.threshold if model else 1.0)), "anomaly": odd}

    return judge


JUDGED = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, anomaly double"


def judge_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: rule counts, whether a base rule fails, the verdict and the isolation score.

    NULL and empty texts have no words and fail the base rules.
    """
    judge = text_function(judge_texts(model), JUDGED)
    return docs.select(key, judge(docs[text]).alias("_found")).select(key, "_found.*")


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their columns unchanged."""
    judge = text_function(judge_texts(model), JUDGED)
    judged = docs.select(F.struct("*").alias("_row"), judge(docs[text]).alias("_found"))
    return judged.filter("_found.kept").select("_row.*")
