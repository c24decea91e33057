"""Quality scores by a support vector machine on naive-Bayes features.

A text is the set of its tokens and token pairs: words as they are written and
runs of marks, so ``!!``, ``&&&`` or a word that is repeated at once are
features of their own. Each indicator is scaled by its log-count ratio between
good and bad labelled documents, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent, one document's multiplier at a
time. Ratio and coefficient fold into one weight per feature, so scoring a text
is a table lookup. A logistic curve, fitted on documents that the machine has
not seen, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import balanced_texts, text_function

BITS = 18
BINS = 1 << BITS  # hashed features
ODD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)
BLANK, MARK, WORD = 0, 1, 2
# kinds of the ASCII characters; all others belong to words
KINDS = np.array([BLANK if c < 33 else WORD if chr(c).isalnum() else MARK for c in range(128)] + [WORD], dtype=np.int8)


def bins_of(hashed: np.ndarray) -> np.ndarray:
    return (((hashed ^ (hashed >> np.uint64(32))) * ODD) >> np.uint64(64 - BITS)).astype(np.int64)


def token_sets(texts: list[str]) -> list[np.ndarray]:
    """Per text, the hashed indicators that hold: tokens, pairs of neighbours, and how often tokens come again at once.

    The last is the class of the share of tokens equal to the one before or
    the one before that, so repetition counts whatever the repeated word is.
    """
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), dtype=np.uint32)
    kinds = KINDS[np.minimum(codes, 128)]
    begins = np.append(False, (kinds[1:] != kinds[:-1]) & (kinds[1:] != BLANK))
    starts = np.flatnonzero(begins)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    found = [np.zeros(0, dtype=np.int64)]
    if len(starts):
        place = np.arange(len(codes)) - np.maximum.accumulate(np.where(begins, np.arange(len(codes)), 0))
        mixed = (codes + np.uint64(1)) * POWERS[place % len(POWERS)] * (kinds != BLANK)
        tokens = np.add.reduceat(mixed, starts)
        pairs = tokens[:-1] * ODD + (tokens[1:] ^ (tokens[1:] >> np.uint64(29)))
        together = owner[:-1] == owner[1:]
        found += [owner * BINS + bins_of(tokens), (owner[:-1] * BINS + bins_of(pairs))[together]]
        filled, sizes = np.unique(owner, return_counts=True)
        for gap in (1, 2):
            again = owner[gap:][(owner[gap:] == owner[:-gap]) & (tokens[gap:] == tokens[:-gap])]
            share = np.sqrt(np.bincount(again, minlength=len(texts))[filled] / sizes)
            found.append(filled * BINS + bins_of((10 * share).astype(np.uint64) + np.uint64(100 * gap)))
    keys = np.unique(np.concatenate(found))
    return np.split((keys % BINS).astype(np.int32), np.searchsorted(keys, np.arange(1, len(texts)) * BINS))


def log_count_ratios(sets: list[np.ndarray], good: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """Per feature, the log of its share in good documents over that in bad ones."""
    counts = [
        np.bincount(np.concatenate([s for s, g in zip(sets, good) if g == side] or [[]]).astype(np.int64), minlength=BINS) + smooth
        for side in (True, False)
    ]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def hinge_machine(
    rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: np.ndarray, rounds: int = 30, seed: int = 7
) -> np.ndarray:
    """Coefficients of scaled indicators that minimize the hinge loss, by dual coordinate descent.

    A row holds the features that are 1 and is scaled to unit length. Ends
    when no multiplier breaks its optimality condition by more than 0.01.
    """
    values = [scale[r] for r in rows]
    values = [v / max(np.sqrt(v @ v), 1e-12) for v in values]
    sign, alpha, w = np.where(good, 1.0, -1.0), np.zeros(len(rows)), np.zeros(BINS + 1)
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        worst = 0.0
        for k in rng.permutation(len(rows)):
            row, x, s = rows[k], values[k], sign[k]
            slope = s * (w[row] @ x + w[BINS]) - 1
            if (alpha[k] == 0 and slope > 0) or (alpha[k] == cost[k] and slope < 0):
                continue
            worst = max(worst, abs(slope))
            new = min(max(alpha[k] - slope / 2, 0.0), cost[k])  # unit row and constant 1: squared length 2
            w[row] += (step := (new - alpha[k]) * s) * x
            w[BINS] += step
            alpha[k] = new
        if worst < 0.01:
            break
    return w


class QualityModel(NamedTuple):
    scale: np.ndarray  # log-count ratio per feature
    weight: np.ndarray  # ratio times coefficient
    bias: float
    slope: float
    offset: float

    def margins(self, sets: list[np.ndarray]) -> np.ndarray:
        lengths = [max(np.sqrt((self.scale[s] ** 2).sum()), 1e-12) for s in sets]
        return np.array([self.weight[s].sum() / n for s, n in zip(sets, lengths)]) + self.bias

    def probabilities(self, sets: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(sets) + self.offset, -30, 30)))


def curve(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted labels (smoothed, so it stays finite)."""
    n_good, n_bad = weight[good].sum(), weight[~good].sum()
    aim = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, found = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (weight * (aim - p)))
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


def train(sets: list[np.ndarray], good: np.ndarray, weight: np.ndarray, cost: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit the machine on four fifths of the documents and the curve on the others.

    ``weight`` is how many documents each one stands for; both labels count
    alike in the machine, and the curve follows their true shares.
    """
    part = np.random.default_rng(seed).random(len(sets)) < 0.8
    if len(set(good[part])) < 2 or len(set(good[~part])) < 2:
        part = np.ones(len(sets), dtype=bool)
    rest = ~part if not part.all() else part
    fitted, others = ([s for s, p in zip(sets, side) if p] for side in (part, rest))
    share = good[part].mean()
    scale = log_count_ratios(fitted, good[part])
    w = hinge_machine(fitted, scale, good[part], cost * np.where(good[part], 0.5 / share, 0.5 / (1 - share)), seed=seed)
    model = QualityModel(scale.astype(np.float32), (scale * w[:BINS]).astype(np.float32), float(w[BINS]), 1.0, 0.0)
    slope, offset = curve(model.margins(others), good[rest], weight[rest])
    return model._replace(slope=slope, offset=offset)


def in_parts(texts: list[str], characters: int = 500_000) -> list[list[str]]:
    """Runs of neighbouring texts of at most about so many characters; a longer text is alone."""
    parts, size = [[]], 0
    for t in texts:
        if parts[-1] and size + len(t) > characters:
            parts.append([])
            size = 0
        parts[-1].append(t)
        size += len(t)
    return parts


def list_features(texts: list[str]) -> dict[str, list]:
    return {"features": [s for part in in_parts(texts) if part for s in token_sets(part)]}


def fit_quality_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 8000, key: str = "doc_id", text: str = "text"
) -> QualityModel | None:
    """Fit on about ``rows`` labelled documents where ``learn`` holds; None without both kinds.

    ``labels`` holds ``key`` and ``quality`` (1 or 0). Documents are drawn per
    label, so a rare label is learned from all its rows. Only whole texts enter
    the model; their features are computed on the cluster.
    """
    known = labels.filter(learn & F.col("quality").isin(0, 1)).select(key, F.col("quality").alias("_good"))
    drawn = balanced_texts(docs, known, ["_good"], key, text, rows)
    features = text_function(list_features, "features array<int>")
    found = drawn.select(features("text").alias("_found"), "_good", "weight").select("_found.features", "_good", "weight").toPandas()
    good = found["_good"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    return train([np.asarray(s, dtype=np.int32) for s in found["features"]], good, found["weight"].to_numpy())


def score_texts(model: QualityModel | None, threshold: float) -> Callable[[list[str]], dict[str, np.ndarray]]:
    def score(texts: list[str]) -> dict[str, np.ndarray]:
        parts = [model.probabilities(token_sets(part)) for part in in_parts(texts) if part] if model else []
        scores = np.concatenate(parts) if parts else np.zeros(len(texts))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return score


def score_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: the probability that it is labelled good, and the verdict.

    NULL and empty texts have no features and get the score of the machine's
    bias; without a model every score is 0. Repeated rows get one answer each.
    """
    score = text_function(score_texts(model, threshold), "score double, predicted int")
    return docs.select(key, score(docs[text]).alias("_found")).select(key, "_found.*")
