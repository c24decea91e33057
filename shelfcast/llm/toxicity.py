"""Toxicity with a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of four characters, gaps
allowed at a discount; so ``i.d.i.o.t`` and ``idi0ot`` stay close to the plain
word. Landmark words, mostly those that labels set apart, span the Nyström
space of the machine. It is trained on the words of labelled sentences, each
sentence taking the label of its document. As the kernel is linear in the
subsequences, landmarks fold into one weight per subsequence, and scoring a
text is table lookups. A small calibration turns a document's most toxic
words into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import balanced_texts, text_function

BINS = 1 << 18
# positions of the four characters, and the discount of their gaps
PATTERNS = (
    ((0, 1, 2, 3), 1.0), ((0, 1, 2, 4), 0.5), ((0, 1, 3, 4), 0.5), ((0, 2, 3, 4), 0.5), ((0, 2, 4, 6), 0.5),
)
REACH = 7
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)
BLANK = 32
CLOSING = np.array([ord(c) for c in ".,;:!?|"], dtype=np.uint32)  # marks that end a word
TOP = 8  # most toxic words that a document is judged by


def text_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case characters with blanks around words, where words begin, and each word's text."""
    joined = " \0 ".join(["", *texts, ""]).lower()
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).copy()
    text_end = codes == 0
    codes[((codes >= 9) & (codes <= 13)) | text_end] = BLANK
    for _ in range(3):
        closing = np.isin(codes[:-1], CLOSING) & (codes[1:] == BLANK)
        if not closing.any():
            break
        codes[:-1][closing] = BLANK
    starts = np.flatnonzero((codes[:-1] == BLANK) & (codes[1:] != BLANK))
    return codes, starts, np.cumsum(text_end)[starts] - 1


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per pattern: characters where one starts within a word and its blanks, its hash, its discount."""
    n = len(codes)
    padded = np.concatenate([codes, np.full(REACH, BLANK, dtype=np.uint32)])
    blanks = np.where(padded == BLANK, np.arange(n + REACH), n + REACH)
    next_blank = np.minimum.accumulate(blanks[::-1])[::-1][1 : n + 1]
    room = next_blank - np.arange(n)  # up to and with the blank that ends the word
    for at, discount in PATTERNS:
        start = np.flatnonzero(room >= at[-1])
        mixed = sum(padded[start + k] * m for k, m in zip(at, MULTIPLIERS))
        yield start, ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(14), discount


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # per subsequence
    bias: float
    slopes: np.ndarray  # of the document calibration
    offset: float

    def margins(self, texts: list[str]) -> list[np.ndarray]:
        """The machine's margin of every word, per text."""
        codes, starts, owner = text_codes(texts)
        points, size = np.zeros(len(codes)), np.zeros(len(codes))
        for start, found, discount in subsequences(codes):
            points[start] += discount * self.weights[found]
            size[start] += discount**2
        if not len(starts):
            return [np.zeros(0)] * len(texts)
        each = np.add.reduceat(points, starts) / np.sqrt(np.maximum(1, np.add.reduceat(size, starts))) + self.bias
        return np.split(each, np.searchsorted(owner, np.arange(1, len(texts))))


def labelled_words(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of at least three documents, with the numbers of toxic and of other documents that hold them."""
    seen, bad = Counter(), Counter()
    for text, t in zip(texts, toxic):
        words = {w.rstrip(".,;:!?|") for w in text.lower().split()}
        seen.update(words)
        if t:
            bad.update(words)
    words = sorted(w for w, n in seen.items() if w and n > 2)
    inside = np.array([bad[w] for w in words], dtype=float)
    return words, inside, np.array([seen[w] for w in words]) - inside


class Landmarks:
    """Normalized subsequence counts of landmark words, for the subsequences that occur in them."""

    def __init__(self, words: list[str]):
        owner, found, points = (np.concatenate(x) for x in zip(*word_subsequences(words)))
        self.bins, row = np.unique(found, return_inverse=True)
        self.table = np.zeros((len(self.bins), len(words)), dtype=np.float32)
        np.add.at(self.table, (row, owner), points)
        self.table /= np.maximum(1e-6, np.sqrt((self.table**2).sum(0)))
        self.row = np.full(BINS, -1, dtype=np.int32)
        self.row[self.bins] = np.arange(len(self.bins))

    def kernel(self, words: list[str], together: int = 5000) -> np.ndarray:
        """Likeness of each word to each landmark."""
        out = np.zeros((len(words), self.table.shape[1]), dtype=np.float32)
        for first in range(0, len(words), together):
            part = out[first : first + together]
            size = np.zeros(len(part))
            for owner, found, points in word_subsequences(words[first : first + together]):
                size += np.bincount(owner, points**2, minlength=len(part))
                hit = self.row[found] >= 0
                if hit.any():
                    who, begin = np.unique(owner[hit], return_index=True)
                    rows = self.table[self.row[found[hit]]] * points[hit, None]
                    part[who] += np.add.reduceat(rows, begin, axis=0)
            part /= np.sqrt(np.maximum(1, size))[:, None]
        return out

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """One weight per subsequence from one coefficient per landmark."""
        weights = np.zeros(BINS, dtype=np.float32)
        weights[self.bins] = self.table @ coefficients
        return weights


def word_subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per pattern: (word, hashed subsequence, discount) in word order."""
    codes, starts, _ = text_codes(words)
    owner = np.searchsorted(starts, np.arange(len(codes)), side="right") - 1
    for start, found, discount in subsequences(codes):
        inside = owner[start] >= 0
        yield owner[start][inside], found[inside], np.full(inside.sum(), discount, dtype=np.float32)


def squared_hinge(
    z: np.ndarray, bad: np.ndarray, good: np.ndarray, penalty: float, steps: int = 8, together: int = 10_000
) -> np.ndarray:
    """Linear support vector machine (last coefficient: bias) by Newton steps on the rows inside the margin.

    Every row counts ``bad`` times as toxic and ``good`` times as not. Rows
    are taken in parts, so no second copy of them is made.
    """
    size = z.shape[1] + 1
    coefficients = np.zeros(size)
    for _ in range(steps):
        gram, aim = penalty * np.eye(size), np.zeros(size)
        gram[-1, -1] = 1e-6
        for k in range(0, len(z), together):
            part = np.hstack([z[k : k + together], np.ones((len(z[k : k + together]), 1))])
            margins = part @ coefficients
            toxic = bad[k : k + together] * (margins < 1)
            clean = good[k : k + together] * (margins > -1)
            gram += (part * (toxic + clean)[:, None]).T @ part
            aim += part.T @ (toxic - clean)
        new = np.linalg.solve(gram, aim)
        done = np.abs(new - coefficients).max() < 1e-4
        coefficients = new
        if done:
            break
    return coefficients


def document_features(margins: np.ndarray) -> list[float]:
    """What the calibration sees of a document: its most toxic words, their number and share."""
    top = np.zeros(TOP) - 1
    best = np.sort(margins)[::-1][:TOP]
    top[: len(best)] = best
    above = (margins > 0).sum()
    return [top[0], top[1:3].mean(), top[3:].mean(), np.log1p(above), above / max(20, len(margins))]


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression on weighted rows; the last coefficient is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ w)
    return w


def train(
    texts: list[str],
    toxic: np.ndarray,
    weight: np.ndarray,
    told: int = 300,
    common: int = 100,
    penalty: float = 1.0,
    seed: int = 7,
) -> ToxicityModel:
    """Fit on labelled documents: the machine on one part, the calibration on the others.

    Landmarks are the ``told`` words that tell toxic documents from others
    best and the ``common`` most frequent ones. ``weight`` is how many
    documents each one stands for, so scores follow the true share of toxic ones.
    """
    part = np.random.default_rng(seed).random(len(texts)) < 0.6
    if len(set(toxic[part])) < 2 or len(set(toxic[~part])) < 2:
        part = np.ones(len(texts), dtype=bool)
    words, bad, good = labelled_words([t for t, p in zip(texts, part) if p], toxic[part])
    share = toxic[part].mean()
    odds = (bad - (bad + good) * share) / np.sqrt((bad + good) * share + 1)
    best = np.argsort(-odds, kind="stable")[:told]
    rest = np.setdiff1d(np.argsort(-(bad + good), kind="stable")[: common + told], best)[:common]
    landmarks = Landmarks([words[k] for k in [*best, *rest]])
    values, vectors = np.linalg.eigh(landmarks.kernel([words[k] for k in [*best, *rest]]).astype(float))
    kept = values > 1e-3 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    z = np.empty((len(words), kept.sum()), dtype=np.float32)
    for k in range(0, len(words), 5000):
        z[k : k + 5000] = landmarks.kernel(words[k : k + 5000]) @ project
    w = squared_hinge(z, 0.5 * bad / share, 0.5 * good / (1 - share), penalty)
    model = ToxicityModel(landmarks.fold(project @ w[:-1]), float(w[-1]), np.zeros(5), 0.0)

    rest = ~part if (~part).any() else part
    others = [t for t, p in zip(texts, rest) if p]
    parts = (model.margins(others[k : k + 100]) for k in range(0, len(others), 100))
    seen = np.array([document_features(m) for part in parts for m in part])
    fitted = logistic(seen, toxic[rest].astype(float), weight[rest])
    return model._replace(slopes=fitted[:-1], offset=float(fitted[-1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    rows: int = 8000,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> ToxicityModel | None:
    """Fit on about ``rows`` labelled documents where ``learn`` holds; None without both kinds.

    ``labels`` holds ``key`` and ``toxic`` (1 or 0). Documents are drawn per
    label and language, so the few toxic ones of a language all take part.
    Only texts enter the model.
    """
    known = labels.filter(learn & F.col("toxic").isNotNull()).select(key, "toxic")
    placed = known.join(docs.select(key, F.coalesce(F.col(lang), F.lit("")).alias("lang")), key)
    found = balanced_texts(docs, placed, ["toxic", "lang"], key, text, rows).select("text", "toxic", "weight").toPandas()
    toxic = found["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    return train(found["text"].tolist(), toxic, found["weight"].to_numpy())


def score_texts(
    model: ToxicityModel | None, threshold: float, together: int = 100
) -> Callable[[list[str]], dict[str, np.ndarray]]:
    def score(texts: list[str]) -> dict[str, np.ndarray]:
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if model else 0, together):
            margins = model.margins([t.replace("\0", " ") for t in texts[start : start + together]])
            seen = np.array([document_features(m) for m in margins]) @ model.slopes + model.offset
            scores[start : start + together] = 1 / (1 + np.exp(-np.clip(seen, -30, 30)))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return score


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: probability of being toxic and the verdict. NULL and empty texts are scored as texts without toxic words."""
    score = text_function(score_texts(model, threshold), "score double, predicted int")
    return docs.select(key, score(docs[text]).alias("_found")).select(key, "_found.*")
