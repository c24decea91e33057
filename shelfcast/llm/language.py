"""Language identification with a string kernel.

Two texts are alike if the same character n-grams occur in them (a blended
spectrum of lengths 1 to 4, presence only, each length normalized). Landmark
texts span the Nyström space in which a one-versus-rest kernel ridge
regression is solved. Because the kernel is linear in the n-gram indicators,
landmarks and regression fold into one weight per n-gram and language, and a
batch of text blocks is scored by a few matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import balanced_texts, text_function

UNKNOWN = "und"
BINS = 1 << 12  # hashed n-grams per length
LENGTHS = (1, 2, 3, 4)
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def presence(blocks: list[str]) -> Iterator[np.ndarray]:
    """Per n-gram length, which hashed n-grams occur in each block: rows of unit length."""
    codes = np.frombuffer("\0".join(blocks).lower().encode("utf-32-le"), dtype=np.uint32)
    owner = np.cumsum(codes == 0)
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for n in LENGTHS:
        mixed = mixed[: len(codes) - n + 1] + codes[n - 1 :] * MULTIPLIERS[n - 1]
        whole = owner[: len(mixed)] == owner[n - 1 :]
        found = np.zeros((len(blocks), BINS), dtype=np.float32)
        spread = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found[owner[: len(mixed)][whole], (spread >> np.uint32(20))[whole]] = 1
        found /= np.sqrt(np.maximum(1, found.sum(1, keepdims=True)))
        yield found


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (n-gram length, bin, language)
    bias: np.ndarray

    def margins(self, blocks: list[str]) -> np.ndarray:
        return sum(found @ w for found, w in zip(presence(blocks), self.weights)) + self.bias


def solve(blocks: list[str], labels: np.ndarray, landmarks: int, ridge: float, seed: int = 7) -> LanguageModel:
    """Kernel ridge regression on +1/-1 targets in the space of randomly drawn landmark blocks."""
    languages = sorted(set(labels.tolist()))
    rng = np.random.default_rng(seed)
    chosen = rng.choice(len(blocks), min(landmarks, len(blocks)), replace=False)
    features = list(presence(blocks))
    marks = [f[chosen] for f in features]
    kernel = sum(f @ m.T for f, m in zip(features, marks)).astype(float)
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    z = kernel @ project
    targets = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    weight = len(labels) / (len(languages) * np.array([(labels == x).sum() for x in labels]))  # languages count alike
    middle, aim = np.average(z, axis=0, weights=weight), np.average(targets, axis=0, weights=weight)
    centred = (z - middle) * weight[:, None]
    solved = np.linalg.solve(centred.T @ (z - middle) + ridge * np.eye(z.shape[1]), centred.T @ (targets - aim))
    fold = (project @ solved).astype(np.float32)
    return LanguageModel(languages, np.array([m.T @ fold for m in marks]), (aim - middle @ solved).astype(np.float32))


def split_blocks(text: str, size: int) -> list[str]:
    return [text[k : k + size] for k in range(0, len(text), size)]


def fit_languages(
    docs: DataFrame,
    learn: Column,
    rows: int = 3000,
    landmarks: int = 400,
    ridge: float = 1.0,
    block: int = 2000,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel | None:
    """Fit on one block each of about ``rows`` documents where ``learn`` holds and the language is known.

    Documents are drawn evenly per language, so a rare one is learned from all
    its documents, and the block may lie anywhere in the text. Only text and
    language are used. None if no such document has text.
    """
    known = docs.filter(learn & F.col(lang).isNotNull()).select(key, F.col(lang).alias("_lang"))
    drawn = balanced_texts(docs.select(key, text), known, ["_lang"], key, text, rows)
    blocks = F.greatest(F.ceil(F.length("text") / block), F.lit(1))
    start = F.pmod(F.xxhash64(key, F.lit("block")), blocks) * block + 1
    found = (
        drawn.select(F.substring(F.col("text"), start.cast("int"), F.lit(block)).alias("text"), "_lang")
        .filter(F.length("text") > 0)
        .toPandas()
    )
    if found.empty:
        return None
    return solve(found["text"].tolist(), found["_lang"].to_numpy(dtype=object), landmarks, ridge)


def identify_texts(
    model: LanguageModel | None, block: int = 2000, together: int = 256
) -> Callable[[list[str]], dict[str, list]]:
    """Whole texts are scored in blocks; a text's margins are the means of its blocks', weighted by length."""

    def identify(texts: list[str]) -> dict[str, list]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        pieces = [(k, b) for k, t in enumerate(texts) for b in split_blocks(t, block)] if model else []
        totals = np.zeros((len(texts), len(model.languages) if model else 1))
        for start in range(0, len(pieces), together):
            part = pieces[start : start + together]
            size = np.array([len(b) for _, b in part])[:, None]
            np.add.at(totals, [k for k, _ in part], model.margins([b.replace("\0", " ") for _, b in part]) * size)
        for k, t in enumerate(texts):
            if model and any(map(str.isalpha, t)):
                margins = totals[k] / len(t)
                share = np.exp(4 * (margins - margins.max()))
                best = int(margins.argmax())
                names[k], scores[k] = model.languages[best], float(share[best] / share.sum())
        return {"lang_pred": names, "score": scores}

    return identify


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: the most likely learned language and its score; ``und`` and 0 without any letter.

    Repeated rows get one answer each.
    """
    identify = text_function(identify_texts(model), "lang_pred string, score double")
    return docs.select(key, identify(docs[text]).alias("_found")).select(key, "_found.*")


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is recognized with a score of at least ``least``, unchanged."""
    identify = text_function(identify_texts(model), "lang_pred string, score double")
    found = docs.select(F.struct("*").alias("_row"), identify(docs[text]).alias("_found"))
    return found.filter((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= least)).select("_row.*")
