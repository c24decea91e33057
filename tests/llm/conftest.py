"""Small made-up documents that the text jobs are tested on."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def frame(spark):
    """A documents table from texts, with extra columns whose names the jobs use themselves."""

    def build(texts, first=1):
        rows = [(k, t, "en", "src", len(t or ""), "x", k % 2) for k, t in enumerate(texts, first)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, _found string, kept int"
        )

    return build


@pytest.fixture
def prose():
    """Reproducible invented prose: prose(seed, words)."""

    def write(seed, words=120, syllables=("ta", "ri", "mon", "sel", "ko", "vu", "der", "an")):
        rng = random.Random(seed)
        made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
        return ". ".join(" ".join(made[k : k + 9]).capitalize() for k in range(0, words, 9)) + "."

    return write
