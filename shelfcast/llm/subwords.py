"""Encoding and decoding texts with a SentencePiece BPE vocabulary.

A text is a run of marked words (blanks shown as ``▁`` in front) and no piece
crosses a word's start. The distinct words of a batch are sorted, which walks
their trie depth-first: a word keeps the forward states of the prefix that it
shares with the one before and only the rest is computed. A forward state is
the last piece of a prefix. With merge ranks instead of probabilities the sum
of scores does not decide; the right last piece is the only one that merging
would leave apart from the state before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

BLANK = "▁"
WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
CACHED_BYTES = 16_000_000  # of remembered words and their ids, per worker
CACHED_PAIRS = 300_000  # of remembered neighbours
NEVER = -1e30
Merge = tuple[float, str, str]  # score, first and last part after it


def marked_words(text: str) -> list[str]:
    """The words with their leading blanks, shown as marks; single blanks need no pattern."""
    if not text:
        return []
    if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
        return WORDS.findall(BLANK + text.replace(" ", BLANK))
    return (BLANK + text.replace(" ", f" {BLANK}")).split(" ")


class SubwordModel:
    """Pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): k for k, p in enumerate(self.pieces) if model.is_byte(k)}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.shown = [p.replace(BLANK, " ") for p in self.pieces]
        for b, k in self.bytes.items():
            if b < 128:
                self.shown[k] = chr(b)
        self.partial = np.array([self.byte_of.get(k, 0) > 127 for k in range(len(self.pieces))])
        special = {k for k in range(len(self.pieces)) if model.is_control(k) or model.is_unknown(k) or model.is_byte(k)}
        ids = {p: k for k, p in enumerate(self.pieces) if k not in special}
        self.score = {p: model.get_score(k) for p, k in ids.items()}
        self.code = {p: k.to_bytes(4, "little") for p, k in ids.items()}
        self.apart: dict[str, dict[str, bool]] = {p: {} for p in ids}  # piece -> piece before it -> stay apart
        self.pairs = 0
        self.words: dict[str, bytes] = {}  # ids of known words, 4 bytes each
        self.words_size = 0

    @lru_cache(maxsize=50_000)
    def merges(self, piece: str) -> list[Merge] | None:
        """How merging alone builds ``piece`` from its characters; None if it ends in several parts."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return None
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging both together leaves them as they are.

        The best merge is always next, the leftmost of equals. So the two
        pieces grow side by side, and they stay apart if the parts that touch
        never form a better piece than both next steps.
        """
        before, after = self.merges(left), self.merges(right)
        if before is None or after is None:
            return False
        if not left:
            return True
        i = j = 0
        end, start = left[-1], right[0]
        while True:
            grow_left = before[i][0] if i < len(before) else NEVER
            grow_right = after[j][0] if j < len(after) else NEVER
            across = self.score.get(end + start, NEVER)
            if across > grow_left and across >= grow_right and across != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left >= grow_right:
                end, i = before[i][2], i + 1
            else:
                start, j = after[j][1], j + 1

    def remember(self, left: str, right: str) -> bool:
        if self.pairs >= CACHED_PAIRS:
            self.apart, self.pairs = {p: {} for p in self.code}, 0
        self.pairs += 1
        fits = self.apart[right][left] = self.stay_apart(left, right)
        return fits

    def learn(self, words: set[str]) -> None:
        """Encode new words in sorted order, reusing the states of common prefixes."""
        before, states = "", [""]  # states[k]: last piece of the first k characters
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while True:  # only one start fits, and pieces are short
                    piece = word[start:end]
                    if (known := self.apart.get(piece)) is not None:
                        last = states[start]
                        if (fits := known.get(last)) is None:
                            fits = self.remember(last, piece)
                        if fits:
                            break
                    elif start == end - 1 and self.stay_apart(states[start], piece):
                        break
                    start -= 1
                states.append(piece)
            before, codes, end = word, [], len(word)
            while end:
                piece = states[end]
                codes.append(self.code.get(piece) or self.spelled(piece))
                end -= len(piece)
            codes.reverse()
            ids = self.words[word] = b"".join(codes)
            self.words_size += len(ids) + 4 * len(word) + 200

    def spelled(self, character: str) -> bytes:
        """The ids of the bytes of a character that is no piece."""
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in character.encode("utf-8"))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [marked_words(t) for t in texts]
        if self.words_size > CACHED_BYTES:
            self.words, self.words_size = {}, 0
        if new := set().union(*split).difference(self.words):
            self.learn(new)
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), dtype=np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        partial = self.partial[ids]  # bytes that are characters only together
        if not partial.any():
            return "".join(map(self.shown.__getitem__, ids.tolist()))[1:]
        out = [bytes([self.byte_of[k]]) if b else self.shown[k].encode() for k, b in zip(ids.tolist(), partial)]
        return b"".join(out).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def load_subwords(model_file: str) -> SubwordModel:
    return SubwordModel(model_file)


def encode_batches(model_file: str, together: int = 500) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode batches of (key, text), a few hundred texts at a time, so that a task never holds the ids of many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_subwords(model_file)
        for batch in batches:
            for k in range(0, batch.num_rows, together):
                keys, texts = batch.slice(k, together).columns
                texts = [t or "" for t in texts.to_pylist()]
                ids = model.encode(texts)
                sizes = np.array([len(row) for row in ids], dtype=np.int64)
                restored = [model.decode(row) == t for row, t in zip(ids, texts)]
                listed = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([keys, pa.array(sizes), listed, pa.array(restored)], names=["key", "n_tokens", "ids", "restored"])

    return run


def encode_documents(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of tokens, their ids, and whether decoding them gives the text back.

    NULL and empty texts have no tokens. Only texts that hold the mark ``▁``
    itself are not restored: it comes back as a blank. Repeated rows get one
    answer each.
    """
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, ids array<int>, restored boolean"
    return docs.select(key, text).mapInArrow(encode_batches(model_file), schema).withColumnRenamed("key", key)
