import random
import zlib
from collections import Counter

import numpy as np
import sentencepiece
from shelfcast.llm import packing, subwords
from tokenizers import Tokenizer

ODD = [None, "", " ", "a", "a", "word " * 3000, "é漢😀\x00\n\n  x", "<|endoftext|>"]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(frame, tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.json"
    rows = packing.pack_documents(frame(ODD), file, capacity=512).collect()
    reference = Tokenizer.from_file(file)
    lengths = {k: len(reference.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in enumerate(ODD, 1)}
    for k, n in lengths.items():
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(np.cumsum([0, *[r.length for r in pieces]])[:-1])
        assert sum(r.length for r in pieces) == n and all(r.length == 512 for r in pieces[1:])
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512


def test_plans_use_every_length_once_and_no_more_sequences_than_greedy_packing():
    rng = random.Random(3)
    histogram = {n: rng.randint(1, 60) for n in rng.sample(range(1, 2049), 700)}
    plan = packing.plan_sequences(histogram, 2048)
    back = {}
    for content, times in plan:
        assert sum(content) <= 2048
        for n in content:
            back[n] = back.get(n, 0) + times
    assert back == histogram
    lengths = np.array(sorted(histogram))
    greedy = packing.best_fit_rest(lengths, np.array([histogram[n] for n in lengths.tolist()]), 2048)
    assert sum(times for _, times in plan) <= 1.001 * sum(times for _, times in greedy)


def test_an_empty_table_packs_to_nothing(frame, tokenizers):
    assert packing.pack_documents(frame([]), f"{tokenizers}/byte_bpe_50k.json").count() == 0


def test_subword_ids_equal_the_librarys_and_decode_to_the_text(frame, tokenizers, prose):
    file = f"{tokenizers}/piece_bpe_32k.model"
    texts = [*ODD, prose(1), "   three  blanks ", "don't stop"]
    found = {r.doc_id: r for r in subwords.encode_documents(frame(texts), file).collect()}
    reference = sentencepiece.SentencePieceProcessor(model_file=file)
    for k, t in enumerate(texts, 1):
        assert found[k].ids == reference.encode(t or "") and found[k].restored


def test_piece_boundaries_equal_merging_both_together(tokenizers):
    model = subwords.load_subwords(f"{tokenizers}/piece_bpe_32k.model")

    def merged(text):
        parts = list(text)
        while len(parts) > 1:
            scores = [model.score.get(a + b, -1e30) for a, b in zip(parts, parts[1:])]
            if max(scores) == -1e30:
                break
            k = scores.index(max(scores))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    rng, pieces = random.Random(4), sorted(model.score)
    for left, right in [(rng.choice(pieces), rng.choice(pieces)) for _ in range(5000)] + [("aa", "a"), ("a", "aa"), ("é", "é")]:
        assert model.stay_apart(left, right) == (merged(left + right) == [left, right])


def test_small_caches_change_no_ids(tokenizers, prose, monkeypatch):
    file = f"{tokenizers}/piece_bpe_32k.model"
    texts = [prose(k, 200) for k in range(12)]
    whole = [ids.tolist() for ids in subwords.SubwordModel(file).encode(texts)]
    monkeypatch.setattr(subwords, "CACHED_BYTES", 2000)
    monkeypatch.setattr(subwords, "CACHED_PAIRS", 10)
    small = subwords.SubwordModel(file)
    assert [small.encode([t])[0].tolist() for t in texts] == whole


def test_an_empty_table_has_no_subwords(frame, tokenizers):
    assert subwords.encode_documents(frame([]), f"{tokenizers}/piece_bpe_32k.model").count() == 0


def test_the_linear_program_places_most_pieces_without_more_sequences():
    rng = random.Random(6)
    histogram = Counter(min(2048, int(rng.lognormvariate(6.3, 0.9)) + 1) for _ in range(12_000))
    lengths = np.array(sorted(n for n in histogram if n < 2048))
    counts = np.array([histogram[n] for n in lengths.tolist()])
    solution = packing.configuration_program(lengths, counts.astype(float), 2048, 20, 0.02)
    filled = {c: x for c, x in solution.items() if lengths[list(c)].sum() == 2048}
    alone = packing.best_fit_rest(lengths, counts, 2048)
    plan = packing.round_program(filled, 1.0, lengths, counts, 2048)
    configurations = {tuple(lengths[list(c)].tolist()) for c in filled}
    placed = sum(len(c) * times for c, times in plan if c in configurations)
    assert placed > counts.sum() / 2
    assert sum(t for _, t in packing.plan_sequences(histogram, 2048)) <= histogram[2048] + sum(t for _, t in alone)


def test_crc_of_every_piece(frame, tokenizers, prose):
    file, text = f"{tokenizers}/byte_bpe_50k.json", prose(3, 900)
    ids = [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, 0]
    for r in packing.pack_documents(frame([text]), file, capacity=512).collect():
        piece = np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes()
        assert r.ids_crc32 == zlib.crc32(piece)
