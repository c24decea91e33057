import math
import re
from collections import Counter

from shelfcast.llm import lexical_search
from shelfcast.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    """Score every document for every item."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for d, c in counts:
            m = 50 + (50 * sum(c.values()) * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 20 * m))
                for w in set(terms(text)) if w in c
            )
            if score > 0:
                scored.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranks_equal_scoring_every_document(spark, frame, prose, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 4)  # items in several turns
    texts = [None, "", "?!", "Ta ri", "TA.ri ta", "Ñandú é漢 ta"] + [prose(k, 20 + k) for k in range(150)] + [prose(3, 23)] * 9
    items = [(k, prose(k, 12)) for k in range(7)] + [(7, None), (8, ""), (9, "unheard-of"), (10, "Ñandú TA ta"), (11, "ta")]
    table = spark.createDataFrame(items, "item_id int, text string")
    for k in (1, 5, 50):
        found = sorted(tuple(r) for r in search_documents(frame(texts).repartition(5), table, k).collect())
        assert found == brute_force(list(enumerate(texts, 1)), items, k)


def test_parts_of_a_task_are_searched_in_turn(spark, frame, prose, monkeypatch):
    monkeypatch.setattr(lexical_search, "ENTRIES", 50)
    monkeypatch.setitem(lexical_search.search_parts.__globals__, "ENTRIES", 50)
    texts = [prose(k, 30) for k in range(60)]
    table = spark.createDataFrame([(1, prose(5, 9)), (1, prose(6, 9))], "item_id int, text string")
    found = sorted(tuple(r) for r in search_documents(frame(texts), table, 10).collect())
    assert found == brute_force(list(enumerate(texts, 1)), [(1, prose(5, 9) + " " + prose(6, 9))], 10)


def test_empty_tables_and_repeated_rows(spark, frame):
    items = spark.createDataFrame([(None, "ta"), (2, "ri")], "item_id int, text string")
    assert search_documents(frame([]), items).count() == 0
    assert search_documents(frame(["ta"]), items.limit(0)).count() == 0
    twice = frame(["ta ri", "x"]).union(frame(["ta ri"]))
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in search_documents(twice, items).collect()) == [(0, 1, 1), (0, 2, 1), (2, 1, 1), (2, 2, 1)]
