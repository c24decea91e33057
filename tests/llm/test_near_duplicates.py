import random
from collections import Counter
from itertools import combinations

from shelfcast.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicates


def shingles(text, size=4):
    words = (text or "").lower().split()
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def brute_force(texts):
    """Smallest id reachable over all pairs that are similar enough."""
    root = {k: k for k in range(1, len(texts) + 1)}
    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(root, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_groups_equal_brute_force(frame, prose):
    texts = [None, "", "one two", "One TWO", "one two three four"]
    for seed in range(12):
        words = prose(seed, 150).split()
        texts.append(" ".join(words))
        for edits in (0, 1, 3, 6, 12):
            changed = list(words)
            for k in range(edits):
                changed[(17 * seed + 23 * k) % len(words)] = f"edit{k}"
            texts.append(" ".join(changed))
    found = {r.doc_id: r for r in near_duplicates(frame(texts), Similarity(4, 80)).collect()}
    assert {k: r.component_id for k, r in found.items()} == brute_force(texts)
    assert all(r.n_shingles == len(shingles(texts[k - 1])) for k, r in found.items())


def test_one_document_of_a_group_stays_with_its_columns(frame, prose):
    docs = frame([prose(1), prose(1), prose(2), None])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 3, 4}


def test_rows_that_repeat_a_key_are_told_apart(frame, prose):
    a, b, c = prose(1), prose(2), prose(3)
    docs = frame([a]).union(frame([a, b, b], 5).replace({6: 5, 7: 5}, subset=["doc_id"])).union(frame([c, c, None], 9).replace({10: 9}, subset=["doc_id"]))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == [(1, a), (5, b), (9, c), (11, "")]
    near = a + " one more"
    both = frame([a, near]).replace({2: 1}, subset=["doc_id"])
    assert drop_near_duplicates(both).count() == 1


def test_empty_table(frame):
    assert near_duplicates(frame([])).count() == 0


def test_a_large_group_of_near_copies_equals_brute_force(frame, prose):
    """Copies of one text, each with its own edits, around the limit: many pairs link only through one another."""
    rng, words = random.Random(8), prose(1, 80).split()
    texts = []
    for k in range(1500):
        changed = list(words)
        for j in range(rng.choice((0, 1, 1, 2, 3))):
            changed[rng.randrange(len(words))] = f"edit{rng.randrange(400) if rng.random() < 0.7 else k}-{j}"
        texts.append(" ".join(changed))
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(texts), Similarity(4, 80)).collect()}
    assert found == linked_by_counting(texts)


def linked_by_counting(texts):
    """All links from counts of shared shingles, then the smallest id reachable."""
    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    holders, root = {}, {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for b, own in sets.items():
        shared = Counter(a for s in own for a in holders.get(s, ()))
        for a, both in shared.items():
            if 100 * both >= 80 * (len(sets[a]) + len(own) - both) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
        for s in own:
            holders.setdefault(s, []).append(b)
    return {k: find(k) for k in sets}
