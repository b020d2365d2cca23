import random
import re

import pytest

from reelsift.llm import near_dedup


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def expected(rows, k):
    """Components over all pairs, by brute force."""
    sets, root = {i: shingles(t, k) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("limit", [4000, 12])
def test_groups_equal_brute_force(docs, monkeypatch, limit):
    monkeypatch.setattr(near_dedup, "BUCKET_MEMBERS", limit)  # small limits put groups in several tasks
    monkeypatch.setattr(near_dedup, "CLUSTER_MEMBERS", limit)
    rng = random.Random(8)
    # Made-up texts: groups with few and many edits, shared passages, copies, short and empty texts.
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "a b c"), (7, "a b c"), (8, "a b c d")]
    for g in range(25):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([30, 120, 400]))]
        for c in range(rng.choice([1, 2, 5, 40])):
            rows.append((len(rows) + 100, edited(base, rng, rng.randrange(6)) + (" " + passage if g % 3 == 0 else "")))
    rng.shuffle(rows)
    got = {r.id: (r.n_shingles, r.component) for r in near_dedup.near_duplicates(docs(rows).repartition(6), shingle=4).collect()}
    assert got == expected(rows, 4)


def test_chunks_cover_every_allowed_error():
    rng = random.Random(1)
    keys = near_dedup.chunk_keys()
    for _ in range(2000):
        wrong = set(rng.sample(range(near_dedup.PLACES), near_dedup.MOST_ERRORS))
        assert any(not wrong & set(places) for places in keys)


def test_odd_tables(docs):
    assert near_dedup.near_duplicates(docs([])).collect() == []
    got = near_dedup.near_duplicates(docs([(None, "a b c"), (3, "a b c"), (3, "a b c"), (2, "A b c")])).collect()
    assert sorted((r.id or 0, r.component or 0) for r in got) == [(0, 0), (2, 2), (3, 2), (3, 2)]
