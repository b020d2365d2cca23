import hashlib
import re

from reelsift.llm import exact_dedup
from reelsift.llm.exact_dedup import exact_duplicates

# Made-up rows: copies that differ in spacing, a null, an empty text and a repeated row.
ROWS = [(5, "same text"), (2, "sametext"), (9, "same\ttext\n"), (1, "other"), (3, None), (4, ""), (6, " \n"),
        (7, "non breaking"), (8, "nonbreaking"), (10, "twice"), (10, "twice"), (None, "no id"), (11, "x" * 300_000)]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((i, t or ""))
    out = []
    for key, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] or 0))[0]
        out += [(i, keep, len(members), hashlib.sha256(key.encode()).hexdigest()) for i, _ in members]
    return out


def test_groups_like_a_plain_dictionary(docs):
    got = exact_duplicates(docs(ROWS).repartition(5)).collect()
    key = lambda r: (r[0] or 0, r[1:])
    assert sorted([(r.id, r.keep_id, r.group_size, r.digest.hex()) for r in got], key=key) == sorted(expected(ROWS), key=key)


def test_one_row_of_each_group_stays(docs):
    got = exact_duplicates(docs(ROWS)).collect()
    kept = [r.digest for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.digest for r in got})


def test_many_copies_across_partitions(docs):
    rows = [(i, f"text {i % 40}" if i % 3 else "hot") for i in range(3000)]
    got = exact_duplicates(docs(rows).repartition(7)).collect()
    assert sorted((r.id, r.keep_id, r.group_size, r.digest.hex()) for r in got) == sorted(expected(rows))


def test_ranges_give_the_same_groups_and_few_false_suspects(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_BITS", 1 << 13)
    rows = [(i, f"text {i % 2800}") for i in range(3000)]
    df = docs(rows).repartition(5)
    got = exact_duplicates(df).collect()
    assert sorted((r.id, r.keep_id, r.group_size, r.digest.hex()) for r in got) == sorted(expected(rows))
    suspects = exact_dedup.possibly_repeated(exact_dedup.digests(df, "doc_id", "text")).where("repeated").count()
    assert 400 <= suspects < 700


def test_empty_table(docs):
    assert exact_duplicates(docs([])).collect() == []
