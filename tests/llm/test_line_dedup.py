import random
import re

import pytest

from reelsift.llm.line_dedup import drop_shared_lines

LONG = "This line is long enough to count"


def key(line):
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), line)


def expected(rows):
    holders = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    drop = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if drop.get(key(x), i) == i]
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


# Made-up rows: varied case and margins, repeats within a document, short, empty and null texts.
ODD = [(1, f"{LONG}\nown line one\n{LONG}"), (2, f"  {LONG.upper()}\t\r\nb"), (3, f"{LONG} \n{LONG}\n"), (4, None), (5, ""),
       (6, "short\nshort"), (7, "short"), (8, "short\n\n"), (9, "É" * 25), (10, "é" * 25), (11, "É" * 25),
       (12, "ninety nine chars.. 　"), (13, "\n".join(f"row {i} of a very long document" for i in range(5000)))]


@pytest.mark.parametrize("batches", [1, 4])
def test_odd_rows(docs, batches):
    got = drop_shared_lines(docs(ODD), batches=batches).collect()
    assert {r.doc_id: (r.text, r._n_lines, r._n_dropped) for r in got} == expected(ODD)
    assert got[0].id == "x"  # other columns pass through


def test_random_corpora_match_a_dictionary(docs):
    rng = random.Random(3)
    pool = [f"{'ab'[i % 2]} shared sentence number {i}" for i in range(60)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(8)))) for i in range(400)]
    got = drop_shared_lines(docs(rows).repartition(6), batches=7).collect()
    assert {r.doc_id: (r.text, r._n_lines, r._n_dropped) for r in got} == expected(rows)


def test_rows_without_an_id_and_an_empty_table(docs):
    got = drop_shared_lines(docs([(None, LONG), (1, LONG), (2, LONG), (3, LONG)])).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, ""), (1, ""), (2, ""), (3, LONG)}
    assert drop_shared_lines(docs([])).collect() == []
