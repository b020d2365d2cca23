import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelsift.llm import token_files
from reelsift.llm.elias_fano import EliasFano
from reelsift.session import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 511, 70_000])
@pytest.mark.parametrize("top", [1, 1000, 1 << 40, 1 << 61])
def test_elias_fano_gives_back_its_values(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top, n))
    data = EliasFano.of(values).to_bytes()
    found, size = EliasFano.from_bytes(memoryview(data + b"more"))
    assert size == len(data)
    assert (found.select(np.arange(n)) == values).all()
    if n > 1000:
        assert len(data) * 8 < n * (np.log2(max(top / n, 1)) + 3.2)
    with pytest.raises(IndexError):
        found.select(np.array([n]))


def test_elias_fano_refuses_descending_values():
    with pytest.raises(ValueError):
        EliasFano.of(np.array([3, 2]))


def texts():
    rng = random.Random(3)
    odd = [None, "", "  \t\n", "Hello WORLD's", "é É ΑΣ Σ", "a\x1cb c d \x85e", "<|endoftext|> x<|startoftext|>y", "漢字かな" * 50, "x" * 5000,
           "word " * 30_000]
    return odd + ["".join(rng.choice("abcdeéß漢 \n.,'s12") for _ in range(rng.randrange(80))) for _ in range(300)]


@pytest.mark.parametrize("shard_ids", [200, token_files.SHARD_IDS])
def test_files_hold_what_the_library_encodes(spark, docs, shard_ids):
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts())]
    shuffled = random.Random(1).sample(rows, len(rows))
    folder = new_run_dir(spark, "token-test")
    token_files.write(docs(shuffled), token_files.read_tokenizer(PATH), folder, end_id=1, shard_ids=shard_ids)
    got = sorted(token_files.read(spark, folder).collect())
    start = 0
    for (doc_id, text), row in zip(rows, got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        start += len(ids)


def test_single_documents_are_found_in_a_shard():
    parts = [np.array(x) for x in ([5, 6, 1], [1], [70_000, 1])]
    shard = token_files.TokenShard(token_files.TokenShard.packed([None, 3, 9], np.array([3, 1, 2]), parts, 4) + b"\n")
    assert [shard.document(i).tolist() for i in range(3)] == [p.tolist() for p in parts]
    assert shard.unnamed == 1 and shard.doc_ids[1:].tolist() == [3, 9]
    with pytest.raises(ValueError):
        token_files.TokenShard(b"something else, long enough")


def test_missing_and_repeated_ids_and_an_empty_table(spark, docs):
    tokenizer = token_files.read_tokenizer(PATH)
    folder = new_run_dir(spark, "token-test")
    token_files.write(docs([(4, "a"), (None, "b c"), (4, "a"), (None, None), (4, "d e f")]), tokenizer, folder, end_id=1)
    got = token_files.read(spark, folder).orderBy("start").collect()
    assert [r.id for r in got] == [None, None, 4, 4, 4]
    assert sorted(r.n_tokens for r in got[:2]) == [1, 3] and sorted(r.n_tokens for r in got[2:]) == [2, 2, 4]
    folder = new_run_dir(spark, "token-test")
    token_files.write(docs([]), tokenizer, folder, end_id=1)
    assert token_files.read(spark, folder).collect() == []


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tasks_of_a_worker_share_the_encoder():
    definition = token_files.read_tokenizer(PATH)
    assert token_files.encoder_of(definition) is token_files.encoder_of(str(definition))
