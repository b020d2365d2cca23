import os
import random

import pytest
import tiktoken

from reelsift.llm import byte_bpe

TEXTS = [None, "", " ", "  \n\t x", "Don't we'll THEY'RE 123 4५६", "naïve  café 　x", "\x1c\x1d\x85 a", "漢字かな 🙂🙂", "a" * 2000,
         "<|endoftext|>", "İ ß ŉ́", "the same the same", "\x00\r\n\r\n  end  ", "word " * 50_000]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, ranks, monkeypatch):
    rng = random.Random(4)
    rows = list(enumerate(TEXTS)) + [(100 + i, "".join(rng.choice("abé ñ\n'sT1.,—漢 ") for _ in range(rng.randrange(80)))) for i in range(600)]
    rows += [(7, "repeated id"), (None, "no id")]
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs(rows).repartition(5), ranks)
    got = [(r.id, list(r.tokens), bytes(r.bytes)) for r in byte_bpe.decode(encoded, ranks).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted([(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows], key=key)


def test_empty_table(docs, ranks):
    assert byte_bpe.decode(byte_bpe.encode(docs([]), ranks), ranks).collect() == []
    assert [tuple(r) for r in byte_bpe.encode(docs([(1, None)]), ranks).collect()] == [(1, [])]


def test_words_keep_their_punctuation_and_long_ones_are_split():
    cut = byte_bpe.word_splitter()
    assert cut("One,  two.\n") == ["One,", "  two.", "\n"]
    assert cut("漢字。" * 20) == ["漢字", "。"] * 20
    assert cut("a\u3000 b") == ["a", "\u3000", " b"]
