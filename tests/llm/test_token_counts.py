import os
import random

import pytest
from tokenizers import Tokenizer, models

from reelsift.llm.token_counts import Vocabulary, count_tokens, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def library(vocabulary):
    """The same pieces in the tokenizers library, with a token for every byte."""
    extra = [("<unk>", 0.0), *((f"<0x{b:02X}>", vocabulary.lowest) for b in range(256))]
    return Tokenizer(models.Unigram([*extra, *vocabulary.pieces.items()], unk_id=0, byte_fallback=True))


def expected(tokenizer, text):
    return len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0


TEXTS = ["", " ", "  two  spaces ", "Hello world", "naïve café\n\nnew line\ttab", "漢字かな交じり文", "🙂🙂 emoji", "a" * 3000, "x\x00y", "İstanbul ß",
         "the " * 5000]


def test_counts_equal_the_library(spark, docs, vocabulary):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("abcdeéß漢 ▁\n.,") for _ in range(rng.randrange(60))) for _ in range(500)]
    tokenizer = library(vocabulary)
    got = dict(count_tokens(docs(list(enumerate(texts))), vocabulary).collect())
    assert got == {i: expected(tokenizer, t) for i, t in enumerate(texts)}


def test_ties_go_to_the_longest_last_piece():
    rng = random.Random(6)
    for _ in range(30):  # few distinct scores, so that most texts have ties
        pieces = {"".join(rng.choice("ab") for _ in range(rng.randrange(1, 5))): -float(rng.randrange(1, 4)) for _ in range(12)}
        vocabulary = Vocabulary(pieces, min(pieces.values()))
        tokenizer = library(vocabulary)
        for _ in range(40):
            text = "".join(rng.choice("ab ") for _ in range(rng.randrange(1, 25)))
            assert vocabulary.count(text) == expected(tokenizer, text), (pieces, text)


def test_null_text_and_empty_table(docs, vocabulary):
    assert count_tokens(docs([(1, None), (None, "a")]), vocabulary).collect() == [(1, 0), (None, 1)]
    assert count_tokens(docs([]), vocabulary).collect() == []


def test_pieces_over_a_word_end_are_refused():
    with pytest.raises(ValueError):
        Vocabulary({"a▁b": -1.0}, -1.0)
