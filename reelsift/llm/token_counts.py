"""Count the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming keeps, for each position, the best total score
and the number of pieces that gives it. Among equal scores the longest last
piece wins, which is how the ``tokenizers`` library's unigram model decides.
No piece continues past a word's end into the next space, so words are
independent and each task solves a frequent word once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MEMO_WORDS, MEMO_CHARS = 500_000, 40  # what a task remembers at most: so many words of at most so many characters


@dataclass
class Vocabulary:
    """Pieces with their scores; characters outside it cost one token a byte."""

    pieces: dict[str, float]
    lowest: float  # of all scores, those of special tokens included
    _memo: dict[str, int] = field(default_factory=dict, repr=False)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __post_init__(self):
        joins = [p for p in self.pieces if re.search(f"[^{SPACE}]{SPACE}", p)]
        if joins:
            raise ValueError(f"pieces that reach over a word's end can't be counted by word: {joins[:5]}")

    def __getstate__(self):
        return {"pieces": self.pieces, "lowest": self.lowest, "_memo": {}, "_automaton": None}

    def _solve(self, word: str) -> int:
        """The number of tokens on the best path over one word."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece, score in self.pieces.items():
                self._automaton.add_word(piece, (len(piece), score))
            self._automaton.make_automaton()
        unknown = self.lowest - UNKNOWN_PENALTY
        n = len(word)
        best, count, single = [None] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        best[0] = 0.0
        done = 0

        def close(end: int) -> None:
            """Offer the unknown character to every position up to ``end`` that no one-character piece reaches."""
            nonlocal done
            while done < end:
                done += 1
                if not single[done]:
                    score = best[done - 1] + unknown
                    if best[done] is None or score > best[done]:
                        best[done], count[done] = score, count[done - 1] + len(word[done - 1].encode())

        # Matches come by their end, the longest first.
        for last, (length, piece_score) in self._automaton.iter(word):
            end = last + 1
            close(last)
            start = end - length
            score = best[start] + piece_score
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[start] + 1
            single[end] |= length == 1
        close(n)
        return count[n]

    def count(self, text: str) -> int:
        """Tokens of a text; an empty text has none."""
        if not text:
            return 0
        memo, total = self._memo, 0
        for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+$", SPACE + text.replace(" ", SPACE)):
            n = memo.get(word)
            if n is None:
                n = self._solve(word)
                if len(word) <= MEMO_CHARS:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    memo[word] = n
            total += n
        return total


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces and scores of a sentencepiece model file; special and byte tokens match no text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, min(model.get_score(i) for i in ids))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) for every input row; null and empty texts have 0 tokens.

    Nothing shuffles. A task's memory is bounded by its longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                texts = batch.column(1).slice(part.first, len(part)).to_pylist()
                counts = np.fromiter((shared.value.count(t or "") for t in texts), np.int64, len(texts))
                yield pa.record_batch({"id": batch.column(0).slice(part.first, len(part)), "n_tokens": pa.array(counts)})

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, "id long, n_tokens long")
