"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms'
vectors is the weight of their meeting in one text, so the model can learn that
an insult near the name of a group says more than both do apart. Terms are
letter runs, lower-cased and hashed; only their presence counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes

HASH_BITS = 20
FACTORS = 4
SAMPLE_ROWS = 20_000  # labelled texts to learn from, about, drawn from all of them
MIN_TEXTS = 5         # terms in fewer texts of the sample have no weight
COMMON_SHARE = 0.05   # terms in this share of the sample's texts may matter in pairs, whatever they say alone
TELLING = 3.5         # rarer terms need a count of toxic texts this many standard deviations from chance, or a telling partner


def terms(texts: text_bytes.Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text: (text, term) in order. ``known`` keeps only marked terms."""
    found = text_bytes.words(texts, text_bytes.NOT_A_LETTER)
    hashed = (text_bytes.word_hashes(texts, found) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    owner = text_bytes.owners(found.bounds)
    if known is not None:
        kept = known[hashed]
        hashed, owner = hashed[kept], owner[kept]
    both = np.unique((owner << HASH_BITS) | hashed)
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)


@dataclass
class Machine:
    bias: float
    known: np.ndarray    # by hashed term
    weights: np.ndarray  # one row a term: its weight, then its vector

    def margins(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return self.bias + _sums(self.weights[term], np.searchsorted(text, np.arange(n + 1)))[0]


def _sums(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's linear and pairwise part, and the sum of its terms' vectors."""
    vectors = rows[:, 1:]
    total = text_bytes.sums_by_text(np.concatenate([rows, vectors * vectors], axis=1), bounds)
    k = vectors.shape[1]
    together = total[:, 1:1 + k]
    return total[:, 0] + 0.5 * (together**2 - total[:, 1 + k:]).sum(1), together


def _chance(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margin))


def _telling_with(text: np.ndarray, term: np.ndarray, labels: np.ndarray, known: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """The ``rare`` terms whose meeting with some ``known`` term changes how often texts with that term are toxic.

    The bar follows the number of pairs looked at, so that chance alone lets through about one of them.
    """
    names = np.flatnonzero(rare)
    telling = np.zeros(len(names), bool)
    is_rare, is_known = rare[term], known[term]
    place, owner = np.searchsorted(names, term[is_rare]), text[is_rare]
    bounds = np.searchsorted(owner, np.arange(len(labels) + 1))
    order = np.argsort(term[is_known], kind="stable")
    partner, holders = term[is_known][order], text[is_known][order]
    starts = np.flatnonzero(np.diff(partner, prepend=-1))
    bar = np.log(max(len(starts) * len(names), 2))
    for rows in np.split(holders, starts[1:]) if len(names) else []:
        counts = bounds[rows + 1] - bounds[rows]
        met = place[np.repeat(bounds[rows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        n = np.bincount(met, minlength=len(names))
        toxic = np.bincount(met, np.repeat(labels[rows], counts), minlength=len(names))
        usual = (labels[rows].sum() + 0.5) / (len(rows) + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            unlikely = np.nan_to_num(toxic * np.log(toxic / (n * usual))) + np.nan_to_num((n - toxic) * np.log((n - toxic) / (n * (1 - usual))))
        telling |= (n >= MIN_TEXTS) & (unlikely >= bar)
    return names[telling]


def train(text: np.ndarray, term: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 256,
          rate: float = 0.2, decay: float = 1e-4, seed: int = 1) -> Machine:
    """Fit by AdaGrad on the logistic loss; (text, term) are sorted by text."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0, 1e-6, 1 - 1e-6)
    size = 1 << HASH_BITS
    texts = np.bincount(term, minlength=size)
    toxic = np.bincount(term, labels[text], minlength=size)
    far = np.abs(toxic - texts * share) >= TELLING * np.sqrt(texts * share * (1 - share))
    enough = texts >= MIN_TEXTS
    known = enough & (far | (texts >= COMMON_SHARE * len(labels)))
    known[_telling_with(text, term, labels, known, enough & ~known)] = True
    weights = np.zeros((size, 1 + FACTORS), np.float32)
    weights[:, 1:] = rng.normal(0, 0.01, (size, FACTORS)) * known[:, None]
    squares = np.full((size, 1 + FACTORS), 1e-6, np.float32)
    bias = float(np.log(share / (1 - share)))
    kept = known[term]
    text, term = text[kept], term[kept]
    bounds = np.searchsorted(text, np.arange(len(labels) + 1))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            counts = bounds[rows + 1] - bounds[rows]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = term[np.repeat(bounds[rows] - ends[:-1], counts) + np.arange(ends[-1])]
            values = weights[ids]
            part, together = _sums(values, ends)
            slope = ((_chance(bias + part) - labels[rows]) / len(rows))
            each = np.repeat(slope, counts)[:, None]
            grads = np.concatenate([each, each * (np.repeat(together, counts, axis=0) - values[:, 1:])], axis=1)
            distinct, at = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(at, g, len(distinct)) for g in grads.T], axis=1) + decay * weights[distinct]
            squares[distinct] += step**2
            weights[distinct] -= rate * step / np.sqrt(squares[distinct])
            bias -= rate * slope.sum()
    return Machine(bias, known, weights)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Learn from about ``sample_rows`` labelled texts, drawn by a hash of the id; rows without a label are left out."""
    labelled = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")).where(
        F.col("label").isNotNull())
    total = labelled.count()
    drawn = labelled.where((F.xxhash64("id", F.lit("train")) / float(1 << 64) + 0.5) * total < sample_rows)

    def hashed(batches):
        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                text, term = terms(part)
                lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32), pa.array(term.astype(np.int32)))
                yield pa.record_batch({"id": batch.column(0).slice(part.first, len(part)),
                                       "label": batch.column(2).slice(part.first, len(part)), "terms": lists})

    sample = drawn.mapInArrow(hashed, "id long, label double, terms array<int>").toArrow().sort_by("id")
    lists = sample["terms"].combine_chunks()
    counts = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    return train(np.repeat(np.arange(len(counts)), counts), lists.flatten().to_numpy().astype(np.int64), sample["label"].to_numpy())


def score(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every input row: the chance of being toxic.

    A text without known terms, a null or an empty one included, has the share of toxic
    texts in the sample; a machine without labelled texts scores all texts near 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def predict(batches):
        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                text, term = terms(part, shared.value.known)
                chances = _chance(shared.value.margins(text, term, len(part)))
                yield pa.record_batch({"id": batch.column(0).slice(part.first, len(part)), "score": pa.array(chances)})

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(predict, "id long, score double")
