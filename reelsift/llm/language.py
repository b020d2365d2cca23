"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed-length windows. In each window, filters of several
widths slide over byte embeddings, the strongest response of each filter feeds
a softmax over the languages, and a text's probabilities are the mean of its
windows'. The network is trained in numpy on a bounded sample of labelled
windows and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes

UNDETERMINED = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8       # of each width
EMBEDDING = 8
TEXTS_PER_LANGUAGE = 1500  # the training sample has about so many texts of a language at most
WINDOWS_PER_TEXT = 3
BATCH_BYTES = 1 << 20
PAD = 32
SURE = 0.9        # a label gives way to a prediction of at least this score


def _windows(texts: text_bytes.Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts (the last of a text is padded), and each text's number of windows."""
    sizes = np.diff(texts.offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (texts.offsets[:-1][owner] + place * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < texts.offsets[1:][owner][:, None]
    return np.where(inside, texts.data[np.minimum(at, max(texts.data.size - 1, 0))], PAD).astype(np.uint8), counts


@dataclass
class Network:
    languages: list[str]
    embedding: np.ndarray       # 256 x EMBEDDING
    kernels: list[np.ndarray]   # for each width: width x EMBEDDING x FILTERS
    bias: np.ndarray            # one for each filter
    out: np.ndarray             # filters x languages
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it is.

        A filter's response is a sum over its width of values that depend on
        one byte each, so they are looked up, not multiplied.
        """
        best, where = [], []
        for kernel in self.kernels:
            width = len(kernel)
            n = windows.shape[1] - width + 1
            total = np.take(self.embedding @ kernel[0], windows[:, :n], axis=0)
            for k in range(1, width):
                total += np.take(self.embedding @ kernel[k], windows[:, k:k + n], axis=0)
            where.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, where[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), np.concatenate(where, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.responses(windows)[0] @ self.out + self.out_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 256,
          rate: float = 0.01, seed: int = 1) -> Network:
    """Fit by Adam on the cross-entropy; each batch has the languages in equal shares."""
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    net = Network(languages, draw(0.5, 256, EMBEDDING), [draw(0.3, w, EMBEDDING, FILTERS) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS), np.float32), draw(0.3, FILTERS * len(WIDTHS), len(languages)),
                  np.zeros(len(languages), np.float32))
    weights = [net.embedding, *net.kernels, net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, max(1, batch // len(languages))) for r in by_language])
        x, y = windows[rows], labels[rows]
        hidden, where = net.responses(x)
        slope = _softmax(hidden @ net.out + net.out_bias)
        slope[np.arange(len(y)), y] -= 1
        slope /= len(y)
        back = (slope @ net.out.T) * (hidden > 0)
        grads = [np.zeros_like(net.embedding), *(np.zeros_like(k) for k in net.kernels), back.sum(0), hidden.T @ slope, slope.sum(0)]
        for i, kernel in enumerate(net.kernels):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            for k in range(len(kernel)):  # only the place of the strongest response has a gradient
                byte = np.take_along_axis(x, where[:, part] + k, axis=1)
                grads[1 + i][k] = np.einsum("bfe,bf->ef", net.embedding[byte], back[:, part])
                np.add.at(grads[0], byte, back[:, part, None] * kernel[k].T)
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> Network | None:
    """Train on a sample of the labelled rows, drawn by a hash of the id from all of them.

    Of each language about ``texts_per_language`` texts are drawn (all of a
    rarer one), and from each text windows at random places. Rows without a
    label or text are left out; returns None when no row is left.
    """
    labelled = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & (F.length("text") > 0))
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    share = (F.xxhash64("id", F.lit("train")) / float(1 << 64) + 0.5) * F.col("n")
    place = F.pmod(F.xxhash64("id", "k"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1)))
    sample = (
        labelled.join(F.broadcast(counts.withColumnRenamed("label", "of")), F.col("label") == F.col("of"))
        .where(share < texts_per_language)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_TEXT))))
        .select("label", F.substring("text", place.cast("int") + 1, F.lit(WINDOW)).alias("text")).toArrow()
    )
    if not sample.num_rows:
        return None
    labels = sample["label"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    order = np.argsort(languages)
    windows, kinds, done = [], labels.indices.to_numpy(), 0
    owners = []
    for part in text_bytes.slices(sample["text"].combine_chunks()):
        found, n = _windows(part)
        full = np.concatenate([[True], np.zeros(max(len(found) - 1, 0), bool)])[:len(found)]
        full[np.cumsum(n)[:-1][np.cumsum(n)[:-1] < len(found)]] = True  # the first window of each
        windows.append(found[full])
        owners.append(done + np.flatnonzero(n))
        done += len(part)
    rank = np.argsort(order)
    return train(np.concatenate(windows), rank[kinds[np.concatenate(owners)]], [languages[i] for i in order])


def _predicted(column: pa.Array, network: Network | None) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Runs of a column's texts: the place of the first, and all their languages and scores."""
    for part in text_bytes.slices(column, BATCH_BYTES):
        texts = column.slice(part.first, len(part))
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
        if network is not None and letters.any():
            windows, counts = _windows(part)
            chances = np.concatenate([network.probabilities(windows[i:i + 8192]) for i in range(0, len(windows), 8192)])
            bounds = np.concatenate([[0], np.cumsum(counts)])
            mean = text_bytes.sums_by_text(chances, bounds) / np.maximum(counts, 1)[:, None]
            names[letters] = np.array(network.languages, object)[mean.argmax(1)[letters]]
            scores[letters] = np.clip(mean.max(1)[letters], 0, 1)
        yield part.first, pa.array(names, pa.string()), pa.array(scores)


def with_languages(docs: DataFrame, network: Network, text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """The same rows, with the predicted language where there is none or the text is surely in another one."""
    net = docs.sparkSession.sparkContext.broadcast(network)

    def predict(texts: pa.Array, labels: pa.Array) -> pa.Array:
        found = [pa.array([], pa.string())]
        for first, names, scores in _predicted(texts, net.value):
            own = labels.slice(first, len(names))
            found.append(pc.if_else(pc.and_(own.is_valid(), pc.less(scores, SURE)), own, names))
        return pa.concat_arrays(found)

    return docs.withColumn(label_col, F.arrow_udf(predict, "string", F.ArrowUDFType.SCALAR)(F.col(text_col), F.col(label_col)))


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score) for every input row.

    ``und`` with score 0 stands for a null text, one without any letter, or no
    trained network. Every window of a text counts.
    """
    net = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches):
        for batch in batches:
            for first, names, scores in _predicted(batch.column(1), net.value):
                yield pa.record_batch({"id": batch.column(0).slice(first, len(names)), "lang": names, "score": scores})

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(predict, "id long, lang string, score double")


def part_of(id_col: Column, parts: int) -> Column:
    """A row's part of a fixed split: CRC-32 of the id's decimal digits, modulo ``parts`` (null counts as empty)."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % parts
