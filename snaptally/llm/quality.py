"""A quality classifier that reads raw bytes.

A small convolutional network in numpy.  A text is cut into chunks of
CHUNK bytes that overlap by the width of a filter; learned filters slide over
each chunk and the strongest answer of each filter in the chunk is kept.  The
mean and the largest answer over all chunks are combined into one probability,
so every part of a text of any length counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.fitting import fit_in_task
from snaptally.llm.text_arrays import ragged, slices, utf8

WIDTH = 12
STRIDE = 4
CHUNK = 256
DEPTH = 6
FILTERS = 24
#: Labelled documents that the network is fitted on, at most.
SAMPLE = 3000
#: Bytes of text that the sample holds, at most.
SAMPLE_BYTES = 24 << 20
EPOCHS = 8
#: A document is good from this probability on.
GOOD = 0.3


@dataclass
class Network:
    """Byte vectors, filters over WIDTH bytes, and the weights of the last layer."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    @staticmethod
    def fresh(seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        return Network(
            rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            rng.normal(0, 1 / np.sqrt(WIDTH * DEPTH), (WIDTH * DEPTH, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), 0.0)


def _windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts padded with zero bytes; begin of each chunk's first window; chunks of each text.

    Every text starts at a multiple of CHUNK, so its score does not depend on
    its neighbours.
    """
    size = np.diff(at)
    chunks = np.maximum(-(-size // CHUNK), 1)
    start = (np.cumsum(chunks) - chunks) * CHUNK
    padded = np.zeros(int(chunks.sum()) * CHUNK + WIDTH, np.uint8)
    padded[ragged(start, size)] = data
    return padded, start, chunks


def _answers(net: Network, padded: np.ndarray) -> np.ndarray:
    """Every filter's answer at every window: (chunks, windows in a chunk, filters)."""
    vectors = net.embed[padded]
    count = (len(padded) - WIDTH) // STRIDE
    step = vectors.strides[0]
    view = np.lib.stride_tricks.as_strided(
        vectors, (count, WIDTH * DEPTH), (STRIDE * step, vectors.itemsize), writeable=False)
    return (view @ net.filters).reshape(-1, CHUNK // STRIDE, FILTERS)


def _features(best: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    start = np.cumsum(chunks) - chunks
    return np.hstack((np.add.reduceat(best, start) / chunks[:, None].astype(np.float32),
                      np.maximum.reduceat(best, start)))


def score(net: Network, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The probability that each text is good; an empty text has one too."""
    if len(at) < 2:
        return np.zeros(0)
    padded, _, chunks = _windows(data, at)
    best = np.maximum(_answers(net, padded).max(1) + net.bias, 0)
    return 1 / (1 + np.exp(-(_features(best, chunks) @ net.out + net.out_bias).astype(float)))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit the network by Adam; the gradient of a largest answer goes to its window."""
    net = Network.fresh(seed)
    if not len(texts):
        return net
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    net.out_bias = float(np.log(share / (1 - share)))
    names = ("embed", "filters", "bias", "out", "out_bias")
    first = {k: np.zeros_like(np.asarray(getattr(net, k), np.float32)) for k in names}
    second = {k: v.copy() for k, v in first.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), 32):
            some = order[lo:lo + 32]
            data = np.frombuffer(b"".join(texts[i] for i in some), np.uint8)
            at = np.concatenate(([0], np.cumsum([len(texts[i]) for i in some])))
            step += 1
            for name, slope in _gradient(net, data, at, labels[some]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                change = (0.01 * first[name] / (1 - 0.9**step)
                          / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6))
                setattr(net, name, getattr(net, name) - change)
    net.out_bias = float(net.out_bias)
    return net


def _gradient(net: Network, data: np.ndarray, at: np.ndarray,
              labels: np.ndarray) -> dict[str, np.ndarray]:
    padded, _, chunks = _windows(data, at)
    answers = _answers(net, padded)
    where = answers.argmax(1)
    best = np.maximum(np.take_along_axis(answers, where[:, None], 1)[:, 0] + net.bias, 0)
    features = _features(best, chunks)
    guess = 1 / (1 + np.exp(-(features @ net.out + net.out_bias)))
    error = ((guess - labels) / len(labels)).astype(np.float32)
    doc = np.repeat(np.arange(len(chunks)), chunks)
    to_mean = error[:, None] * net.out[:FILTERS] / chunks[:, None]
    to_most = error[:, None] * net.out[FILTERS:]
    top = best == features[doc, FILTERS:]
    slope = (to_mean[doc] + to_most[doc] * top) * (best > 0)
    begin = np.arange(len(best))[:, None] * CHUNK + where * STRIDE
    seen = padded[begin[..., None] + np.arange(WIDTH)]  # (chunks, filters, WIDTH)
    vectors = net.embed[seen].reshape(len(best), FILTERS, WIDTH * DEPTH)
    filters = np.einsum("cf,cfk->kf", slope, vectors)
    back = (slope[..., None] * net.filters.T[None]).reshape(-1, DEPTH)
    embed = np.stack([np.bincount(seen.ravel(), back[:, k], minlength=256)
                      for k in range(DEPTH)], 1)
    return {"embed": embed.astype(np.float32), "filters": filters + 1e-5 * net.filters,
            "bias": slope.sum(0), "out": features.T @ error + 1e-4 * net.out,
            "out_bias": error.sum()}


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document never serves for learning: one in five, by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fit the network on at most ``sample`` labelled documents.

    The sample is drawn by a hash of the id from all labelled documents that
    are not held out, up to SAMPLE_BYTES of text.  Labels other than 0 and 1
    and ids that are null are left out.  Without any label every text scores
    one half.
    """
    chosen = (labels.select(labels["doc_id"].cast("long").alias("doc_id"),
                            labels["quality"].cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = (docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                         F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
             .join(F.broadcast(chosen), "doc_id")
             .withColumn("order", F.xxhash64("doc_id", "text")))
    # ids and sizes first, so that the fit never gets more text than the bound
    sizes = texts.select("order", F.length("text").alias("bytes")).toPandas().sort_values("order")
    last = sizes["order"][sizes["bytes"].cumsum() <= SAMPLE_BYTES].max()
    if not len(sizes) or np.isnan(last):
        return Network.fresh()

    def fit_rows(rows: pa.Table) -> Network:
        rows = rows.sort_by([("order", "ascending"), ("label", "ascending")])
        return fit(rows["text"].to_pylist(), rows["label"].to_numpy())

    return fit_in_task(texts.where(F.col("order") <= int(last)).select("order", "text", "label"),
                       fit_rows)


def scores(docs: DataFrame, net: Network) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score(shared.value, *utf8(part.column("text"))))],
                    ["doc_id", "score"])

    picked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return picked.mapInArrow(run, "doc_id long, score double")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` holds doc_id and quality (1 good, 0 bad) for some documents.
    Only texts are read for a score.  predicted is 1 from a score of GOOD on.
    """
    return (scores(docs, learn(docs, labels))
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is predicted good, all columns kept."""
    net = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))
    kind = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                yield part.filter(pa.array(score(net.value, *utf8(part.column("text"))) >= GOOD))

    return docs.mapInArrow(run, kind)
