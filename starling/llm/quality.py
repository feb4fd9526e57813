"""Score texts for quality with a small convolutional network over their bytes, in NumPy.

Learned filters slide over overlapping chunks of the whole document. Each
filter's strongest response counts, and a weighted sum of them gives one
probability, so a document's length costs time but never hides a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import is_held_out, labelled_sample, learning_rows, read_table
from starling.llm.words import slices

STEP = 8  # bytes from one chunk to the next
CHUNK = 3 * STEP
CHANNELS = 6  # numbers that stand for a byte
FILTERS = 32
SAMPLE_ROWS = 6_000
SAMPLE_BYTES = 32 << 20
FOLDS, HELD_OUT_FOLD = 5, 0
GOOD_FROM = 0.3


class Network(NamedTuple):
    bytes: np.ndarray  # 257 x CHANNELS; the last stands for what lies beyond the text
    filters: np.ndarray  # CHUNK * CHANNELS x FILTERS
    thresholds: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS
    intercept: np.ndarray  # 1


def new_network(seed: int = 11) -> Network:
    draw = np.random.default_rng(seed)
    return Network(*(x.astype(np.float32) for x in (
        draw.normal(0, 0.5, (257, CHANNELS)), draw.normal(0, (CHUNK * CHANNELS) ** -0.5, (CHUNK * CHANNELS, FILTERS)),
        np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS), np.zeros(1))))


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes as rows of STEP, with room after each text for its last chunk, and each text's first row."""
    rows = np.maximum(-(-np.diff(offsets) // STEP), 1) + 2
    first = np.concatenate([[0], np.cumsum(rows)])
    out = np.full(first[-1] * STEP, 256, dtype=np.int16)
    out[np.arange(len(data)) + np.repeat(first[:-1] * STEP - offsets[:-1], np.diff(offsets))] = data
    return out.reshape(-1, STEP), first


def responses(net: Network, rows: np.ndarray) -> np.ndarray:
    """Each filter's response to the chunk that begins at each row; the last two rows begin none."""
    embedded = net.bytes[rows].reshape(len(rows), -1)
    width = STEP * CHANNELS
    total = embedded[:-2] @ net.filters[:width]
    total += embedded[1:-1] @ net.filters[width : 2 * width]
    total += embedded[2:] @ net.filters[2 * width :]
    return total


def predict(net: Network, texts: pa.Array) -> np.ndarray:
    """Probabilities of the texts; null counts as empty."""
    out = np.zeros(len(texts))
    for begin, data, offsets in slices(texts):
        rows, first = padded(data, offsets)
        response = responses(net, rows)
        response[(first[1:-1, None] - [1, 2]).ravel()] = -np.inf  # chunks that reach into the next text
        strongest = np.maximum.reduceat(response, first[:-1])
        total = np.maximum(strongest + net.thresholds, 0) @ net.weights + net.intercept
        out[begin : begin + len(total)] = 1 / (1 + np.exp(-total.astype(float)))
    return out


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 8, batch: int = 32, rate: float = 0.004) -> Network:
    """Learn from whole texts with 0/1 labels by Adam; gradients flow through each filter's strongest chunk."""
    net, step = new_network(), 0
    if len(texts) == 0:
        return net
    means, squares = ([np.zeros_like(p) for p in net] for _ in range(2))
    order = np.random.default_rng(5)
    for epoch in range(passes):
        for chosen in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
            ((_, data, offsets),) = slices(texts.take(pa.array(chosen)), 1 << 40)
            rows, first = padded(data, offsets)
            response = responses(net, rows)
            best = np.stack([a + response[a : b - 2].argmax(0) for a, b in zip(first, first[1:], strict=False)])
            strongest = np.take_along_axis(response, best, 0) + net.thresholds
            active = np.maximum(strongest, 0)
            slope = (1 / (1 + np.exp(-(active @ net.weights + net.intercept))) - labels[chosen]) / len(chosen)
            back = slope[:, None] * net.weights * (strongest > 0)
            chunks = rows[best[..., None] + np.arange(CHUNK // STEP)].reshape(len(chosen), FILTERS, CHUNK)
            inputs = net.bytes[chunks].reshape(len(chosen), FILTERS, -1)
            to_bytes = np.einsum("df,cf->dfc", back, net.filters).reshape(-1, CHANNELS)
            by_byte = np.stack([np.bincount(chunks.ravel(), to_bytes[:, c], 257) for c in range(CHANNELS)], 1)
            gradients = (by_byte, np.einsum("df,dfc->cf", back, inputs), back.sum(0), slope @ active, slope.sum(keepdims=True))
            step += 1
            scale = rate * (1 - epoch / passes) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, v in zip(net, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (scale * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def score(docs: DataFrame, net: Network, text_col: str = "text", output: str = "quality") -> DataFrame:
    """``docs`` with the probability ``output`` (0 to 1) that the whole text is of good quality.

    A null or empty text is scored as an empty document. Rows are scored one by
    one, so repeated rows get equal scores and an empty table gives an empty
    one. Other columns pass through; one that is named like ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(predict(net, texts))

    return docs.withColumn(output, probability.asNondeterministic()(F.col(text_col)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS,
                  max_bytes: int = SAMPLE_BYTES) -> Network:
    """A network fitted on a bounded sample of the labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, learning_rows(labels, FOLDS, HELD_OUT_FOLD), "quality", max_rows, max_bytes)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, and whether its fold was held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score(docs, net, output="score").select(
        "doc_id",
        is_held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
