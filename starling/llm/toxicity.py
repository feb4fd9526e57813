"""Score texts for toxicity with FTRL-proximal logistic regression over hashed word n-grams.

Features are the presence of single words, word pairs and pairs with one word
between them, hashed into a fixed number of places. Every coordinate has its own
learning rate and most weights stay exactly zero, so the fitted model is a short
list of places and weights that travels with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import is_held_out, labelled_sample, learning_rows, read_table
from starling.llm.words import mix, slices, word_hashes

PLACES_BITS = 20
COUNT_BITS = 25
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 64 << 20
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_FROM = 0.7


class SparseModel(NamedTuple):
    """Weights that are not zero, by place, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the texts: first row, the hash of each feature, and the text that it is in, counted from there."""
    for first, data, offsets in slices(texts):
        words, ranges = word_hashes(data, offsets)
        text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
        hashes, texts_of = [mix(words, 3)], [text]
        for gap in (1, 2):
            if len(words) > gap:
                same = text[gap:] == text[:-gap]
                hashes.append(mix(words[:-gap] * np.uint64(3) + words[gap:], 3 + gap)[same])
                texts_of.append(text[gap:][same])
        yield first, np.concatenate(hashes), np.concatenate(texts_of)


def _places(hashes: np.ndarray, bits: int = PLACES_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's features."""
    for _, hashes, text in features(texts):
        order = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(1, text.max(initial=-1) + 1))
        yield from np.split(hashes[order], bounds) if len(text) else ()


def fit(texts: pa.Array, labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.001,
        passes: int = 6, least_texts: int = 3) -> SparseModel:
    """Learn from whole texts with 0/1 labels; without any example every score is one half.

    Features that fewer than ``least_texts`` of the texts have are left out; ``l1``
    is the pull towards zero for each text.
    """
    worded = pc.match_substring_regex(texts, r"[^ \t-\r]")
    texts, labels = texts.filter(worded), labels[worded.to_numpy(zero_copy_only=False)]
    seen = np.zeros(1 << COUNT_BITS, np.uint8)
    for hashes in _by_text(texts):
        at = _places(hashes, COUNT_BITS)
        seen[at] = np.minimum(seen[at], 254) + 1
    examples = [np.unique(_places(hashes[seen[_places(hashes, COUNT_BITS)] >= least_texts]))
                for hashes in _by_text(texts)]
    size = (1 << PLACES_BITS) + 1  # the last place is the intercept
    z, n, pull = np.zeros(size), np.zeros(size), np.full(size, l1 * len(examples))
    pull[-1] = 0

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - pull[at], 0) * alpha / (beta + np.sqrt(n[at]))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - rate * w
            n[at] += slope * slope
    w = weights(np.arange(size))
    places = np.flatnonzero(w[:-1])
    return SparseModel(places.astype(np.int32), w[places].astype(np.float32), float(w[-1]))


def predict(texts: pa.Array, model: SparseModel, table: np.ndarray) -> np.ndarray:
    """Probabilities of the texts; ``table`` has the model's weight for every place."""
    total = np.full(len(texts), model.intercept)
    for first, hashes, text in features(texts):
        places = _places(hashes)
        known = np.flatnonzero(table[places])
        present = np.unique(text[known] << PLACES_BITS | places[known])
        total += np.bincount(first + (present >> PLACES_BITS), table[present & ((1 << PLACES_BITS) - 1)], len(total))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: SparseModel, text_col: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with the probability ``output`` (0 to 1) that the whole text is toxic.

    A null or empty text has no features and gets the score of the intercept
    alone. Rows are scored one by one, so repeated rows get equal scores and an
    empty table gives an empty one. Other columns pass through; one that is
    named like ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << PLACES_BITS, np.float32)
        table[model.places] = model.weights
        for texts in batches:
            yield pa.array(predict(texts, model, table))

    return docs.withColumn(output, probability.asNondeterministic()(F.col(text_col)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS,
                  max_bytes: int = SAMPLE_BYTES) -> SparseModel:
    """A model fitted on a bounded sample of the labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, learning_rows(labels, FOLDS, HELD_OUT_FOLD), "toxic", max_rows, max_bytes)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as toxic, by a model fitted on ``labels``."""
    scored = score(docs, fit_on_labels(docs, labels), output="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, and whether its fold was held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score(docs, model, output="score").select(
        "doc_id",
        is_held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
