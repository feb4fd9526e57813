"""Training multilayer-perceptron review classifiers.

A fitted classifier is one ``PipelineModel``: a ``SQLTransformer`` that cleans
``review_body`` into words (the same SQL the DataFrame operators use), hashed
term counts of width ``N``, IDF weights, the network, and ``IndexToString``
back to the star text. All stages are Spark ML's; the network's weights are fitted by
``starling.operators.descent``, which keeps rows sparse. Saved, it scores raw reviews
with nothing else needed.

Labels, width and IDF are fitted on training rows only; the test split reuses
them. Hashed counts are dealt to partitions by review id, so that every core takes
part in a fit however the files are laid out. They are persisted around the fit, and
released afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import IDF, IndexToString, SQLTransformer, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import clean_tokens_sql, quote_identifier
from starling.operators import descent
from starling.operators.cleaning import WORDS
from starling.operators.features import FEATURES, LABEL, MIN_DOC_FREQ, TF, hashing_tf
from starling.operators.network import Network, weight_count

BLOCK_SIZE = 128
SEED = 1234
DEEP_MAX_ITER = 50
SMALL_MAX_ITER = 100
SEARCH_MAX_ITER = 2
PREDICTED = "predicted_stars"
# Sparse rows that one partition holds at most, about.
ROWS_PER_PARTITION = 200_000
# Rounds of tasks on all cores below which a part-filled last one costs much.
FEW_ROUNDS = 4


def deep_layers(n: int, classes: int) -> list[int]:
    """``N, N/2, N/4, N/10, N/4, N/2, N/10, classes``, floored and at least 1."""
    return [max(1, x) for x in (n, n // 2, n // 4, n // 10, n // 4, n // 2, n // 10, classes)]


def small_layers(n: int, classes: int) -> list[int]:
    """``N, 7, 6, classes``."""
    return [max(1, n), 7, 6, max(1, classes)]


def two_hidden_layers(left: int, right: int) -> Callable[[int, int], list[int]]:
    """``N, left, right, classes``; a zero width makes both widths 10."""
    if left == 0 or right == 0:
        left, right = 10, 10

    def layers(n: int, classes: int) -> list[int]:
        return [max(1, n), left, right, max(1, classes)]

    return layers


def perceptron(layers: Sequence[int], max_iter: int, block_size: int = BLOCK_SIZE, seed: int = SEED,
               features: str = FEATURES, label: str = LABEL) -> MultilayerPerceptronClassifier:
    """Sigmoid hidden layers, softmax output, L-BFGS."""
    return MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=max_iter, blockSize=block_size, seed=seed,
        featuresCol=features, labelCol=label,
    )


def cleaning_stage(stop_words: Sequence[str], text_col: str = "review_body", words: str = WORDS) -> SQLTransformer:
    """The cleaning as a pipeline stage: adds ``words`` from ``text_col``."""
    expr = clean_tokens_sql(quote_identifier(text_col), stop_words)
    return SQLTransformer(statement=f"SELECT *, {expr} AS {quote_identifier(words)} FROM __THIS__")


@dataclass
class ReviewClassifier:
    """A fitted classifier and what it was fitted with."""

    cleaner: SQLTransformer
    tfidf: PipelineModel  # words -> tf -> features
    weights: np.ndarray
    decode: IndexToString
    num_features: int
    labels: list[str]
    layers: list[int]
    train_accuracy: float | None = None

    @cached_property
    def scorer(self) -> PipelineModel:
        """Words to tf, features, prediction and ``predicted_stars``; made when first asked for, as large networks take memory."""
        network = network_model(SparkSession.builder.getOrCreate(), self.layers, self.weights)
        return PipelineModel(stages=[*self.tfidf.stages, network, self.decode])

    @property
    def pipeline(self) -> PipelineModel:
        """The complete model, from raw ``review_body`` to ``predicted_stars``."""
        return PipelineModel(stages=[self.cleaner, *self.scorer.stages])

    @property
    def network(self):
        return self.scorer.stages[2]

    @property
    def weight_count(self) -> int:
        return weight_count(self.layers)

    def as_stored(self) -> Network:
        """The network as ``starling.operators.network`` scores it: many rows at once, which suits large networks."""
        return Network("", self.num_features, tuple(self.layers), tuple(self.decode.getLabels()),
                       self.tfidf.stages[1].idf.toArray(), self.weights)

    def score_words(self, words_df: DataFrame) -> DataFrame:
        """Score rows that already carry cleaned ``words``."""
        return self.scorer.transform(words_df)


@dataclass
class PreparedFeatures:
    """Training features fitted on the training rows.

    ``features`` derive from persisted hashed counts; call ``release`` once
    the fits that read them are done.
    """

    features: DataFrame  # label + features
    tfidf: PipelineModel
    num_features: int
    labels: list[str]
    label_model: StringIndexerModel
    counts: DataFrame
    rows: int  # labelled training rows

    def transform(self, words_df: DataFrame, with_label: bool = False) -> DataFrame:
        df = self.label_model.transform(words_df) if with_label else words_df
        return self.tfidf.transform(df)

    def release(self) -> None:
        self.counts.unpersist()


def pack(features: DataFrame, block_size: int = BLOCK_SIZE) -> RDD:
    """Rows of ``features`` as ``fit_network`` reads them; cached until ``unpersist``."""
    return descent.pack(features, FEATURES, LABEL, block_size)


def class_summary(labelled: DataFrame, label_col: str = "stars", words: str = WORDS) -> tuple[list[str], int, int]:
    """Class texts by falling frequency (ties by text), the longest row's word count and the number of rows.

    One grouped aggregation over the training rows; only one row per class
    reaches the driver.
    """
    rows = labelled.groupBy(label_col).agg(F.count("*").alias("n"), F.max(F.size(words)).alias("longest")).collect()
    if not rows:
        raise ValueError("no labelled training rows")
    labels = [r[label_col] for r in sorted(rows, key=lambda r: (-r["n"], r[label_col]))]
    return labels, max(int(r["longest"]) for r in rows), sum(r["n"] for r in rows)


def deal(rows: DataFrame, partitions: int | None = None, key: str = "review_id") -> DataFrame:
    """``rows`` in ``partitions`` partitions by the hash of ``key``.

    By default there is one per core of the cluster, or as many as ``rows`` has if that is more.
    Rows are sorted within each, so that equal rows in other files make equal partitions.
    """
    partitions = partitions or max(rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    return rows.repartition(partitions, key).sortWithinPartitions(key, *(c for c in rows.columns if c != key))


def partitions_for(rows: int, cores: int) -> int:
    """One partition per core, or more if they would hold too many rows; a few rounds of tasks keep all cores busy to the end."""
    needed = max(cores, rows // ROWS_PER_PARTITION)
    return needed if needed > FEW_ROUNDS * cores else -(-needed // cores) * cores


def prepare_features(train: DataFrame, num_features: int | None = None, label_col: str = "stars",
                     words: str = WORDS, min_doc_freq: int = MIN_DOC_FREQ, width_cap: int | None = None,
                     partitions: int | None = None, id_col: str = "review_id") -> PreparedFeatures:
    """Fit label index, width and IDF on cleaned training rows with a label.

    The width is ``num_features`` if given, else the longest row's word
    count, capped at ``width_cap`` when set (one outlier otherwise sizes the
    whole network). Each text is cleaned once: its words are kept until classes, width
    and hashed counts are worked out. The counts are dealt by ``id_col`` (see ``deal``), to
    more partitions than cores when there are many rows, and persisted for all that is fitted.
    """
    labelled = train.where(F.col(label_col).isNotNull()).select(id_col, label_col, words)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    labels, longest, rows = class_summary(labelled, label_col, words)
    n = num_features if num_features is not None else (min(longest, width_cap) if width_cap else longest)
    label_model = StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol=LABEL, handleInvalid="error")
    hashing = hashing_tf(n, words, TF)
    counts = hashing.transform(label_model.transform(labelled)).select(id_col, TF, LABEL)
    cores = train.sparkSession.sparkContext.defaultParallelism
    counts = deal(counts, partitions or partitions_for(rows, cores), id_col).select(TF, LABEL)
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    idf = IDF(inputCol=TF, outputCol=FEATURES, minDocFreq=min_doc_freq).fit(counts)
    labelled.unpersist()
    tfidf = PipelineModel(stages=[hashing, idf])
    return PreparedFeatures(idf.transform(counts).select(LABEL, FEATURES), tfidf, n, labels, label_model, counts,
                            rows)


def network_model(spark: SparkSession, layers: Sequence[int], weights: np.ndarray | None = None,
                  seed: int = SEED) -> MultilayerPerceptronClassificationModel:
    """Spark ML's network with the given weights, or with those that it starts from by ``seed``."""
    # A fit without iterations returns its initial weights. Gradient descent, unlike L-BFGS, makes no gradient for it,
    # which would take many times the weights' memory.
    start = perceptron(layers, 0, 1, seed).setSolver("gd")
    if weights is not None:
        start = start.setInitialWeights(Vectors.dense(weights))
    row = spark.createDataFrame([(0.0, Vectors.sparse(layers[0], {}))], [LABEL, FEATURES])
    return start.fit(row.coalesce(1))


def fit_weights(rows: RDD, layers: Sequence[int], max_iter: int, seed: int = SEED) -> np.ndarray:
    """Fit a network to packed rows (see ``pack``); returns its weights."""
    start = network_model(SparkSession.builder.getOrCreate(), layers, seed=seed).weights.toArray()
    return descent.fit_weights(rows, layers, start, max_iter)


def fit_network(rows: RDD, layers: Sequence[int], max_iter: int,
                seed: int = SEED) -> MultilayerPerceptronClassificationModel:
    """``fit_weights`` as Spark ML's network."""
    return network_model(SparkSession.builder.getOrCreate(), layers, fit_weights(rows, layers, max_iter, seed), seed)


def packed_accuracy(rows: RDD, layers: Sequence[int], weights: np.ndarray) -> float:
    """The share of packed rows that the network gives their own label (NaN if there are none)."""
    right, n = descent.hits(rows, layers, weights)
    return right / n if n else float("nan")


def train_classifier(
    train: DataFrame,
    stop_words: Sequence[str],
    layers_for: Callable[[int, int], list[int]],
    max_iter: int,
    num_features: int | None = None,
    label_col: str = "stars",
    text_col: str = "review_body",
    block_size: int = BLOCK_SIZE,
    seed: int = SEED,
    min_outputs: int = 0,
    width_cap: int | None = None,
    score_training: bool = False,
    fit_rows: int | None = None,
    partitions: int | None = None,
) -> ReviewClassifier:
    """Fit a classifier on cleaned training rows (which carry ``words``).

    ``layers_for(N, classes)`` gives the layer sizes; ``min_outputs`` widens
    the output layer for callers that fix the class count. With
    ``score_training`` the training accuracy is computed from the persisted
    features before they are released, without cleaning the rows again.

    ``fit_rows`` bounds the network's own fit, which passes over the rows once
    per iteration: it then learns from a seeded random sample of about so many
    rows. Classes, width, IDF and accuracy still come from all training rows.
    """
    prepared = prepare_features(train, num_features, label_col, width_cap=width_cap, partitions=partitions)
    classes = max(len(prepared.labels), min_outputs)
    layers = layers_for(prepared.num_features, classes)
    train_accuracy = None
    rows = pack(prepared.features, block_size)
    learned_from = rows
    try:
        if fit_rows is not None and fit_rows < prepared.rows:
            learned_from = pack(prepared.features.sample(fit_rows / prepared.rows, seed), block_size)
        weights = fit_weights(learned_from, layers, max_iter, seed)
        if score_training:
            train_accuracy = packed_accuracy(rows, layers, weights)
    finally:
        learned_from.unpersist()
        rows.unpersist()
        prepared.release()
    labels = list(prepared.labels) + [f"__unused_{i}" for i in range(len(prepared.labels), classes)]
    decode = IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=labels)
    return ReviewClassifier(cleaning_stage(stop_words, text_col), prepared.tfidf, weights, decode, prepared.num_features,
                            list(prepared.labels), list(layers), train_accuracy)


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """One row: ``rows`` and ``accuracy``, the share of equal prediction and label (NaN if none)."""
    hit = F.count(F.when(F.col(prediction) == F.col(label), 1))
    n = F.count("*")
    acc = F.when(n == 0, F.lit(float("nan"))).otherwise(hit.cast("double") / n.cast("double"))
    return scored.agg(n.alias("rows"), acc.alias("accuracy"))


def accuracy_value(scored: DataFrame, prediction: str = "prediction", label: str = LABEL) -> float:
    return float(accuracy(scored, prediction, label).first()["accuracy"])
