"""Feature operators: tokens, feature width, label index, hashed TF and IDF.

Hashing uses Spark ML's ``HashingTF`` (Murmur3 x86 32-bit of the UTF-8 bytes,
seed 42, non-negative remainder by the width), so bucket numbers agree with
trained models. Sparse vectors are turned into ``(bucket, value)`` rows through
their struct form, never densified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.cleaning import WORDS

TF = "tf"
FEATURES = "features"
LABEL = "label"
MIN_DOC_FREQ = 5


def token_count(words: str = WORDS) -> F.Column:
    """Number of words, repeats included."""
    return F.size(words)


def max_token_count(cleaned: DataFrame, words: str = WORDS) -> DataFrame:
    """One row, ``max_tokens``: the longest row's word count; empty input raises."""
    longest = F.max(token_count(words))
    checked = F.when(longest.isNull(), F.raise_error(F.lit("no rows to size the feature width from"))).otherwise(longest)
    return cleaned.agg(checked.cast("int").alias("max_tokens"))


def feature_width(cleaned: DataFrame, words: str = WORDS, cap: int | None = None) -> int:
    """The default feature width: the longest row's word count, optionally capped.

    One small aggregation job; only the scalar reaches the driver.
    """
    row = cleaned.agg(F.max(token_count(words))).first()
    if row is None or row[0] is None:
        raise ValueError("no rows to size the feature width from")
    width = int(row[0])
    return min(width, cap) if cap else width


def label_counts(train: DataFrame, label_col: str = "stars") -> DataFrame:
    """``label_col``, ``frequency`` and ``label``: class index by falling frequency.

    Ties go to the smaller text, so ``'10'`` precedes ``'2'``, matching
    ``StringIndexer(stringOrderType="frequencyDesc")``. The window runs over
    the aggregated classes only, one row per class.
    """
    counts = train.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count("*").alias("frequency"))
    order = Window.orderBy(F.col("frequency").desc(), F.col(label_col).asc())
    return counts.withColumn(LABEL, (F.row_number().over(order) - 1).cast("double"))


def fit_label_index(train: DataFrame, label_col: str = "stars", out_col: str = LABEL,
                    handle_invalid: str = "error") -> StringIndexerModel:
    """Fit the class index on training rows (null labels are not classes)."""
    indexer = StringIndexer(
        inputCol=label_col, outputCol=out_col, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )
    return indexer.fit(train.where(F.col(label_col).isNotNull()))


def hashing_tf(num_features: int, words: str = WORDS, out_col: str = TF) -> HashingTF:
    if num_features < 1:
        raise ValueError(f"feature width must be positive, got {num_features}")
    return HashingTF(inputCol=words, outputCol=out_col, numFeatures=int(num_features))


def fit_tfidf(train: DataFrame, num_features: int, words: str = WORDS,
              min_doc_freq: int = MIN_DOC_FREQ, out_col: str = FEATURES) -> PipelineModel:
    """Fit hashed term counts and IDF weights on training rows."""
    stages = [hashing_tf(num_features, words, TF), IDF(inputCol=TF, outputCol=out_col, minDocFreq=min_doc_freq)]
    return Pipeline(stages=stages).fit(train)


def sparse_entries(df: DataFrame, vector_col: str, keep: Sequence[str] = (),
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector: ``keep`` columns, index, value.

    Explicitly stored zeros (such as a zero IDF weight) stay as rows.
    """
    parts = F.unwrap_udt(F.col(vector_col))
    zipped = F.arrays_zip(parts.getField("indices").alias("i"), parts.getField("values").alias("v"))
    exploded = df.select(*keep, F.inline(zipped))
    return exploded.select(*keep, F.col("i").alias(index_name), F.col("v").alias(value_name))


def bucket_counts(words_df: DataFrame, num_features: int, keep: Sequence[str], words: str = WORDS) -> DataFrame:
    """``keep`` columns, ``bucket`` and ``count`` of the words hashed into it."""
    tf = hashing_tf(num_features, words, TF).transform(words_df)
    return sparse_entries(tf, TF, keep, "bucket", "count")


def document_frequency(tf: DataFrame, num_features: int, tf_col: str = TF,
                       min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``bucket``, ``doc_freq`` and ``idf`` for every bucket ``0..num_features-1``.

    ``idf = ln((m + 1) / (doc_freq + 1))`` where ``doc_freq >= min_doc_freq``,
    else 0, with ``m`` the number of rows. Spark ML's IDF fit computes it in
    one pass (per-partition document-frequency vectors, tree-aggregated); it
    is fitted without a threshold so that every bucket's true frequency is
    reported, and weights under the threshold are then zeroed. The weights are
    therefore exactly those ``IDF(minDocFreq=min_doc_freq)`` applies to the
    features. Only the fitted vectors (``num_features`` values, model state)
    reach the driver.
    """
    model = IDF(inputCol=tf_col, outputCol="__idf", minDocFreq=0).fit(tf.select(tf_col))
    freqs, weights = model.docFreq, model.idf.toArray()
    rows = [
        (bucket, int(freqs[bucket]), float(weights[bucket]) if freqs[bucket] >= min_doc_freq else 0.0)
        for bucket in range(num_features)
    ]
    return tf.sparkSession.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def term_document_frequency(cleaned: DataFrame, words: str = WORDS) -> DataFrame:
    """``term``, ``doc_freq`` (rows containing it) and ``occurrences`` per word.

    One pass and one shuffle: each row's words are sorted, and a word counts
    toward ``doc_freq`` at its first position in the sorted array, so no row
    identity or second aggregation is needed. Partial aggregation before the
    shuffle keeps frequent words cheap.
    """
    # Sorted once into its own column: a lambda that referred to the sort
    # expression itself would sort again for every element.
    by_word = cleaned.select(F.sort_array(F.col(words)).alias("__sorted"))
    sorted_words = F.col("__sorted")
    flagged = F.transform(
        sorted_words,
        lambda w, i: F.struct(
            w.alias("term"),
            F.when((i == 0) | (w != F.get(sorted_words, i - 1)), 1).otherwise(0).alias("first"),
        ),
    )
    return (
        by_word.select(F.inline(flagged))
        .groupBy("term")
        .agg(F.sum("first").cast("long").alias("doc_freq"), F.count("*").alias("occurrences"))
    )


def term_buckets(terms: DataFrame, num_features: int, term_col: str = "term") -> DataFrame:
    """Add ``bucket``: the hash bucket of each single term."""
    single = terms.withColumn("__term", F.array(F.col(term_col)))
    hashed = hashing_tf(num_features, "__term", "__tf").transform(single)
    bucket = F.unwrap_udt(F.col("__tf")).getField("indices")[0]
    return hashed.withColumn("bucket", bucket.cast("int")).drop("__term", "__tf")


def bucket_collisions(cleaned: DataFrame, num_features: int, words: str = WORDS) -> DataFrame:
    """Per bucket: ``distinct_terms`` hashed into it and their total ``occurrences``."""
    occurrences = cleaned.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("occ"))
    return (
        term_buckets(occurrences, num_features)
        .groupBy("bucket")
        .agg(F.count("*").alias("distinct_terms"), F.sum("occ").cast("long").alias("occurrences"))
    )


def class_distribution(cleaned: DataFrame, group_col: str = "split", label_col: str = "stars") -> DataFrame:
    """Rows per group and label, with each label's share of its group."""
    counts = cleaned.groupBy(group_col, label_col).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(group_col))
    return counts.withColumn("share", F.col("rows") / total)


QUANTILES = (0.5, 0.9, 0.99, 1.0)
QUANTILE_ACCURACY = 10_000


def token_length_quantiles(cleaned: DataFrame, quantiles: Sequence[float] = QUANTILES,
                           words: str = WORDS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``quantile`` and ``tokens`` for each requested quantile of words per row.

    A Greenwald-Khanna sketch per partition (rank error ``1/accuracy``); the
    maximum is exact, so ``1.0`` gives the feature width exactly.
    """
    lengths = token_count(words)
    inner = [q for q in quantiles if q < 1.0]
    aggs = [F.max(lengths).alias("top")]
    if inner:
        aggs.append(F.percentile_approx(lengths, inner, accuracy).alias("approx"))
    summary = cleaned.agg(*aggs)
    pairs = [
        F.struct(F.lit(float(q)).alias("quantile"),
                 (F.col("top") if q >= 1.0 else F.col("approx")[inner.index(q)]).cast("int").alias("tokens"))
        for q in quantiles
    ]
    return summary.select(F.inline(F.array(*pairs)))


def approx_distinct_terms(cleaned: DataFrame, group_col: str = "split", words: str = WORDS,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per group (relative std. dev. ``rsd``)."""
    return (
        cleaned.select(group_col, F.explode(words).alias("term"))
        .groupBy(group_col)
        .agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))
    )
