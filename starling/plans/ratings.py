"""Jobs that put a network's ratings to use: summaries of products, and stars for reviews that have none."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import network as NW
from starling.operators import training as TR
from starling.operators.cleaning import WORDS
from starling.operators.thresholds import least_confidence
from starling.plans.common import CLEANED_LATEST_REVIEWS_SQL, REVIEWS, cleaned_latest, stop_list
from starling.plans.scoring import SCORING_MODEL, forward_pass_sql, stored_network
from starling.sources.parquet import job_path, publish_and_read, publish_figures
from starling.sources.tables import table_path

TRUSTED_SHARE = 0.8


def rate_products(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL) -> DataFrame:
    """Per product: its cleaned English reviews, the mean of the stars given, and of the stars read from their texts.

    Each review counts once, as last seen. ``given_stars`` is over the reviews
    whose stars is a number (``rated_reviews``), ``text_stars`` over all.
    """
    rows = cleaned_latest(spark, tables_dir).where(F.col("product_id").isNotNull())
    scored = NW.score(rows, stored_network(spark, tables_dir, model_id), ["product_id", "stars"])
    given = F.when(F.col("stars").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("stars").cast("double"))
    return scored.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        F.count(given).alias("rated_reviews"),
        F.avg(given).alias("given_stars"),
        F.avg(F.col("predicted_stars").try_cast("double")).alias("text_stars"),
    )


def fill_missing_stars(spark: SparkSession, tables_dir: str, target: float = TRUSTED_SHARE,
                       num_features: int | None = None, out_path: str | None = None) -> DataFrame:
    """Rate the cleaned English reviews without stars, and tell which ratings to accept.

    A small network learns from the training reviews. Its ratings of the validation
    reviews give the least ``confidence`` (probability of the rated class) at which the share
    ``target`` of ratings is right; that is the ``threshold``, null if there is none.
    """
    path = out_path or job_path(spark, "filled_stars", table_path(tables_dir, REVIEWS))
    latest = cleaned_latest(spark, tables_dir).select("review_id", "split", "stars", WORDS)
    rows = publish_and_read(latest, f"{path}/words", ["split"])
    starred = F.col("stars").isNotNull()
    clf = TR.train_classifier(rows.where((F.col("split") == "train") & starred), stop_list(spark, tables_dir),
                              TR.small_layers, TR.SMALL_MAX_ITER, num_features)
    rated = clf.score_words(rows.where((F.col("split") == "validation") | ~starred)).select(
        "review_id", "split", "stars", TR.PREDICTED, F.array_max(vector_to_array("probability")).alias("confidence"))
    rated = publish_and_read(rated, f"{path}/rated")
    threshold = least_confidence(rated.where(starred).withColumn("correct", F.col(TR.PREDICTED) == F.col("stars")), target)
    least = F.lit(threshold).cast("double")
    publish_figures(spark, path, target=target, threshold=float("nan") if threshold is None else threshold)
    return rated.where(~starred).select(
        "review_id", "split", TR.PREDICTED, "confidence", least.alias("threshold"),
        F.coalesce(F.col("confidence") >= least, F.lit(False)).alias("accepted"))


# Reference SQL (DuckDB dialect, tables as views by name).
PRODUCT_RATINGS_SQL = (
    forward_pass_sql(f"model_id = '{SCORING_MODEL}'", "product_id IS NOT NULL", CLEANED_LATEST_REVIEWS_SQL)
    + r""", ratings AS (
    SELECT r.product_id, CASE WHEN regexp_full_match(s.stars, '[0-9]+(\.[0-9]+)?') THEN CAST(s.stars AS DOUBLE) END AS given,
           CAST(label_values[CAST(prediction AS INTEGER) + 1] AS DOUBLE) AS read
    FROM scores s JOIN latest_reviews r USING (review_id)
)
SELECT product_id, count(*) AS reviews, count(given) AS rated_reviews, avg(given) AS given_stars, avg(read) AS text_stars
FROM ratings GROUP BY product_id"""
)
