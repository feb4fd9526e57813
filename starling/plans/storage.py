"""Jobs that store reviews for reuse: cleaned, or freed of rows that leak between splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators.cleaning import FEATURE_TEXT
from starling.operators.dataset import latest_in_one_split
from starling.plans.common import (
    CLEANED_COLUMNS,
    CLEANED_REVIEWS_SQL,
    LATEST_REVIEWS_SQL,
    REVIEWS,
    cleaned,
    reviews,
    stop_list,
)
from starling.sources.parquet import job_path, publish_and_read, reuse_or_publish, source_version
from starling.sources.tables import table_path


def sink_cleaned_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned English reviews, all columns plus the cleaned text, by split."""
    columns = [*reviews(spark, tables_dir).columns, FEATURE_TEXT]
    kept = cleaned(spark, tables_dir).select(*columns)
    path = out_path or job_path(spark, "cleaned_reviews", table_path(tables_dir, REVIEWS))
    return publish_and_read(kept, path, partition_by=["split"])


def reuse_cleaned_parquet(spark: SparkSession, tables_dir: str, path: str | None = None,
                          reuse: bool = True) -> DataFrame:
    """Cleaned reviews, read from the newest complete stored run when allowed, else cleaned and stored.

    By default a stored run serves only the review files and the stop list that
    it was made from; at a ``path`` of the caller's own, ``reuse`` decides.
    """
    kept = cleaned(spark, tables_dir).select(*CLEANED_COLUMNS)
    source = table_path(tables_dir, REVIEWS)
    version = source_version(spark, source, stop_list(spark, tables_dir))
    target = path or job_path(spark, "reusable_cleaned", source, version)
    return reuse_or_publish(kept, target, reuse)


def leak_free_splits(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the review table to train from: each review's latest version, in one split only.

    A review that was ever in the test split is a test review, and one that was
    ever in validation never trains. Nothing is cleaned or filtered.
    """
    path = out_path or job_path(spark, "leak_free_reviews", table_path(tables_dir, REVIEWS))
    return publish_and_read(latest_in_one_split(reviews(spark, tables_dir)), path)


# Reference SQL (DuckDB dialect, tables as views by name).
CLEANED_REVIEW_TABLE_SQL = f"""
WITH {CLEANED_REVIEWS_SQL}
SELECT review_id, product_id, reviewer_id, stars, review_title, review_body, language, product_category,
       split, review_date, ingested_at, feat_review_body
FROM cleaned"""
REUSED_CLEANED_TEXT_SQL = f"WITH {CLEANED_REVIEWS_SQL} SELECT review_id, split, stars, feat_review_body FROM cleaned"
LEAK_FREE_REVIEWS_SQL = f"WITH {LATEST_REVIEWS_SQL} SELECT * FROM latest_reviews"
