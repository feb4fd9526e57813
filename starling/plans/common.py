"""Loading the review tables the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.cleaning import clean_reviews
from starling.operators.dataset import latest_in_one_split
from starling.sources.tables import read_stop_words, read_table

REVIEWS = "product_reviews"
LINES = "review_lines"
ARTIFACTS = "model_artifacts"
TRIALS = "tuning_trials"
STOP_WORDS = "stop_words"
CLEANED_COLUMNS = ["review_id", "split", "stars", "feat_review_body"]


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REVIEWS)


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def stop_list(spark: SparkSession, tables_dir: str, keep_words: tuple[str, ...] = ()) -> list[str]:
    return read_stop_words(spark, tables_dir, "en", keep_words)


def cleaned(spark: SparkSession, tables_dir: str, keep_words: tuple[str, ...] = ()) -> DataFrame:
    """English reviews that survive cleaning, with ``words`` and ``feat_review_body``."""
    return clean_reviews(reviews(spark, tables_dir), stop_list(spark, tables_dir, keep_words))


def cleaned_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cleaned`` for the latest version of each review, each in one split only."""
    return clean_reviews(latest_in_one_split(reviews(spark, tables_dir)), stop_list(spark, tables_dir))


def cleaned_split(spark: SparkSession, tables_dir: str, split: str, labelled: bool = False) -> DataFrame:
    """Cleaned rows of one split; ``labelled`` also drops rows without stars."""
    df = cleaned(spark, tables_dir).where(F.col("split") == split)
    return df.where(F.col("stars").isNotNull()) if labelled else df


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names. It restates the cleaning independently of the Spark code:
# stop words are the lower-case alphabetic English entries, and a review is
# kept when its body is not null, its cleaned words are not empty and its
# language is exactly 'en'. The CTEs end in ``tokens`` (every review with
# its cleaned ``words``) and ``cleaned`` (kept reviews, with the text).
def _cleaning_ctes(spared: str, reviews: str = REVIEWS) -> str:
    return f"""
stop_list AS (
    SELECT coalesce(list(DISTINCT word), []::VARCHAR[]) AS words
    FROM stop_words
    WHERE lang = 'en' AND regexp_full_match(word, '[a-z]+'){spared}
),
tokens AS (
    SELECT r.*,
           list_filter(
               string_split(lower(regexp_replace(replace(r.review_body, 'n''t ', ' not '), '[^a-zA-Z]', ' ', 'g')), ' '),
               lambda t: t <> '' AND NOT list_contains(s.words, t)) AS words
    FROM {reviews} r CROSS JOIN stop_list s
),
cleaned AS (
    SELECT *, array_to_string(words, ' ') AS feat_review_body
    FROM tokens
    WHERE review_body IS NOT NULL AND len(words) > 0 AND language = 'en'
)"""


CLEANED_REVIEWS_SQL = _cleaning_ctes("")
CLEANED_REVIEWS_KEEPING_NOT_SQL = _cleaning_ctes(" AND word <> 'not'")

# ``latest_reviews``: one row per review, its latest version, in the strictest split that any version has.
LATEST_REVIEWS_SQL = """
latest_reviews AS (
    SELECT review_id, product_id, reviewer_id, stars, review_title, review_body, language, product_category,
           CASE WHEN in_test THEN 'test' WHEN in_validation THEN 'validation' ELSE 'train' END AS split,
           review_date, ingested_at
    FROM (
        SELECT *, bool_or(split = 'test') OVER (PARTITION BY review_id) AS in_test,
               bool_or(split = 'validation') OVER (PARTITION BY review_id) AS in_validation,
               row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, product_id NULLS FIRST,
                   reviewer_id NULLS FIRST, stars NULLS FIRST, review_title NULLS FIRST, review_body NULLS FIRST,
                   language NULLS FIRST, product_category NULLS FIRST, review_date NULLS FIRST) AS place
        FROM product_reviews WHERE split IN ('train', 'validation', 'test')
    )
    WHERE place = 1
)"""
CLEANED_LATEST_REVIEWS_SQL = LATEST_REVIEWS_SQL + "," + _cleaning_ctes("", "latest_reviews")
