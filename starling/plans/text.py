"""Text jobs: cleaning, its individual steps, filters and simple projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import text as T
from starling.operators import cleaning as C
from starling.operators import dataset as D
from starling.plans.common import (
    CLEANED_COLUMNS,
    CLEANED_REVIEWS_KEEPING_NOT_SQL,
    CLEANED_REVIEWS_SQL,
    cleaned,
    reviews,
    stop_list,
)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned English reviews: ``review_id, split, stars, feat_review_body``."""
    return cleaned(spark, tables_dir).select(*CLEANED_COLUMNS)


def clean_text_keep_not(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``clean_text``, sparing the word ``not`` from stop-word removal."""
    return cleaned(spark, tables_dir, keep_words=("not",)).select(*CLEANED_COLUMNS)


def _step(spark: SparkSession, tables_dir: str, step: str, needs_stop_words: bool) -> DataFrame:
    words = stop_list(spark, tables_dir) if needs_stop_words else ()
    return C.cleaning_step(reviews(spark, tables_dir), step, words)


def expand_negation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text with each ``n't `` spelled out as `` not ``."""
    return _step(spark, tables_dir, "expand_negation", False)


def letters_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text after negation expansion, non-letters turned into spaces."""
    return _step(spark, tables_dir, "letters_only", False)


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters-only review text in lower case."""
    return _step(spark, tables_dir, "lowercase", False)


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased review text with whole-word English stop words deleted."""
    return _step(spark, tables_dir, "remove_stop_words", True)


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-free text with each run of white space made one space."""
    return _step(spark, tables_dir, "collapse_whitespace", True)


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapsed text without leading or trailing spaces."""
    return _step(spark, tables_dir, "trim_text", True)


def concat_title_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's title, a space, and its body."""
    df = reviews(spark, tables_dir)
    return df.select("review_id", T.concat_title_body(F.col("review_title"), F.col("review_body")).alias("text"))


def filter_nonempty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of any language whose cleaned text is not empty."""
    df = C.filter_nonempty_text(reviews(spark, tables_dir), stop_list(spark, tables_dir))
    return df.select("review_id", "language", C.FEATURE_TEXT)


def filter_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews marked exactly ``en``."""
    return C.filter_language(reviews(spark, tables_dir)).select("review_id", "split", "review_body")


def rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews cleaning drops, with the reason."""
    df = C.rejected_reviews(reviews(spark, tables_dir), stop_list(spark, tables_dir))
    return df.select("review_id", "split", "reason")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned words of each kept review, in order."""
    return cleaned(spark, tables_dir).select("review_id", "split", C.WORDS)


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per kept review, repeats included."""
    df = cleaned(spark, tables_dir)
    return df.select("review_id", "split", F.size(C.WORDS).cast("int").alias("words_count"))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Just the text and label the classifier needs."""
    return D.project_columns(reviews(spark, tables_dir), "review_id", "review_body", "stars")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded review rows per split."""
    return D.count_rows(reviews(spark, tables_dir), "split")


def union_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training then test rows, tagged ``model_set``; duplicates kept."""
    return D.union_splits(reviews(spark, tables_dir), ["review_id", "stars", "review_body"])


# Reference SQL for the jobs above (DuckDB dialect, tables as views by name).
CLEANED_TEXT_SQL = f"WITH {CLEANED_REVIEWS_SQL} SELECT review_id, split, stars, feat_review_body FROM cleaned"
CLEANED_TEXT_KEEPING_NOT_SQL = (
    f"WITH {CLEANED_REVIEWS_KEEPING_NOT_SQL} SELECT review_id, split, stars, feat_review_body FROM cleaned"
)
_NEGATION_EXPANDED = "replace(review_body, 'n''t ', ' not ')"
_LETTERS_ONLY = f"regexp_replace({_NEGATION_EXPANDED}, '[^a-zA-Z]', ' ', 'g')"
_LOWER_CASED = f"lower({_LETTERS_ONLY})"
# On lower-cased letters-only text every space-separated piece is empty or a
# maximal run of letters, so deleting stop words piecewise keeps the spaces.
_STOP_WORDS_REMOVED = (
    f"array_to_string(list_transform(string_split({_LOWER_CASED}, ' '), "
    "lambda t: CASE WHEN list_contains(s.words, t) THEN '' ELSE t END), ' ')"
)
_COLLAPSED = f"regexp_replace({_STOP_WORDS_REMOVED}, '\\s+', ' ', 'g')"
_TRIMMED = f"trim({_COLLAPSED})"
_WITH_STOP_LIST = f"WITH {CLEANED_REVIEWS_SQL} SELECT review_id, {{}} AS text FROM product_reviews CROSS JOIN stop_list s"
NEGATION_EXPANDED_SQL = f"SELECT review_id, {_NEGATION_EXPANDED} AS text FROM product_reviews"
LETTERS_ONLY_SQL = f"SELECT review_id, {_LETTERS_ONLY} AS text FROM product_reviews"
LOWER_CASED_SQL = f"SELECT review_id, {_LOWER_CASED} AS text FROM product_reviews"
STOP_WORDS_REMOVED_SQL = _WITH_STOP_LIST.format(_STOP_WORDS_REMOVED)
WHITESPACE_COLLAPSED_SQL = _WITH_STOP_LIST.format(_COLLAPSED)
TRIMMED_TEXT_SQL = _WITH_STOP_LIST.format(_TRIMMED)
TITLE_AND_BODY_SQL = """
SELECT review_id,
       CASE WHEN review_title IS NULL AND review_body IS NULL THEN NULL
            ELSE concat_ws(' ', review_title, review_body) END AS text
FROM product_reviews"""
NONEMPTY_TEXT_SQL = f"""
WITH {CLEANED_REVIEWS_SQL}
SELECT review_id, language, array_to_string(words, ' ') AS feat_review_body
FROM tokens WHERE review_body IS NOT NULL AND len(words) > 0"""
ENGLISH_REVIEWS_SQL = "SELECT review_id, split, review_body FROM product_reviews WHERE language = 'en'"
REJECTED_REVIEWS_SQL = f"""
WITH {CLEANED_REVIEWS_SQL}
SELECT review_id, split,
       CASE WHEN review_body IS NULL THEN 'null_body'
            WHEN len(words) = 0 THEN 'empty_after_cleaning'
            ELSE 'not_english' END AS reason
FROM tokens
WHERE review_body IS NULL OR len(words) = 0 OR language IS DISTINCT FROM 'en'"""
REVIEW_WORDS_SQL = f"WITH {CLEANED_REVIEWS_SQL} SELECT review_id, split, words FROM cleaned"
WORD_COUNTS_SQL = (
    f"WITH {CLEANED_REVIEWS_SQL} SELECT review_id, split, CAST(len(words) AS INTEGER) AS words_count FROM cleaned"
)
TEXT_AND_LABEL_SQL = "SELECT review_id, review_body, stars FROM product_reviews"
ROWS_PER_SPLIT_SQL = "SELECT split, count(*) AS rows FROM product_reviews GROUP BY split"
TRAIN_AND_TEST_SQL = """
SELECT review_id, stars, review_body, 'train' AS model_set FROM product_reviews WHERE split = 'train'
UNION ALL
SELECT review_id, stars, review_body, 'test' AS model_set FROM product_reviews WHERE split = 'test'"""
