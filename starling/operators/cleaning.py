"""Row-level cleaning operators over review tables.

All of them are narrow transformations (no shuffle): they run inside the scan's
stage, and Catalyst prunes the unused columns down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import text as T
from starling.functions.rows import keep_once

FEATURE_TEXT = "feat_review_body"
WORDS = "words"

# Reasons a review is not kept for training or scoring, in the order checked.
NULL_BODY = "null_body"
EMPTY_AFTER_CLEANING = "empty_after_cleaning"
NOT_ENGLISH = "not_english"


def with_clean_words(
    reviews: DataFrame,
    stop_words: Sequence[str],
    text_col: str = "review_body",
    words_col: str = WORDS,
) -> DataFrame:
    """Add the cleaned words of ``text_col`` (null for null text)."""
    return reviews.withColumn(words_col, T.clean_tokens(text_col, stop_words))


def clean_reviews(
    reviews: DataFrame,
    stop_words: Sequence[str],
    text_col: str = "review_body",
    language_col: str = "language",
    language: str | None = "en",
    out_col: str = FEATURE_TEXT,
    words_col: str = WORDS,
) -> DataFrame:
    """Keep reviews with non-empty cleaned text in ``language``.

    Adds ``words_col`` (the cleaned words) and ``out_col`` (them joined by
    single spaces); all input columns are kept. The language test is exact:
    ``'EN'``, ``'en '`` and null do not equal ``'en'``. ``language=None`` keeps
    every language. Repeated rows stay repeated.
    """
    if language is not None:
        reviews = reviews.where(F.col(language_col) == F.lit(language))
    words = T.clean_tokens(text_col, stop_words)
    kept = reviews.select("*", keep_once(words, lambda w: F.size(w) > 0).alias(words_col))
    return kept.withColumn(out_col, T.join_words(F.col(words_col)))


def rejection_reason(
    words: str = WORDS, text_col: str = "review_body", language_col: str = "language",
    language: str = "en",
) -> F.Column:
    """The first reason a row is dropped by cleaning, or null if it is kept."""
    return (
        F.when(F.col(text_col).isNull(), F.lit(NULL_BODY))
        .when(F.size(words) == 0, F.lit(EMPTY_AFTER_CLEANING))
        .when(~F.coalesce(F.col(language_col) == F.lit(language), F.lit(False)), F.lit(NOT_ENGLISH))
    )


def rejected_reviews(
    reviews: DataFrame,
    stop_words: Sequence[str],
    text_col: str = "review_body",
    language_col: str = "language",
    language: str = "en",
) -> DataFrame:
    """Rows that cleaning drops, with the first reason that applies.

    Together with ``clean_reviews`` the rows cover the input exactly.
    """
    with_words = with_clean_words(reviews, stop_words, text_col)
    reason = rejection_reason(WORDS, text_col, language_col, language)
    columns = [c for c in reviews.columns]
    return with_words.select(*columns, keep_once(reason, lambda r: r.isNotNull()).alias("reason"))


def filter_language(reviews: DataFrame, language_col: str = "language", language: str = "en") -> DataFrame:
    """Keep rows whose language equals ``language`` exactly."""
    return reviews.where(F.col(language_col) == F.lit(language))


def filter_nonempty_text(
    reviews: DataFrame, stop_words: Sequence[str], text_col: str = "review_body",
    out_col: str = FEATURE_TEXT,
) -> DataFrame:
    """Keep rows whose cleaned text is not empty, whatever their language."""
    return clean_reviews(reviews, stop_words, text_col, language=None, out_col=out_col).drop(WORDS)


# Steps of the cleaning, in order; each entry maps input text to output text.
def cleaning_step_columns(text: F.Column, stop_words: Sequence[str]) -> dict[str, F.Column]:
    """Text after each cleaning step, each built on the previous one."""
    steps: dict[str, F.Column] = {}
    steps["expand_negation"] = T.expand_negation(text)
    steps["letters_only"] = T.letters_only(steps["expand_negation"])
    steps["lowercase"] = T.lowercase(steps["letters_only"])
    steps["remove_stop_words"] = T.remove_stop_words(steps["lowercase"], stop_words)
    steps["collapse_whitespace"] = T.collapse_whitespace(steps["remove_stop_words"])
    steps["trim_text"] = T.trim_text(steps["collapse_whitespace"])
    return steps


CLEANING_STEPS = (
    "expand_negation",
    "letters_only",
    "lowercase",
    "remove_stop_words",
    "collapse_whitespace",
    "trim_text",
)


def cleaning_step(
    reviews: DataFrame,
    step: str,
    stop_words: Sequence[str] = (),
    text_col: str = "review_body",
    key_cols: Sequence[str] = ("review_id",),
) -> DataFrame:
    """``key_cols`` and ``text``: the review text after cleaning up to ``step``."""
    if step not in CLEANING_STEPS:
        raise ValueError(f"unknown cleaning step {step!r}; expected one of {CLEANING_STEPS}")
    text = cleaning_step_columns(F.col(text_col), stop_words)[step]
    return reviews.select(*key_cols, text.alias("text"))
