"""Reading the review tables and the stop-word list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import DEFAULT_ENGLISH_STOP_WORDS, usable_stop_words
from starling.sources.parquet import path_exists

log = logging.getLogger(__name__)

# A stop list is small by nature; anything larger is a wrong table or filter,
# and it would be embedded in every cleaning expression.
MAX_STOP_WORDS = 50_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_stop_words(
    stop_words: DataFrame,
    lang: str = "en",
    keep_words: tuple[str, ...] = (),
    word_col: str = "word",
    lang_col: str = "lang",
) -> list[str]:
    """Collect the stop list for one language from a ``(word, lang)`` table.

    Only entries that can match a cleaned word are kept (lower-case letters);
    ``keep_words`` are spared, for example ``("not",)`` to keep negations.
    The list is collected to the driver behind a size check because it is
    compiled into the cleaning expression.
    """
    rows = (
        stop_words.where((F.col(lang_col) == lang) & F.col(word_col).rlike("^[a-z]+$"))
        .select(word_col)
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list for {lang!r} has more than {MAX_STOP_WORDS} entries")
    return usable_stop_words((r[0] for r in rows), keep_words)


def read_stop_words(
    spark: SparkSession, tables_dir: str, lang: str = "en", keep_words: tuple[str, ...] = ()
) -> list[str]:
    """The stop list from ``<tables_dir>/stop_words.parquet``.

    Without that table, English falls back to the built-in list (with a
    warning); other languages have no built-in list.
    """
    path = table_path(tables_dir, "stop_words")
    if not path_exists(spark, path):
        if lang != "en":
            raise FileNotFoundError(f"no stop-word table at {path}")
        log.warning("no stop-word table at %s; using the built-in English list", path)
        return usable_stop_words(DEFAULT_ENGLISH_STOP_WORDS, keep_words)
    return load_stop_words(read_table(spark, tables_dir, "stop_words"), lang, keep_words)
