"""Relational operators over review records: counts, unions, per-file limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names)


def count_rows(df: DataFrame, group_col: str = "split") -> DataFrame:
    """Rows per group value (null is a group), with map-side partial counts."""
    return df.groupBy(group_col).agg(F.count("*").alias("rows"))


def tag_rows(df: DataFrame, tag: str, tag_col: str = "model_set") -> DataFrame:
    return df.withColumn(tag_col, F.lit(tag))


def stack_tagged(frames: dict[str, DataFrame], tag_col: str = "model_set") -> DataFrame:
    """Frames loaded separately (one per split), each tagged with its name and
    stacked by column name (``UNION ALL``); duplicates are kept."""
    parts = [tag_rows(df, name, tag_col) for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def union_splits(
    df: DataFrame,
    columns: Sequence[str],
    splits: Sequence[str] = ("train", "test"),
    split_col: str = "split",
    tag_col: str = "model_set",
) -> DataFrame:
    """Rows of the given splits of one table, tagged with their split; duplicates kept.

    When the splits live in one table this is a single filtered scan, the
    same rows as stacking one filtered scan per split.
    """
    kept = df.where(F.col(split_col).isin(list(splits)))
    return kept.select(*columns, F.col(split_col).alias(tag_col))


# Parts that a group is limited in before it is limited as a whole.
LIMIT_PARTS = 64


def _limit_per_group(df: DataFrame, group_cols: Sequence[str], order_col: str, n: int) -> DataFrame:
    order = Window.partitionBy(*group_cols).orderBy(F.col(order_col).asc())
    return df.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= n).drop("__rank")


def first_per_group(df: DataFrame, group_cols: Sequence[str], order_col: str, n: int,
                    parts: int = LIMIT_PARTS) -> DataFrame:
    """Rows with the ``n`` smallest ``order_col`` per group.

    ``row_number() <= n`` lets Spark limit each group before the shuffle
    (``WindowGroupLimit``). A group may be spread over very many tasks, so it is
    first limited in ``parts`` by a hash of its rows and then as a whole: the
    last step gets at most ``parts * n`` rows of a group.
    """
    part = F.pmod(F.xxhash64(*group_cols, order_col), F.lit(parts))
    limited = _limit_per_group(df.withColumn("__part", part), [*group_cols, "__part"], order_col, n)
    return _limit_per_group(limited.drop("__part"), group_cols, order_col, n)


def first_row_per_value(df: DataFrame, group_cols: Sequence[str], order_col: str,
                        take: Sequence[str]) -> DataFrame:
    """Per group, ``take`` columns of the row with the smallest ``order_col``.

    A grouped minimum of ``struct(order_col, *take)``: partial aggregation keeps
    one row per group per map task, so hot groups stay cheap.
    """
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in take])).alias("__first")
    grouped = df.groupBy(*group_cols).agg(first)
    return grouped.select(*group_cols, F.col(f"__first.{order_col}").alias(order_col),
                          *[F.col(f"__first.{c}").alias(c) for c in take])


SPLITS = ("train", "validation", "test")


def latest_in_one_split(reviews: DataFrame, key: str = "review_id", split_col: str = "split",
                        time_col: str = "ingested_at", splits: Sequence[str] = SPLITS) -> DataFrame:
    """One row per key: its latest version, in the last of ``splits`` that any of its versions has.

    Rows of other splits are left out. All columns but the split come from one row,
    the one with the latest ``time_col`` (a null time is the earliest). Ties go to the row whose other columns sort
    first, in table order, null before any value. A grouped minimum keeps one row
    per key and task before the shuffle, so a key with very many versions stays cheap.
    """
    others = [c for c in reviews.columns if c not in (key, split_col, time_col)]
    age = F.coalesce(-F.unix_micros(time_col), F.lit((1 << 63) - 1))
    place = F.array_position(F.array(*map(F.lit, splits)), F.col(split_col)).cast("int")
    version = F.struct(age.alias("__age"), *others, time_col)
    latest = (
        reviews.where(F.col(split_col).isin(list(splits)))
        .groupBy(key)
        .agg(F.min(version).alias("__latest"), F.max(place).alias("__place"))
    )
    split = F.element_at(F.array(*map(F.lit, splits)), F.col("__place")).alias(split_col)
    columns = {key: F.col(key), split_col: split}
    return latest.select(*(columns.get(c, F.col("__latest").getField(c).alias(c)) for c in reviews.columns))
