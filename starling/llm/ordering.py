"""Running totals over ordered groups of any size.

Rows are dealt to contiguous ranges of their order, so a group that holds a large
part of all rows is spread over many tasks. Each range adds up its own rows; what a
group has in earlier ranges is added from a table of at most one row per range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage

_DEALT = ["_range", "_tie"]


def deal_in_order(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` in ranges of ``group`` and ``order`` (nulls first), with the columns that ``running`` needs.

    Rows that are equal in these columns follow each other in a fixed but arbitrary order.
    """
    rows = cut_lineage(rows).withColumn("_tie", F.monotonically_increasing_id())
    return cut_lineage(rows.repartitionByRange(*group, *order, "_tie").withColumn("_range", F.spark_partition_id()))


def running(dealt: DataFrame, group: list[str], order: list[str], name: str, value: Column,
            total: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Add ``name``: the total of ``value`` over the group's rows up to and including each row.

    ``dealt`` comes from ``deal_in_order`` with the same columns; groups must not
    be null. ``total`` is ``F.sum`` or another aggregate that can be added up in parts, like ``F.bit_xor``.
    """
    place = Window.partitionBy("_range", *group).orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    parts = dealt.groupBy("_range", *group).agg(total(value).alias("_part"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can go on from an earlier one, so this has at most one row per range.
    carried = parts.withColumn("_carried", total("_part").over(earlier)).where(F.col("_carried").isNotNull())
    joined = dealt.withColumn(name, total(value).over(place)).join(
        F.broadcast(carried.drop("_part")), ["_range", *group], "left")
    both = total_of_two(total, F.col(name), F.col("_carried"))
    return joined.withColumn(name, F.when(F.col("_carried").isNull(), F.col(name)).otherwise(both)).drop("_carried")


def total_of_two(total: Callable[[Column], Column], one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other) if total is F.bit_xor else one + other


def without_ranges(df: DataFrame) -> DataFrame:
    return df.drop(*_DEALT)
