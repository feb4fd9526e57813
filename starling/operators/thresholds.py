"""How sure a rating must be to be trusted, judged by ratings whose truth is known."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def least_confidence(rated: DataFrame, target: float, confidence: str = "confidence", correct: str = "correct",
                     ranges: int = RANGES) -> float | None:
    """The smallest confidence of which at least the share ``target`` of all rows as sure or surer is correct.

    ``correct`` is a boolean, and null counts as false. None if no confidence will do. The running
    totals are added up in ``ranges`` ranges of confidence, side by side, so no task gets all rows.
    """
    right = F.count_if(F.col(correct)).alias("right")
    steps = rated.groupBy(F.col(confidence).alias("confidence")).agg(F.count("*").alias("rows"), right)
    bounds = steps.approxQuantile("confidence", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    if not bounds:
        return None
    splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
    steps = Bucketizer(splits=splits, inputCol="confidence", outputCol="range").transform(steps)

    surer = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = steps.groupBy("range").agg(F.sum("rows").alias("rows"), F.sum("right").alias("right"))
    above = totals.select("range", *(F.coalesce(F.sum(c).over(surer), F.lit(0)).alias(f"{c}_above") for c in ("rows", "right")))
    within = Window.partitionBy("range").orderBy(F.desc("confidence")).rowsBetween(Window.unboundedPreceding, 0)
    rows, right = (F.col(f"{c}_above") + F.sum(c).over(within) for c in ("rows", "right"))
    shares = steps.join(F.broadcast(above), "range").select("confidence", (right / rows).alias("share"))
    return shares.where(F.col("share") >= target).agg(F.min("confidence")).first()[0]
