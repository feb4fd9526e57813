"""Connected components of a graph too large for one machine.

Each round connects every node's larger neighbours, then its smaller ones, to
the smallest neighbour it knows, which halves distances until every component
is a star around its smallest node. Rows per round stay within the number of
links, and a node with very many links is aggregated in parts or split over tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for each node that is linked with another; the component is its smallest node.

    Direction, repeats, links of a node with itself and links with a null end don't matter.
    """
    one, other = F.col(a), F.col(b)
    stars = cut_lineage(
        links.where(one != other)
        .select(F.greatest(one, other).alias("v"), F.least(one, other).alias("u"))
        .distinct()
    )
    while not _all_stars(stars):
        both = stars.union(stars.select("u", "v")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.min("near").alias("least"))
        # Both sides of each join are stored, so that Spark's skew join can split a node with very many links.
        smallest = cut_lineage(smallest.select("node", F.least("node", "least").alias("root")))
        larger = both.where(F.col("near") > F.col("node")).join(smallest, "node").select("near", "root").distinct()
        smaller = cut_lineage(larger.toDF("node", "near"))
        root = cut_lineage(smaller.groupBy("node").agg(F.min("near").alias("root")))
        joined = smaller.join(root, "node")
        stars = cut_lineage(
            joined.where(F.col("near") != F.col("root")).select(F.col("near").alias("v"), F.col("root").alias("u"))
            .union(root.select("node", "root"))
            .distinct()
        )
    roots = stars.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return stars.toDF("node", "component").union(roots)


def _all_stars(stars: DataFrame) -> bool:
    """True if each node has one parent, and no parent has one itself."""
    ends = stars.select(F.col("v").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("is_root")).union(
        stars.select("u", F.lit(0), F.lit(1)))
    found = ends.groupBy("node").agg(F.sum("parents").alias("parents"), F.max("is_root").alias("is_root"))
    return found.where((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("is_root") == 1))).isEmpty()


def local_components(n: int, linked) -> np.ndarray:
    """Component numbers of ``n`` rows that one task holds, each the place of the component's first row.

    ``linked(i, others)`` tells which of the rows ``others`` are linked with row
    ``i``. Rows already reached are not compared again, so a tight group costs
    little more than one comparison per row.
    """
    component = np.full(n, -1, dtype=np.int64)
    left = np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        component[first] = first
        waiting = [first]
        while waiting and len(left):
            near = linked(waiting.pop(), left)
            reached = left[near]
            component[reached] = first
            waiting.extend(reached.tolist())
            left = left[~near]
    return component
