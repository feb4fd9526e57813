"""Link vectors of nearly equal direction by an epsilon grid order join.

Vectors of unit length are laid on a grid over their leading principal axes and
sorted by its cells. The sequence is cut into blocks. Two blocks are compared
only if their boxes on these axes come close enough, and so are, again and again,
the halves of their intervals: axes keep distances or shrink them, so vectors
of boxes that lie further apart can't be linked. What is left is compared by
cosine in double precision.

Equal vectors are compared once, with their number. A comparison gives counts of
links and one component per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage, join_small, read_table
from starling.llm.components import connected_components, local_components

LEAST_COSINE = 0.9
AXES = 6
AXES_SAMPLE = 10_000
BLOCK_VALUES = 1 << 20  # of a block's vectors together; larger blocks are sent to fewer others
LEAF_ROWS = 512
TIE_BITS = 16


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that no square is lost
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def comparable(vector: Column) -> Column:
    """Whether a vector has only finite components, and a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Leading principal axes (``length`` x AXES) of the first AXES_SAMPLE vectors by hash; they only affect speed."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AXES_SAMPLE).select("vector").toArrow()
    if sample.num_rows == 0:
        return np.zeros((length, 0))
    rows = _matrix(sample["vector"].combine_chunks())
    return np.linalg.svd(rows - rows.mean(0), full_matrices=False)[2][:AXES].T


def grid_order(axes: np.ndarray, epsilon: float):
    """A column function: a vector's place on the axes, and its cells as one number with a few bits to split full cells."""
    base = int(np.ceil(1 / epsilon)) * 2 + 2
    used = min(axes.shape[1], int((52 - TIE_BITS) // np.log2(base)))

    def place(vectors: pa.Array, ties: pa.Array) -> pa.Array:
        at = _matrix(vectors) @ axes if len(vectors) else np.zeros((0, axes.shape[1]))
        cells = (np.floor(at / epsilon) + base // 2).astype(np.int64)
        key = np.zeros(len(at), np.int64)
        for axis in range(used):
            key = key * base + cells[:, axis]
        key = key << TIE_BITS | ties.to_numpy() & ((1 << TIE_BITS) - 1)
        places = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * at.shape[1], pa.int32()), pa.array(at.ravel()))
        return pa.StructArray.from_arrays([places, pa.array(key)], ["at", "key"])

    return F.arrow_udf(place, "at array<double>, key long")


def _far(a: np.ndarray, b: np.ndarray, epsilon: float) -> bool:
    """Whether no point of one interval's box is within ``epsilon`` of the other's."""
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    return float(gap @ gap) > (epsilon + 1e-6) ** 2


def join_intervals(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, epsilon: float, first_x: int = 0,
                   first_y: int = 0) -> Iterator[tuple[int, int, slice, slice]]:
    """Parts of two intervals, none longer than LEAF_ROWS, that may hold links."""
    if len(x) == 0 or len(y) == 0 or _far(at_x, at_y, epsilon):
        return
    if max(len(x), len(y)) <= LEAF_ROWS:
        yield first_x, first_y, slice(first_x, first_x + len(x)), slice(first_y, first_y + len(y))
    elif len(x) >= len(y):
        half = len(x) // 2
        yield from join_intervals(x[:half], y, at_x[:half], at_y, epsilon, first_x, first_y)
        yield from join_intervals(x[half:], y, at_x[half:], at_y, epsilon, first_x + half, first_y)
    else:
        half = len(y) // 2
        yield from join_intervals(x, y[:half], at_x, at_y[:half], epsilon, first_x, first_y)
        yield from join_intervals(x, y[half:], at_x, at_y[half:], epsilon, first_x, first_y + half)


def compare_blocks(axes: np.ndarray, least_cosine: float, epsilon: float):
    """For pairs of blocks: how many vectors each vector is linked with, and links that connect the same vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                blocks = [batch.column(side).slice(i, 1).flatten() for side in (0, 1)]
                same = blocks[0].field("id")[0] == blocks[1].field("id")[0]
                x, y = (_matrix(block.field("vector")) for block in blocks)
                copies = [block.field("copies").to_numpy() for block in blocks]
                counts = [np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)]
                ends: tuple[list, list] = ([], [])
                ids = pa.concat_arrays([block.field("id") for block in blocks])
                for a, b, own, other in join_intervals(x, y, x @ axes, y @ axes, epsilon):
                    if same and a > b:
                        continue
                    near = x[own] @ y[other].T >= least_cosine
                    if same and a == b:
                        np.fill_diagonal(near, False)
                    if not near.any():
                        continue
                    counts[0][own] += near @ copies[1][other]
                    if not (same and a == b):
                        counts[1][other] += copies[0][own] @ near
                    n = len(near)
                    both = np.block([[np.zeros((n, n), bool), near], [near.T, np.zeros((near.shape[1],) * 2, bool)]])
                    place = np.concatenate([np.arange(n) + a, np.arange(near.shape[1]) + b + len(x)])
                    component = local_components(len(both), lambda row, others, both=both: both[row, others])
                    linked = np.flatnonzero(component != np.arange(len(component)))
                    ends[0].append(place[linked])
                    ends[1].append(place[component[linked]])
                count = np.concatenate(counts)
                counted = np.flatnonzero(count)
                a, b = (np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64) for side in ends)
                yield pa.record_batch([
                    ids.take(pa.array(np.concatenate([counted, a]))),
                    pa.concat_arrays([pa.nulls(len(counted), ids.type), ids.take(pa.array(b))]),
                    pa.array(np.concatenate([count[counted], np.zeros(len(a), np.int64)])),
                ], ["id", "near", "links"])

    return compare


def close_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (``a`` <= ``b``) whose boxes come within ``epsilon``; only blocks in neighbouring cells meet."""
    first, last = (F.floor(F.col(side)[0] / epsilon) for side in ("low", "high"))
    a = blocks.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                      F.explode(F.sequence(first, last)).alias("cell"))
    b = blocks.select(F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                      F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    gaps = F.zip_with(
        F.zip_with("low_a", "high_b", lambda low, high: low - high),
        F.zip_with("low_b", "high_a", lambda low, high: low - high), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = a.join(b, "cell").where((F.col("a") <= F.col("b")) & (distance <= (epsilon + 1e-6) ** 2))
    return pairs.select("a", "b").distinct()


def links_of_length(vectors: DataFrame, length: int, least_cosine: float) -> DataFrame:
    """What ``compare_blocks`` finds among vectors (``id``, ``vector``, ``copies``) that all have this length."""
    epsilon = float(np.sqrt(2 - 2 * least_cosine))
    axes = principal_axes(vectors, length)
    placed = vectors.withColumn("place", grid_order(axes, epsilon)("vector", F.xxhash64("id")))
    placed = cut_lineage(placed.select("id", "copies", "vector", "place.*"))
    n_blocks = max(1, -(-placed.count() * length // BLOCK_VALUES))
    parts = [i / n_blocks for i in range(1, n_blocks)]
    bounds = placed.approxQuantile("key", parts, 0.1 / n_blocks) if parts else []
    bounds = np.unique(np.array(bounds, dtype=np.int64))
    block = F.arrow_udf(lambda keys: pa.array(np.searchsorted(bounds, keys.to_numpy())), "long")
    gathered = placed.withColumn("block", block("key")).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("key", "id", "copies", "vector"))).alias("rows"),
        *(F.array(*(bound(F.col("at")[i]) for i in range(axes.shape[1]))).alias(name)
          for name, bound in (("low", F.min), ("high", F.max))))
    blocks = cut_lineage(gathered)
    pairs = close_blocks(blocks.select("block", "low", "high"), epsilon)
    filled = pairs.join(blocks.select(F.col("block").alias("a"), F.col("rows").alias("rows_a")), "a").join(
        blocks.select(F.col("block").alias("b"), F.col("rows").alias("rows_b")), "b")
    id_type = vectors.schema["id"].dataType.simpleString()
    return cut_lineage(filled.repartition("a", "b").select("rows_a", "rows_b").mapInArrow(
        compare_blocks(axes, least_cosine, epsilon), f"id {id_type}, near {id_type}, links long"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two vectors link if their cosine is at least ``least_cosine`` (above 0). The component is the
    smallest id reachable by links, and a row is kept if that is its own. Null
    and zero vectors and vectors with null or non-finite components link with
    none. Vectors of different lengths aren't compared; those of each length are
    linked among themselves, one length after the other. A row that repeats
    another's id and vector is the same vector. A row without an id has no links, no
    component, and isn't kept. Other columns don't matter.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumns({"one": F.xxhash64("vector"), "two": F.xxhash64(F.lit(1), "vector")})
    usable = rows.where(F.col("id").isNotNull() & comparable(F.col("vector")))
    key = ["one", "two"]
    copies = usable.select("id", *key).distinct().groupBy(*key).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copied = cut_lineage(copies.where(F.col("copies") > 1))
    distinct = join_small(usable, copied, key, "left").where(F.coalesce("first", "id") == F.col("id"))
    distinct = distinct.dropDuplicates(["id", *key]).withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))

    lengths = distinct.groupBy(F.size("vector").alias("length")).count().where(F.col("count") > 1)
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.sparkSession.createDataFrame([], f"id {id_type}, near {id_type}, links long")
    for length, _ in lengths.orderBy("length").collect():
        found = found.union(links_of_length(distinct.where(F.size("vector") == length), length, least_cosine))

    equal = join_small(usable.select("id", *key), copied.select(*key, "first"), key).select("id", "first")
    several = usable.select("id", *key).distinct()
    links = found.where(F.col("near").isNotNull()).select(F.col("id").alias("a"), F.col("near").alias("b")).union(equal)
    components = cut_lineage(connected_components(links)).withColumnRenamed("node", "id")
    # Links are counted for the first of equal vectors; each of these is linked with the others too.
    counts = found.where(F.col("near").isNull()).groupBy("id").agg(F.sum("links").alias("links"))
    firsts = join_small(several, copied, key, "left").select(
        "id", *key, F.coalesce("first", "id").alias("first"), (F.coalesce("copies", F.lit(1)) - 1).alias("others"))
    counted = firsts.join(counts.withColumnRenamed("id", "first"), "first", "left").select(
        "id", *key, (F.coalesce("links", F.lit(0)) + F.col("others")).alias("n_links"))
    counted = counted.where(F.col("n_links") > 0)
    result = join_small(rows.select("id", *key), cut_lineage(counted), ["id", *key], "left")
    result = join_small(result, components, ["id"], "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates, its component, and whether it is the one to keep."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
