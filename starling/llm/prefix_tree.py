"""The tree of shared beginnings of conversations, with counts for each beginning.

A node is a distinct sequence of first turns, known by a digest that is built up
turn by turn. How many conversations share a node follows from one aggregation.
What lies below a node is added up in shards of whole conversations: each shard
gives its distinct digests the slots of a minimal perfect hash, scatters its counts
into flat arrays by slot, and adds them to the parents' slots from the deepest
level up. A node's total is the sum of what the shards find for it.

Very long conversations are cut into segments, which carry what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage
from starling.llm.ordering import deal_in_order, running, without_ranges
from starling.llm.words import mix

SHARD_TURNS = 200_000
SEGMENT_TURNS = 4096
NODE, PARENT = ["one", "two"], ["parent_one", "parent_two"]
COUNTS = ["leaves", "saved"]


def perfect_slots(keys: np.ndarray) -> np.ndarray:
    """The slots, from 0 to n-1, that a minimal perfect hash gives ``n`` distinct 64-bit keys.

    Keys that are alone in their cell of a first table take it; the others try a
    next one. A slot is the number of taken cells before the key's own.
    """
    slots, left, taken = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    for level in range(len(keys) + 1):
        if not len(left):
            break
        size = 2 * len(left)
        cells = (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(cells, minlength=size) == 1
        rank = np.cumsum(alone) - 1
        own = alone[cells]
        slots[left[own]] = taken + rank[cells[own]]
        left, taken = left[~own], taken + int(alone.sum())
    return slots


def node_slots(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slot for each row, equal for equal digests; and the digests by slot. Another key is tried if two digests share one."""
    for seed in range(64):
        keys, place = np.unique(one ^ mix(two, seed), return_inverse=True)
        slots = perfect_slots(keys)[place]
        table = [np.zeros(len(keys), np.uint64) for _ in NODE]
        for values, digests in zip(table, (one, two), strict=True):
            values[slots] = digests
        if (table[0][slots] == one).all() and (table[1][slots] == two).all():
            return slots, *table
    raise ValueError("digests of this shard can't be told apart")


def totals_below(table: pa.Table, segment_turns: int) -> pa.Table:
    """What a shard's nodes have in their subtrees: childless nodes and saved bytes."""
    one, two, parent_one, parent_two = (
        table[name].to_numpy().view(np.uint64) for name in (*NODE, *PARENT))
    depth = table["depth"].to_numpy()
    slots, ones, twos = node_slots(np.concatenate([one, parent_one]), np.concatenate([two, parent_two]))
    own, above = slots[: len(one)], slots[len(one) :]
    counts = []
    for name in COUNTS:
        count = np.zeros(len(ones), np.int64)
        np.add.at(count, own, table[name].to_numpy())
        counts.append(count)
    parent_slot = np.zeros(len(ones), np.int64)
    parent_slot[own] = above
    level_of = np.zeros(len(ones), np.int64)
    level_of[own] = depth
    order = np.argsort(-level_of, kind="stable")
    ends = np.flatnonzero(np.diff(level_of[order])) + 1
    for nodes in np.split(order, ends):
        # A segment's first turn has its parent in the segment before, which gets this by itself.
        level = level_of[nodes[0]] if len(nodes) else 0
        if level and (level - 1) % segment_turns:
            for count in counts:
                np.add.at(count, parent_slot[nodes], count[nodes])
    found = np.flatnonzero((level_of > 0) & ((counts[0] != 0) | (counts[1] != 0)))
    return pa.table({"one": ones[found].view(np.int64), "two": twos[found].view(np.int64),
                     "leaves": counts[0][found], "saved": counts[1][found]})


def listed_ids(ends: DataFrame) -> DataFrame:
    """The ids of each node's conversations that end there, joined by commas in pieces of bounded length."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch[name].to_numpy() for name in NODE)
            starts = np.flatnonzero(np.concatenate([[len(one) > 0], (np.diff(one) != 0) | (np.diff(two) != 0)])[: len(one)])
            ids = batch["id"].to_pylist()
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            first = pa.array(starts)
            yield pa.record_batch([batch[name].take(first) for name in (*NODE, "id")] + [pa.array(pieces, pa.string())],
                                  [*NODE, "id", "piece"])

    order = [*NODE, "id"]
    id_type = ends.schema["id"].dataType.simpleString()
    ordered = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(join, f"one long, two long, id {id_type}, piece string")


def digests_of_lists(pieces: DataFrame) -> DataFrame:
    """For each node the SHA-256 of its pieces in their order, joined by commas; they are read one after the other."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for one, two, piece in zip(*(batch[name].to_pylist() for name in (*NODE, "piece")), strict=True):
                if (one, two) != node:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (one, two), hashlib.sha256(piece.encode())
                else:
                    state.update(f",{piece}".encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "id")
    return ordered.select(*NODE, "piece").mapInArrow(digest, "one long, two long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    one, two, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch([pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(digest, pa.string())],
                           [*NODE, "ends_sha256"])


def prefixes(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each turn with its depth (from 1) and the digests of the sequences that end with it and before it."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"))
    group, order = ["id"], ["turn", "role", "a"]
    placed = cut_lineage(running(deal_in_order(rows, group, order), group, order, "depth", F.lit(1).cast("long")))
    for name, key in (("one", "a"), ("two", "b")):
        # Turns are mixed with their place, so the exclusive or of a sequence depends on its order.
        placed = running(placed.withColumn(f"_{name}", F.xxhash64(key, "depth")), group, order, name, F.col(f"_{name}"), F.bit_xor)
    return cut_lineage(without_ranges(placed).select(
        "id", "depth", *NODE, *(F.col(name).bitwiseXOR(F.col(f"_{name}")).alias(f"parent_{name}") for name in NODE), "size"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS,
                segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (``depth`` 0) down.

    ``conversations`` may name further ids, of conversations without turns. A
    conversation belongs to all nodes that it begins with.

    - ``conv_id``: the smallest id of the node's conversations; ``parent_conv_id``: that of its parent
    - ``depth``, ``n_convs``, ``n_children``; ``n_leaves``: childless nodes in its subtree, itself included
    - ``saved_tokens``: bytes of text that needn't be processed again if each node of its subtree is processed once
    - ``ends_sha256``: digest of the ascending, comma-joined ids of conversations that end here

    Turns are ordered by ``turn_col``, null first; equal ones by role and a hash of
    the text. A null role or text counts as empty. Turns without an id don't take
    part. Without any conversation the result is empty. Other columns don't matter.
    """
    steps = prefixes(turns, id_col, turn_col, role_col, text_col)
    ids = turns.select(F.col(id_col).alias("id"))
    ids = ids if conversations is None else ids.union(conversations.select(id_col))
    no, one, null = (F.lit(n).cast("long") for n in (0, 1, None))
    last = steps.select("id", "depth", *NODE).union(ids.dropna().distinct().select("id", no, no, no))
    ends = cut_lineage(last.groupBy("id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("id", "end.*"))

    path = ["id", "depth", *NODE, *PARENT]
    facts = [*path, "size", "n_convs", "n_ends"]
    members = (
        steps.select(*path, "size", one, no)
        .union(ends.select("id", no, no, no, null, null, no, one, no))  # all begin at the root
        .union(ends.select("id", "depth", *NODE, null, null, null, no, one)).toDF(*facts))
    nodes = members.groupBy("depth", *NODE).agg(
        F.min("id").alias("id"), *(F.max(name).alias(name) for name in (*PARENT, "size")),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_ends")))
    childless = (F.col("n_convs") == F.col("n_ends")).cast("long")
    nodes = cut_lineage(nodes.withColumns({"leaves": childless, "saved": (F.col("n_convs") - 1) * F.col("size")}))

    # Each node counts once, in its smallest conversation, whose path leads through all nodes above it.
    counts = nodes.where(F.col("depth") > 0).select(*path, *COUNTS)
    known = steps.select(*path, no.alias("leaves"), no.alias("saved")).union(counts).union(_carried(steps, counts, segment_turns))
    shards = max(1, -(-steps.count() // shard_turns))
    shard = F.pmod(F.xxhash64("id", _segment(segment_turns)), F.lit(shards)).alias("shard")
    below = known.select(shard, *path[1:], *COUNTS).groupBy("shard").applyInArrow(
        lambda table: totals_below(table, segment_turns), "one long, two long, leaves long, saved long")

    own = F.struct("id", "depth", *PARENT, "n_convs").alias("own")
    missing, unlisted = F.lit(None).cast(nodes.select(own).schema["own"].dataType), F.lit(None).cast("string")
    lists = digests_of_lists(listed_ids(ends))
    totals = (
        nodes.select(*NODE, own, no, no, no, unlisted)
        .union(nodes.where(F.col("depth") > 0).select(*PARENT, missing, one, no, no, unlisted))
        .union(below.select(*NODE, missing, no, *COUNTS, unlisted))
        .union(nodes.groupBy().agg(*(F.sum(name).alias(name) for name in COUNTS)).dropna().select(
            no, no, missing, no, *COUNTS, unlisted))  # all are below the root
        .union(lists.select(*NODE, missing, no, no, no, "ends_sha256"))
        .toDF(*NODE, "own", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
    tree = totals.groupBy(*NODE).agg(
        F.max("own").alias("own"), *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    tree = cut_lineage(tree.select("own.*", *NODE, *tree.columns[3:]))
    # Both sides are stored, so that Spark's skew join can split a parent with very many children.
    parents = tree.select(*(F.col(name).alias(f"of_{name}") for name in NODE), F.col("id").alias("parent_conv_id"))
    linked = tree.join(parents, [F.col(p) == F.col(f"of_{name}") for p, name in zip(PARENT, NODE, strict=True)], "left")
    return linked.select(F.col("id").alias(id_col), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         "saved_tokens", "ends_sha256")


def _segment(turns: int) -> Column:
    return F.floor((F.col("depth") - 1) / turns)


def _carried(steps: DataFrame, counts: DataFrame, segment_turns: int) -> DataFrame:
    """For each conversation's last turn in a segment, the counts of its turns in later segments."""
    path = F.struct("id", "depth", *NODE, *PARENT).alias("path")
    no = F.lit(0).cast("long")
    ends = steps.where(F.col("depth") % segment_turns == 0).select("id", _segment(segment_turns).alias("segment"), path, no, no)
    long = counts.where(F.col("depth") > segment_turns).select(
        "id", _segment(segment_turns).alias("segment"), F.lit(None).cast(ends.schema["path"].dataType), *COUNTS)
    segments = ends.union(long).toDF("id", "segment", "path", *COUNTS).groupBy("id", "segment").agg(
        F.max("path").alias("path"), *(F.sum(name).alias(name) for name in COUNTS))
    later = Window.partitionBy("id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.withColumns({name: F.sum(name).over(later) for name in COUNTS})
    return carried.where(F.col("path").isNotNull() & F.col("leaves").isNotNull()).select("path.*", *COUNTS)
