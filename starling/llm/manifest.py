"""A Merkle manifest of a table: one root for all rows, and a proof for each row that it is part of it.

Each row's digest is a leaf. Within a group (a source), up to ``FANOUT`` consecutive
nodes make one parent: conditional aggregates spread a parent's children into one
column per slot, the digest of all columns together is the parent, and all columns
but the own one are a child's siblings. The groups' roots are joined into the
table's root in the same way.

No row is needed twice: whoever has a row and its proof can recompute the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage
from starling.llm.ordering import deal_in_order, running, without_ranges

FANOUT = 16
_SLOTS = [f"_slot{i}" for i in range(FANOUT)]
_PROOF = "array<struct<left:string,right:string>>"


def field(column: str | Column) -> Column:
    """A value so that no two rows of different values look alike: ``-`` for null, else its size in bytes and its text."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row's values (SHA-256 in lower-case hex), in the order given."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def recomputed_root(digest: str | Column, proof: str | Column) -> Column:
    """The root that follows from a row's digest and its proof; it equals the manifest's if the row is unchanged."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """The digest of all siblings in a proof, from the leaf's up to the root's and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _families(nodes: DataFrame) -> list[DataFrame]:
    """For each level from the leaves up, the parents of ``nodes`` (``group``, ``at``, ``node``) with their children.

    A group's only node has no parent; its row is marked ``alone`` and keeps the node.
    """
    levels = []
    while True:
        slot = F.col("at") % FANOUT
        children = [F.max(F.when(slot == i, F.col("node"))).alias(name) for i, name in enumerate(_SLOTS)]
        family = nodes.groupBy("group", F.floor(F.col("at") / FANOUT).alias("at")).agg(*children)
        family = family.withColumn("alone", (F.col("at") == 0) & F.col(_SLOTS[1]).isNull())
        together = F.sha2(F.concat_ws("", *_SLOTS), 256)
        family = cut_lineage(family.withColumn("node", F.when(F.col("alone"), F.col(_SLOTS[0])).otherwise(together)))
        levels.append(family)
        nodes = family.where(~F.col("alone")).select("group", "at", "node")
        if nodes.isEmpty():
            return levels


def _below(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with their steps to the root (``above``), from their parents' children and steps.

    A parent has at most ``FANOUT`` children, so no key of this join is frequent.
    """
    carried = [name for name in parents.columns if name not in ("group", "at", "node", "alone", "above", *_SLOTS)]
    family = F.struct(F.array(*_SLOTS).alias("children"), "alone").alias("_family")
    known = parents.select("group", F.col("at").alias("_parent"), family, F.col("above").alias("_above"), *carried)
    joined = nodes.withColumn("_parent", F.floor(F.col("at") / FANOUT)).join(known, ["group", "_parent"])
    slot = (F.col("at") % FANOUT).cast("int")
    before = F.array_join(F.slice("_family.children", F.lit(1), slot), "")
    after = F.array_join(F.slice("_family.children", slot + 2, F.lit(FANOUT)), "")
    step = F.array(F.struct(before.alias("left"), after.alias("right")))
    above = F.when(F.col("_family.alone"), F.col("_above")).otherwise(F.concat(step, "_above"))
    return joined.select(*nodes.columns, above.alias("above"), *carried)


def _proven(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``nodes`` with the columns of ``roots`` for their group, whose steps ``above`` are led down to each node."""
    parents = None
    for family in reversed(levels):
        top = family.where("alone").join(roots, "group")
        parents = top if parents is None else top.unionByName(_below(family.where(~F.col("alone")), parents))
    return _below(nodes, parents)


def with_proofs(rows: DataFrame, digest: str = "leaf", group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of the table) and ``proof``.

    ``digest`` names each row's digest, as ``row_digest`` gives it. Leaves are in the
    order of ``id_col``, nulls first; rows with equal ids are ordered by their digests.
    Groups are in the order of their text, null first. ``proof`` lists for each level from the leaf up
    the digests to the node's left and right; a node without siblings has empty ones.
    An empty table gives an empty one. Other columns pass through; ones named like
    the new columns are replaced.

    All columns travel with their rows, so keep large texts out of ``rows``.
    """
    keep = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = rows.select(F.struct(*keep).alias("row"), field(group_col).alias("group"), F.col(id_col).alias("id"),
                         F.col(digest).alias("node"))
    nodes = _placed(leaves, ["id", "node"])
    levels = _families(nodes)

    subroots = levels[0].where("alone").select("group", "node")
    for family in levels[1:]:
        subroots = subroots.union(family.where("alone").select("group", "node"))
    named = subroots.select(
        F.lit("").alias("group"), F.col("group").alias("of"), "node", (F.col("group") != "-").alias("named"),
        F.regexp_replace("group", "^(-|[0-9]+:)", "").alias("name"))
    tops = _placed(named, ["named", "name"])
    upper = _families(tops)
    table = upper[-1].where("alone").select("group", F.array().cast(_PROOF).alias("above"), F.col("node").alias("root"))
    roots = _proven(tops, upper, table).select(F.col("of").alias("group"), "above", F.col("node").alias("subroot"), "root")
    return _proven(nodes, levels, cut_lineage(roots)).select(
        "row.*", "subroot", "root", F.col("above").alias("proof"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` in their group, from 0."""
    placed = running(deal_in_order(nodes, ["group"], order), ["group"], order, "at", F.lit(1).cast("long"))
    return cut_lineage(without_ranges(placed).withColumn("at", F.col("at") - 1))
