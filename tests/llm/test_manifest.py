"""The manifest against a plain tree, and proofs against changed rows."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starling.llm.manifest import proof_digest, recomputed_root, row_digest, with_proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root of some digests, and the siblings of each from the leaf up."""
    siblings, at, level = [""] * len(leaves), list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            siblings[i] += "".join(level[first:place] + level[place + 1 : first + 16])
        at = [place // 16 for place in at]
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return (level or [None])[0], siblings


def plain_manifest(rows):
    """``rows`` of (source, id, digest) with their subroot, the root, and the digest of their siblings."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups[row[0]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in groups[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    return [(*row, trees[s][0], root, sha(trees[s][1][i] + above[k]))
            for k, s in enumerate(order) for i, row in enumerate(groups[s])]


@pytest.mark.parametrize("sizes", [[], [1], [16, 17, 1, 300], [1] * 40])
def test_manifest_equals_plain_tree(spark, sizes):
    draw = random.Random(len(sizes))
    names = [None, "", "a:b", "é", "Z", *(f"s{i}" for i in range(40))]
    rows = [(names[k], draw.randrange(10**6), f"text {draw.random()}") for k, n in enumerate(sizes) for _ in range(n)]
    rows += [(None, None, None), ("a:b", 5, "same"), ("a:b", 5, "same")] if len(sizes) == 4 else []
    table = spark.createDataFrame(rows, "source string, doc_id long, text string")
    # Columns named like the helpers' own pass through.
    table = table.withColumns({"leaf": row_digest("doc_id", "source", "text"), "at": F.lit(1), "group": F.lit(2), "_tie": F.lit(3)})
    found = with_proofs(table)
    assert found.columns == [*table.columns, "subroot", "root", "proof"]
    got = found.select("source", "doc_id", "leaf", "subroot", "root", proof_digest("proof"),
                       (recomputed_root("leaf", "proof") == F.col("root")).alias("same")).collect()
    assert all(r["same"] for r in got)
    expected = plain_manifest([(s, i, plain_digest(i, s, t)) for s, i, t in rows])
    assert Counter(tuple(r)[:-1] for r in got) == Counter(expected)


def test_changed_rows_do_not_verify(spark):
    table = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.concat(F.lit("Text "), "id").alias("text"))
    rows = table.select("*", row_digest("text").alias("leaf"), row_digest(F.lower("text")).alias("changed"))
    found = with_proofs(rows).select((recomputed_root("changed", "proof") == F.col("root")).alias("same"))
    assert not any(r["same"] for r in found.collect())
