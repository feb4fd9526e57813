"""The tree of conversations' beginnings against one built from their turns, and the perfect hash by itself."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starling.llm import prefix_tree as tree


def plain_tree(conversations):
    """Rows of the tree for a dict of id to list of (role, text)."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        children[node[:-1]] += len(node) > 0
    for node, inside in members.items():
        own = (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += own
    ends = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return Counter((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("segment", [2, 4096])
def test_tree_equals_plain_one(spark, segment):
    draw = random.Random(3)
    conversations, rows = {}, []
    for c in range(120):
        # Chat turns made up for this test.
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["", "é", "Hello", "Go on"])) for _ in range(draw.choice([1, 2, 3, 9]))]
        conversations[c] = [("user", "Same start")] * draw.randrange(3) + turns
        rows += [(c, i or None, r, t or None, 0) for i, (r, t) in enumerate(conversations[c])]
    conversations |= {500: [], 501: []}
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    found = tree.prefix_tree(table, ids, shard_turns=50, segment_turns=segment)
    assert Counter(map(tuple, found.collect())) == plain_tree(conversations)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tree.prefix_tree(table).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 10_000])
def test_perfect_slots(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    assert sorted(tree.perfect_slots(np.unique(keys)).tolist()) == list(range(len(np.unique(keys))))
