import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starling.operators import dataset as D

# Made-up landed lines exercising each parsing rule.
LINES = [
    ('{"review_id": "r1", "stars": 4, "review_body": "ok"}', "ok"),
    ('{"stars": "5.0", "review_id": "r2", "helpful_votes": 3}', "ok"),
    ("{'review_id': 'r3'}", "malformed"),
    ('{"review_id": "r4", "stars": 4', "malformed"),
    ("", "blank"),
    ("   \t", "blank"),
    ('﻿{"review_id": "r5", "stars": null}', "ok"),
    ('{"review_id": "r6", "review_body": "caf\\u00e9 \\ud83d\\udc4d"}', "ok"),
    ("[1, 2]", "malformed"),
    ('{"review_id": "r5"}] [{"review_id": "r6"}', "malformed"),
    ('{"review_id": "r5"}, {"review_id": "r6"}', "malformed"),
    ("null", "malformed"),
    ('"text"', "malformed"),
]


def _lines(spark):
    rows = [("landing/reviews/en/train/batch-1.jsonl", i + 1, line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_first_per_group_against_brute_force(spark):
    # Made-up records: one hot file holding most rows, line numbers out of order.
    rows = [("hot", n) for n in range(200, 0, -1)] + [("cold", n) for n in (5, 3, 9)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(4)
    got = sorted((r.file_name, r.line_no) for r in D.first_per_group(df, ["file_name"], "line_no", 7).collect())
    want = sorted([("hot", n) for n in range(1, 8)] + [("cold", n) for n in (3, 5, 9)])
    assert got == want


_text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


@pytest.fixture(scope="module")
def spark_session_for_properties(spark):
    return spark


_groups = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 50), st.sampled_from(["1", "2", None])),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(_groups, st.integers(1, 5))
def test_group_limits_against_brute_force(spark_session_for_properties, rows, n):
    # Made-up records with a hot file (half the rows) and null keys.
    spark = spark_session_for_properties
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, stars string").repartition(3)
    want = []
    for f in {r[0] for r in rows}:
        want += sorted((r for r in rows if r[0] == f), key=lambda r: r[1])[:n]
    for parts in (1, 64):
        limited = D.first_per_group(df, ["file_name"], "line_no", n, parts=parts)
        assert sorted(map(tuple, limited.collect()), key=str) == sorted(want, key=str)
    firsts = {(r.file_name, r.stars): r.line_no
              for r in D.first_row_per_value(df, ["file_name", "stars"], "line_no", []).collect()}
    expected = {}
    for f, line, stars in rows:
        expected[(f, stars)] = min(line, expected.get((f, stars), line))
    assert firsts == expected
