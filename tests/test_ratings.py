"""Reviews in one split each, ratings per product, and stars for reviews that have none."""

import random

import pytest
from pyspark.sql import functions as F

from starling.operators.dataset import latest_in_one_split
from starling.operators.thresholds import least_confidence
from starling.plans import common, ratings, storage
from oracle import assert_matches_sql, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_leak_free_table(spark, request, scratch, tables):
    tables_dir = request.getfixturevalue(tables)
    written = storage.leak_free_splits(spark, tables_dir, scratch)
    assert_matches_sql(written, tables_dir, storage.LEAK_FREE_REVIEWS_SQL)
    assert rows_of(latest_in_one_split(written)) == rows_of(written)


def test_leak_free_table_ignores_order_and_copies(spark, odd):
    rows = common.reviews(spark, odd)
    again = rows.union(rows).orderBy(F.rand(3))
    assert rows_of(latest_in_one_split(again)) == rows_of(latest_in_one_split(rows))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_product_ratings(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(ratings.rate_products(spark, tables_dir), tables_dir, ratings.PRODUCT_RATINGS_SQL, digits=9)


def _least_by_trying(rows, target):
    fits = [t for t, _ in rows
            if sum(bool(ok) for c, ok in rows if c >= t) / sum(c >= t for c, _ in rows) >= target]
    return min(fits, default=None)


@pytest.mark.parametrize("target", [0.0, 0.5, 0.8, 1.0])
@pytest.mark.parametrize("steps", [4, 10_000])
def test_least_confidence_equals_trying_each(spark, target, steps):
    rng = random.Random(steps)
    confidences = [rng.randrange(1, steps + 1) / steps for _ in range(400)]
    rows = [(c, rng.choice([True, None]) if rng.random() > c else True) for c in confidences] + [(1.0, False)]
    df = spark.createDataFrame(rows, "confidence double, correct boolean")
    assert least_confidence(df, target, ranges=7) == _least_by_trying(rows, target)


def test_least_confidence_without_rows(spark):
    assert least_confidence(spark.createDataFrame([], "confidence double, correct boolean"), 0.5) is None


def test_missing_stars_are_filled(spark, sf001, scratch):
    rows = ratings.fill_missing_stars(spark, sf001, target=0.6, num_features=128, out_path=scratch).collect()
    latest = common.cleaned_latest(spark, sf001).where(F.col("stars").isNull())
    assert sorted((r.review_id, r.split) for r in rows) == sorted((r.review_id, r.split) for r in latest.collect())
    (threshold,) = {r.threshold for r in rows}
    assert all(0 < r.confidence <= 1 and r.accepted == (threshold is not None and r.confidence >= threshold) for r in rows)
    refused = ratings.fill_missing_stars(spark, sf001, target=1.1, num_features=16, out_path=scratch).collect()
    assert refused and all(r.threshold is None and not r.accepted for r in refused)
