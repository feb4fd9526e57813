import os

from starling.plans import storage
from starling.plans.text import CLEANED_TEXT_SQL
from starling.sources.parquet import (
    is_complete,
    latest_complete_run,
    new_run_folder,
    publish,
    reuse_or_publish,
    run_folders,
    write_parquet,
)
from oracle import assert_matches_sql, rows_of


def test_incomplete_run_is_not_reused(spark, scratch):
    base = f"{scratch}/cleaned"
    stopped = new_run_folder(base)
    write_parquet(spark.range(3), stopped)
    os.remove(f"{stopped}/_SUCCESS")  # stands in for a write that stopped before committing
    assert not is_complete(spark, stopped) and latest_complete_run(spark, base) is None
    assert reuse_or_publish(spark.range(5), base).count() == 5
    assert latest_complete_run(spark, base) != stopped
    assert os.path.exists(stopped)  # nothing is deleted


def test_complete_run_is_reused_and_newer_runs_replace_it(spark, scratch):
    base = f"{scratch}/cleaned"
    first = publish(spark.range(3), base)
    assert reuse_or_publish(spark.range(7), base, reuse=True).count() == 3
    assert reuse_or_publish(spark.range(7), base, reuse=False).count() == 7
    assert latest_complete_run(spark, base) != first and len(run_folders(spark, base)) == 2


def test_reuse_job_returns_cleaned_reviews_either_way(spark, sf001, scratch):
    path = f"{scratch}/reuse"
    first = storage.reuse_cleaned_parquet(spark, sf001, path)
    assert_matches_sql(first, sf001, CLEANED_TEXT_SQL)
    assert rows_of(storage.reuse_cleaned_parquet(spark, sf001, path)) == rows_of(first)
    assert len(run_folders(spark, path)) == 1


def test_cleaned_table_is_partitioned_by_split(spark, sf001, scratch):
    path = f"{scratch}/sink"
    out = storage.sink_cleaned_parquet(spark, sf001, path)
    run = latest_complete_run(spark, path)
    assert sorted(d for d in os.listdir(run) if d.startswith("split=")) == ["split=test", "split=train", "split=validation"]
    assert_matches_sql(out, sf001, storage.CLEANED_REVIEW_TABLE_SQL)
