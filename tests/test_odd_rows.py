"""Jobs with reference SQL, compared on the tables with nulls, repeated rows and repeated keys."""

from starling.plans import storage
from starling.streaming import jobs
from oracle import assert_matches_sql


def test_cleaned_tables_on_odd_rows(spark, odd, scratch):
    assert_matches_sql(storage.sink_cleaned_parquet(spark, odd, f"{scratch}/sink"), odd, storage.CLEANED_REVIEW_TABLE_SQL)
    assert_matches_sql(storage.reuse_cleaned_parquet(spark, odd, f"{scratch}/reuse"), odd, storage.REUSED_CLEANED_TEXT_SQL)


def test_count_stream_on_odd_rows(spark, odd, scratch):
    counts = jobs.stream_count_rows(spark, odd, out_path=f"{scratch}/counts")
    assert_matches_sql(counts, odd, jobs.ROWS_PER_SPLIT_AND_LANGUAGE_SQL)
