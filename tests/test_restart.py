"""What one application stores, the next one finds."""

import os
import shutil
import subprocess
import sys

import pytest
from starling.sources import parquet
from starling.streaming import jobs

JOBS = """
import sys
from pyspark.sql import SparkSession
from starling.plans import search, storage
from starling.sources.parquet import run_folders, shared_root
from starling.streaming import jobs

shared, tables = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", shared).getOrCreate())
cleaned = storage.reuse_cleaned_parquet(spark, tables)
counted = jobs.stream_count_rows(spark, tables)
recorded = search.record_run(spark, tables)
print("RESULT", cleaned.inputFiles()[0].rpartition("/")[0], counted.groupBy().sum("rows").first()[0], recorded.count())
"""


def run_application(shared: str, tables: str) -> list[str]:
    out = subprocess.run([sys.executable, "-c", JOBS, shared, tables], capture_output=True, text=True, timeout=300,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    found = [line.split()[1:] for line in out.stdout.splitlines() if line.startswith("RESULT")]
    assert found, out.stderr[-2000:]
    return found[0]


def test_counts_come_from_a_complete_attempt(spark, scratch):
    done = spark.createDataFrame([("train", "en", 5)], "split string, language string, rows bigint")
    parquet.write_parquet(done, f"{scratch}/snapshots/epoch=2/attempt=a1")
    parquet.write_parquet(done.limit(0), f"{scratch}/snapshots/epoch=10/attempt=a0")
    os.remove(f"{scratch}/snapshots/epoch=10/attempt=a0/_SUCCESS")
    found = jobs.latest_counts(spark, scratch, done.columns, "split string, language string, rows bigint")
    assert [tuple(r) for r in found.collect()] == [("train", "en", 5)]


def test_the_current_version_is_the_last_complete_one(spark, scratch):
    for n in (1, 2):
        parquet.publish(spark.range(n), scratch)
    assert parquet.read_latest(spark, scratch).count() == 2


# Made up for the test: lines that hold more or less than one JSON object.
NOT_ONE_OBJECT = ['{"review_id":"b"}{"review_id":"c"}', '{"review_id":"b"} trailing', '{"review_id":"b"},', '{"stars":NaN}',
                  "null", "[]", '[{"review_id":"b"}]', '{"review_id":']
