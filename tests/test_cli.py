import pytest

from starling.__main__ import main, resolve
from starling.plans import text


def test_resolves_jobs_by_module_and_function():
    assert resolve("plans.text.clean_text") is text.clean_text
    with pytest.raises(SystemExit):
        resolve("clean_text")


def test_runs_a_job_and_writes_parquet(spark, sf001, scratch):
    from starling.sources.parquet import latest_complete_run
    main(["plans.features.hashing_tf", sf001, "--param", "num_features=64", "--out", f"{scratch}/tf"])
    written = spark.read.parquet(latest_complete_run(spark, f"{scratch}/tf"))
    assert written.columns == ["review_id", "split", "bucket", "count"]
    assert written.agg({"bucket": "max"}).first()[0] < 64


def test_shows_rows_without_output(spark, sf001, capsys):
    main(["plans.text.count_rows", sf001, "--show", "5"])
    assert "train" in capsys.readouterr().out
