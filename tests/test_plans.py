"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from starling.plans import features, scoring, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> str:
    return re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)


def test_language_and_split_filters_reach_the_scan(spark, sf001):
    df = features.term_document_frequency(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(language,en)" in formatted and "EqualTo(split,train)" in formatted
    schema = _read_schema(formatted)
    assert "review_body" in schema and "product_id" not in schema and "review_title" not in schema


def test_cleaning_runs_once_and_without_python(spark, sf001):
    for df in (text.clean_text(spark, sf001), text.rejected_reviews(spark, sf001), features.hashing_tf(spark, sf001)):
        plan = _plan(df)
        assert plan.count("regexp_replace") == 1
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_weights_are_made_from_stored_words(spark, sf001):
    for df in (features.idf_transform(spark, sf001), features.vectorize_text(spark, sf001)):
        assert "regexp_replace" not in _plan(df)


@pytest.mark.parametrize("job", [features.term_document_frequency, features.bucket_collisions,
                                 features.approx_distinct_terms, text.count_rows
                                 ])
def test_grouping_is_partial_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning")
    assert re.search(r"(HashAggregate|SortAggregate|ObjectHashAggregate)\(keys?=\[[^\]]*\], functions=\[partial_", plan[exchange:])


def test_python_only_in_network_scoring(spark, sf001):
    assert "ArrowEvalPython" in _plan(scoring.predict(spark, sf001))
    assert _plan(scoring.accuracy_by_model(spark, sf001)).count("ArrowEvalPython") == 1
