import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from starling.operators import features as X
from starling.plans import features as plans
from oracle import assert_matches_sql


def _words_frame(spark, docs):
    return spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "review_id string, words array<string>")


def test_hash_buckets_match_known_values(spark):
    terms = spark.createDataFrame([(t,) for t in ["a", "ok", "bad", "good", "great", "broken", "terrible", "excellent"]], "term string")
    got = {r.term: r.bucket for r in X.term_buckets(terms, 1000).collect()}
    assert got == {"a": 467, "ok": 645, "bad": 956, "good": 168, "great": 750, "broken": 797,
                   "terrible": 932, "excellent": 185}


def test_bucket_counts_sum_to_word_count(spark):
    docs = [["good", "good", "bad"], ["a"], ["x", "y", "z", "x"]]
    rows = X.bucket_counts(_words_frame(spark, docs), 7, ["review_id"]).collect()
    for i, doc in enumerate(docs):
        assert sum(r["count"] for r in rows if r.review_id == str(i)) == len(doc)


def test_document_frequency_threshold(spark):
    # Eight rows; buckets 0-3 appear in 8, 5, 4 and 0 rows.
    docs = [[0, 1, 2], [0, 1, 2], [0, 1, 2], [0, 1, 2], [0, 1], [0], [0], [0]]
    rows = [(Vectors.sparse(4, d, [1.0] * len(d)),) for d in docs]
    tf = spark.createDataFrame(rows, ["tf"])
    out = {r.bucket: (r.doc_freq, r.idf) for r in X.document_frequency(tf, 4).collect()}
    assert out[0] == (8, 0.0) and out[2] == (4, 0.0) and out[3] == (0, 0.0)
    assert out[1][0] == 5 and math.isclose(out[1][1], math.log(9 / 6))
    model = IDF(inputCol="tf", outputCol="w", minDocFreq=5).fit(tf)
    assert [round(v, 12) for v in model.idf.toArray()] == [round(out[b][1], 12) for b in range(4)]


def test_label_index_orders_by_frequency_then_text(spark):
    labels = ["5", "5", "5", "2", "2", "10", "10", "1", None]
    df = spark.createDataFrame([(s,) for s in labels], "stars string")
    got = [r.stars for r in X.label_counts(df).orderBy("label").collect()]
    assert got == ["5", "10", "2", "1"]
    assert list(X.fit_label_index(df).labels) == got


def test_max_token_count_raises_on_empty_input(spark):
    empty = _words_frame(spark, [["a"]]).where("false")
    with pytest.raises(Exception):
        X.max_token_count(empty).collect()
    with pytest.raises(ValueError):
        X.feature_width(empty)


def test_term_document_frequency_against_brute_force(spark):
    docs = [["b", "a", "b"], ["a"], ["c", "c", "c"], ["b", "a", "b"], []]
    got = {r.term: (r.doc_freq, r.occurrences) for r in X.term_document_frequency(_words_frame(spark, docs)).collect()}
    want = {}
    for d in docs:
        for t in set(d):
            want[t] = (want.get(t, (0, 0))[0] + 1, 0)
    for t in want:
        want[t] = (want[t][0], sum(d.count(t) for d in docs))
    assert got == want


def test_idf_fit_matches_spark_ml(spark, sf001):
    fitted = plans.idf_fit(spark, sf001)
    n = fitted.count()
    train = plans.cleaned_split(spark, sf001, "train")
    model = X.fit_tfidf(train.select("words"), n).stages[1]
    got = [r.idf for r in fitted.orderBy("bucket").collect()]
    assert len(got) == n
    assert got == list(model.idf.toArray())


def test_vectorized_test_rows_use_training_width_and_idf(spark, sf001):
    weights = plans.idf_transform(spark, sf001)
    n = plans.max_token_count(spark, sf001).first()[0]
    assert weights.agg(F.max("bucket")).first()[0] < n
    idf = {r.bucket: r.idf for r in plans.idf_fit(spark, sf001).collect()}
    counts = {(r.review_id, r.bucket): r["count"] for r in
              X.bucket_counts(plans.cleaned_split(spark, sf001, "test"), n, ["review_id"]).collect()}
    for r in weights.limit(500).collect():
        assert math.isclose(r.weight, counts[(r.review_id, r.bucket)] * idf[r.bucket], rel_tol=1e-12, abs_tol=1e-15)


def test_quantiles_and_distinct_terms_are_close(spark, sf001):
    q = {r.quantile: r.tokens for r in plans.token_length_quantiles(spark, sf001).collect()}
    lengths = sorted(r.n for r in plans.cleaned_split(spark, sf001, "train").select(F.size("words").alias("n")).collect())
    assert q[1.0] == lengths[-1] == plans.max_token_count(spark, sf001).first()[0]
    for p in (0.5, 0.9, 0.99):
        lo, hi = lengths[max(0, int((p - 0.01) * len(lengths)) - 1)], lengths[min(len(lengths) - 1, int((p + 0.01) * len(lengths)))]
        assert lo <= q[p] <= hi
    approx = {r.split: r.distinct_terms for r in plans.approx_distinct_terms(spark, sf001).collect()}
    exact = {r.split: r.n for r in plans.cleaned(spark, sf001).select("split", F.explode("words").alias("w"))
             .groupBy("split").agg(F.countDistinct("w").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for split in exact:
        assert abs(approx[split] - exact[split]) <= 0.05 * exact[split]


ORACLES = [
    (plans.max_token_count, plans.LONGEST_TRAINING_REVIEW_SQL),
    (plans.label_encode, plans.TRAINING_LABEL_INDEX_SQL),
    (plans.term_document_frequency, plans.TRAINING_TERM_FREQUENCY_SQL),
    (plans.class_distribution, plans.STARS_PER_SPLIT_SQL),
    (plans.majority_class_baseline, plans.MAJORITY_CLASS_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_feature_jobs_match_reference_sql(spark, sf001, odd, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
    assert_matches_sql(job(spark, odd), odd, sql)


HASHING_ORACLES = [
    (plans.hashing_tf, plans.BUCKET_COUNTS_SQL),
    (plans.idf_fit, plans.TRAINING_IDF_SQL),
    (plans.idf_transform, plans.TEST_WEIGHTS_SQL),
    (plans.vectorize_text, plans.TRAIN_AND_TEST_WEIGHTS_SQL),
    (plans.bucket_collisions, plans.BUCKET_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", HASHING_ORACLES, ids=[j.__name__ for j, _ in HASHING_ORACLES])
def test_hashing_jobs_match_reference_sql(spark, sf001, odd, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
    assert_matches_sql(job(spark, odd), odd, sql)
