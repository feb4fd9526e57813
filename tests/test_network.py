import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from starling.operators import network as NW
from starling.operators import training as TR
from starling.plans import common
from starling.plans import scoring as plans


def _fixed_network():
    weights = np.array([((7 * i) % 11 - 5) / 10 for i in range(17)], dtype=float)
    return NW.Network("fixed", 2, (2, 3, 2), ("a", "b"), np.ones(2), weights)


def test_fixed_weight_forward_pass():
    raw, prob = NW.forward(_fixed_network(), [np.array([0, 1])], [np.array([1.0, 2.0])])
    assert np.allclose(raw[0], [-0.032354, -0.135620], atol=1e-6)
    assert np.allclose(prob[0], [0.525794, 0.474206], atol=1e-6)


def test_first_layer_slices_do_not_change_results(monkeypatch):
    rng = np.random.default_rng(3)
    net = NW.Network("r", 50, (50, 4, 3), ("x", "y", "z"), rng.random(50), rng.normal(size=NW.weight_count((50, 4, 3))))
    idx = [np.sort(rng.choice(50, size=k, replace=False)) for k in (0, 3, 10, 1, 0, 7)]
    cnt = [rng.integers(1, 4, size=len(i)).astype(float) for i in idx]
    whole = NW.forward(net, idx, cnt)
    monkeypatch.setattr(NW, "_SLICE_BUDGET", 8)
    sliced = NW.forward(net, idx, cnt)
    dense = np.zeros((len(idx), 50))
    for r, (i, c) in enumerate(zip(idx, cnt)):
        dense[r, i] = c * net.idf[i]
    (w0, b0), (w1, b1) = net.matrices()
    z = (1 / (1 + np.exp(-(dense @ w0 + b0)))) @ w1 + b1
    assert np.allclose(whole[0], z) and np.allclose(sliced[0], z)


def test_check_network_rejects_inconsistent_models():
    good = _fixed_network()
    with pytest.raises(ValueError):
        NW.check_network(NW.Network("bad", 3, good.layers, good.label_values, good.idf, good.weights))
    with pytest.raises(ValueError):
        NW.check_network(NW.Network("bad", 2, good.layers, good.label_values, good.idf, good.weights[:-1]))
    with pytest.raises(ValueError):
        NW.check_network(NW.Network("bad", 2, good.layers, ("a",), good.idf, good.weights))


def test_stored_layout_agrees_with_spark_trained_networks(spark, sf0001):
    train = common.cleaned_split(spark, sf0001, "train", labelled=True)
    clf = TR.train_classifier(train, common.stop_list(spark, sf0001), TR.small_layers, 20, num_features=64)
    idf_model, mlp = clf.scorer.stages[1], clf.scorer.stages[2]
    net = NW.Network("trained", 64, tuple(clf.layers), tuple(clf.labels), idf_model.idf.toArray(),
                     mlp.weights.toArray())
    test = common.cleaned_split(spark, sf0001, "test")
    spark_scored = {
        r.review_id: (r.p, r.prediction)
        for r in clf.score_words(test).select("review_id", vector_to_array("probability").alias("p"), "prediction").collect()
    }
    ours = NW.score(test, net, ["review_id"]).collect()
    assert len({r.review_id for r in ours}) == len(spark_scored) > 0
    for r in ours:
        p, pred = spark_scored[r.review_id]
        assert np.allclose(r.probability, p, atol=1e-9) and r.prediction == pred


def test_stored_networks_score_test_reviews(spark, sf001):
    scored = plans.predict(spark, sf001).collect()
    assert len(scored) == common.cleaned_split(spark, sf001, "test").count()
    for r in scored[:200]:
        assert math.isclose(sum(r.probability), 1.0, rel_tol=1e-9)
        assert r.prediction == float(np.argmax(r.probability)) and len(r.raw) == 5
    acc = plans.accuracy(spark, sf001).first()
    by_model = {r.model_id: r for r in plans.accuracy_by_model(spark, sf001).collect()}
    assert by_model["mlp-deep-128-v3"].scored_rows == acc.scored_rows
    assert math.isclose(by_model["mlp-deep-128-v3"].accuracy, acc.accuracy)
    confusion = plans.confusion_counts(spark, sf001).collect()
    assert sum(r.rows for r in confusion) == acc.scored_rows
    assert math.isclose(sum(r.rows for r in confusion if r.stars == r.predicted_stars) / acc.scored_rows, acc.accuracy)


def test_probability_text_reads_back(spark, sf001):
    scored = plans.predict(spark, sf001)
    pairs = scored.select("probability", NW.probability_text(F.col("probability")).alias("probability_text")).collect()
    assert plans.probability_to_string(spark, sf001).columns == ["review_id", "probability_text"]
    for r in pairs:
        assert r.probability_text.startswith("[") and " " not in r.probability_text
        back = [float(x) for x in r.probability_text[1:-1].split(",")]
        assert np.allclose(back, r.probability, rtol=1e-12, atol=0)


def test_accuracy_is_nan_without_rows(spark, sf001):
    net = plans.stored_network(spark, sf001, "mlp-small-64-v1")
    empty = common.cleaned_split(spark, sf001, "test").where(F.lit(False))
    row = NW.accuracy_by_network(empty, [net]).first()
    assert row.scored_rows == 0 and math.isnan(row.accuracy)


def test_sinks_replace_earlier_output(spark, sf001, scratch):
    first = plans.sink_predictions(spark, sf001, out_path=f"{scratch}/p").count()
    second = plans.sink_predictions(spark, sf001, out_path=f"{scratch}/p")
    assert second.count() == first
    assert second.columns == ["review_id", "prediction", "label", "probability"]
    scored = plans.score_with_saved_model(spark, sf001, out_path=f"{scratch}/s")
    assert scored.count() == common.cleaned(spark, sf001).count()


def test_label_decode_matches_reference_sql(spark, sf001):
    from oracle import assert_matches_sql
    assert_matches_sql(plans.label_decode(spark, sf001), sf001, plans.CLASS_LABELS_SQL)


SCORING_ORACLES = [
    (plans.accuracy_by_split, plans.ACCURACY_PER_SPLIT_SQL),
    (plans.predict, plans.PREDICTIONS_SQL),
    (plans.accuracy, plans.ACCURACY_SQL),
    (plans.accuracy_by_model, plans.ACCURACY_PER_MODEL_SQL),
    (plans.confusion_counts, plans.CONFUSION_SQL),
]


@pytest.mark.parametrize("job,sql", SCORING_ORACLES, ids=[j.__name__ for j, _ in SCORING_ORACLES])
def test_scoring_jobs_match_reference_sql(spark, sf001, odd, job, sql):
    from oracle import assert_matches_sql
    assert_matches_sql(job(spark, sf001), sf001, sql, digits=9)
    assert_matches_sql(job(spark, odd), odd, sql, digits=9)


def test_scored_table_matches_reference_sql(spark, sf001, scratch):
    from oracle import assert_matches_sql
    assert_matches_sql(plans.score_with_saved_model(spark, sf001, out_path=f"{scratch}/s"), sf001,
                       plans.SCORED_REVIEWS_SQL, digits=9)


def test_accuracy_in_several_passes_equals_one_pass(spark, sf001):
    from starling.sources.tables import read_table
    nets = NW.load_networks(read_table(spark, sf001, "model_artifacts"))
    test = common.cleaned_split(spark, sf001, "test")
    one = {r.model_id: (r.scored_rows, r.accuracy) for r in NW.accuracy_by_network(test, nets).collect()}
    several = {r.model_id: (r.scored_rows, r.accuracy) for r in NW.accuracy_by_network(test, nets, per_pass=4).collect()}
    assert one == several and len(one) == len(nets)


def test_written_predictions_agree_with_scoring(spark, sf001, scratch):
    net = plans.stored_network(spark, sf001, plans.SCORING_MODEL)
    written = plans.sink_predictions(spark, sf001, out_path=f"{scratch}/p").collect()
    test = common.cleaned_split(spark, sf001, "test").where(F.col("stars").isin(list(net.label_values)))
    scored = NW.score(test, net, ["review_id", "stars"]).collect()
    # A review id can repeat with other stars (re-crawls), so whole rows are compared as multisets.
    from collections import Counter

    def key(review_id, prediction, label, probability):
        return review_id, prediction, label, tuple(round(p, 12) for p in probability)

    got = Counter(key(r.review_id, r.prediction, r.label, [float(x) for x in r.probability[1:-1].split(",")])
                  for r in written)
    want = Counter(key(r.review_id, r.prediction, float(net.label_values.index(r.stars)), r.probability)
                   for r in scored)
    assert got == want


def test_every_stored_network_is_rated_however_many_weights_they_hold(spark, sf0001):
    from starling.plans import scoring
    from starling.sources.tables import read_table

    whole = sorted(map(tuple, scoring.accuracy_by_model(spark, sf0001).collect()))
    assert len(whole) == read_table(spark, sf0001, "model_artifacts").count()
    assert sorted(map(tuple, scoring.accuracy_by_model(spark, sf0001, weights_per_pass=1).collect())) == whole


def test_slices_of_rows_score_as_all_rows_do(monkeypatch):
    rng = np.random.default_rng(8)
    layers = (6, 5, 4, 3)
    net = NW.Network("m", 6, layers, ("1", "2", "3"), np.ones(6), rng.normal(size=NW.weight_count(layers)))
    indices, counts = [np.array([i % 6]) for i in range(11)], [np.ones(1)] * 11
    whole = NW.forward(net, indices, counts)
    monkeypatch.setattr(NW, "_SLICE_BUDGET", 15)
    assert all(np.allclose(a, b) for a, b in zip(whole, NW.forward(net, indices, counts)))
    assert [len(x) for x in NW.forward(net, [], [])] == [0, 0]
