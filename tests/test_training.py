import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from starling.operators import training as TR
from starling.plans import common


def test_layer_presets():
    assert TR.deep_layers(256, 5) == [256, 128, 64, 25, 64, 128, 25, 5]
    assert TR.deep_layers(8, 5) == [8, 4, 2, 1, 2, 4, 1, 5]
    assert TR.small_layers(64, 3) == [64, 7, 6, 3]


@pytest.fixture(scope="module")
def small_model(spark, sf0001):
    train = common.cleaned_split(spark, sf0001, "train", labelled=True)
    return TR.train_classifier(train, common.stop_list(spark, sf0001), TR.small_layers, TR.SMALL_MAX_ITER), train


def test_small_network_learns(spark, small_model):
    clf, train = small_model
    assert clf.layers == [clf.num_features, 7, 6, len(clf.labels)]
    mlp = clf.network
    assert len(mlp.weights) == clf.weight_count
    scored = clf.score_words(train).select("stars", "predicted_stars", vector_to_array("probability").alias("p"))
    rows = scored.collect()
    assert all(math.isclose(sum(r.p), 1.0, rel_tol=1e-9) for r in rows)
    acc = sum(r.stars == r.predicted_stars for r in rows) / len(rows)
    top_share = max(np.unique([r.stars for r in rows], return_counts=True)[1]) / len(rows)
    assert acc > top_share


def test_other_files_of_the_same_rows_give_the_same_network(spark, sf0001, scratch):
    train = common.cleaned_split(spark, sf0001, "train", labelled=True)
    train.repartition(5, "stars").write.parquet(f"{scratch}/rows")
    other = spark.read.parquet(f"{scratch}/rows")
    one, two = (TR.train_classifier(rows, [], TR.small_layers, 5, num_features=32, partitions=3) for rows in (train, other))
    assert np.allclose(one.network.weights.toArray(), two.network.weights.toArray())


def test_width_cap_limits_the_network(spark, sf0001):
    train = common.cleaned_split(spark, sf0001, "train", labelled=True)
    prepared = TR.prepare_features(train, width_cap=50)
    assert prepared.num_features == 50


def test_training_accuracy_from_persisted_features_matches_rescoring(spark, sf0001):
    train = common.cleaned_split(spark, sf0001, "train", labelled=True)
    clf = TR.train_classifier(train, common.stop_list(spark, sf0001), TR.small_layers, 30, num_features=64,
                              score_training=True)
    rescored = clf.score_words(train)
    assert math.isclose(clf.train_accuracy, TR.accuracy_value(rescored, "predicted_stars", "stars"))
