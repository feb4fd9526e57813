import numpy as np
import pytest
from pyspark.core.rdd import PipelinedRDD
from pyspark.ml.linalg import Vectors

from starling.operators import descent
from starling.operators import training as TR
from starling.plans import common


def _rows(spark, n, width, classes=3):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        label = i % classes
        at = sorted({label, *map(int, rng.integers(classes, width, 4))})
        rows.append((float(label), Vectors.sparse(width, at, [1.0 + rng.random() for _ in at])))
    return spark.createDataFrame(rows, ["label", "features"]).repartition(3)


@pytest.fixture()
def packed(spark):
    rows = TR.pack(_rows(spark, 300, 12), 16)
    yield rows
    rows.unpersist()


def test_gradient_equals_differences_of_the_loss(packed):
    layers = [12, 5, 4, 3]
    weights = np.random.default_rng(1).normal(size=12 * 5 + 5 + 5 * 4 + 4 + 4 * 3 + 3)
    _, gradient = descent.loss_and_gradient(packed, layers, weights)
    for at in (0, 7, 61, 70, 85, len(weights) - 1):
        step = np.zeros(len(weights))
        step[at] = 0.01
        up, down = (descent.loss_and_gradient(packed, layers, weights + s)[0] for s in (step, -step))
        assert np.isclose(gradient[at], (up - down) / 0.02, atol=1e-4)


def test_pieces_of_large_gradients_add_up(packed, monkeypatch):
    layers = [12, 5, 4, 3]
    weights = np.random.default_rng(3).normal(size=12 * 5 + 5 + 5 * 4 + 4 + 4 * 3 + 3)
    loss, gradient = descent.loss_and_gradient(packed, layers, weights)
    monkeypatch.setattr(descent, "SUMMED_ON_DRIVER", 13)
    in_pieces = descent.loss_and_gradient(packed, layers, weights)
    assert np.isclose(in_pieces[0], loss) and np.allclose(in_pieces[1], gradient, atol=1e-6)


def test_fit_is_as_good_as_one_on_dense_rows(spark, packed):
    layers = [12, 5, 4, 3]
    dense = TR.perceptron(layers, 60).fit(_rows(spark, 300, 12)).weights.toArray()
    sparse = TR.fit_weights(packed, layers, 60)
    losses = [descent.loss_and_gradient(packed, layers, w)[0] for w in (sparse, dense)]
    assert losses[0] <= losses[1] + 0.01
    assert TR.packed_accuracy(packed, layers, sparse) == 1.0


def test_model_predicts_with_the_fitted_weights(spark, packed):
    layers = [12, 5, 3]
    weights = np.random.default_rng(2).normal(size=12 * 5 + 5 + 5 * 3 + 3)
    model = TR.network_model(spark, layers, weights)
    assert np.array_equal(model.weights.toArray(), weights)
    assert TR.packed_accuracy(packed, layers, weights) == TR.accuracy_value(model.transform(_rows(spark, 300, 12)))


def test_a_fit_caches_only_what_rows_hold_whatever_the_width(spark, sf0001, monkeypatch):
    cached = []
    fit = TR.fit_weights

    def watched(*args):
        weights = fit(*args)
        cached.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return weights

    monkeypatch.setattr(TR, "fit_weights", watched)
    train = common.cleaned_split(spark, sf0001, "train", labelled=True)
    TR.train_classifier(train, [], TR.small_layers, 1, num_features=50_000)
    assert 0 < cached[0] < train.count() * 50_000  # dense rows take eight times that


def test_many_rows_are_dealt_to_more_partitions_than_cores(spark, sf0001, monkeypatch):
    monkeypatch.setattr(TR, "ROWS_PER_PARTITION", 5)
    prepared = TR.prepare_features(common.cleaned_split(spark, sf0001, "train", labelled=True), 16)
    assert prepared.features.rdd.getNumPartitions() == prepared.rows // 5 > spark.sparkContext.defaultParallelism
    prepared.release()


def test_no_core_waits_while_a_few_large_partitions_are_left():
    size = TR.ROWS_PER_PARTITION
    assert [TR.partitions_for(n * size, 6) for n in (0, 6, 7, 9, 12, 24, 25, 100)] == [6, 6, 12, 12, 12, 24, 25, 100]


def test_rows_multiply_as_dense_ones_do():
    rng = np.random.default_rng(6)
    lengths = np.array([2, 0, 3, 1, 0], np.int32)
    indices, values = np.array([0, 8, 1, 2, 8, 5], np.int32), rng.normal(size=6)
    dense = np.zeros((5, 9))
    dense[np.repeat(np.arange(5), lengths), indices] = values
    for units in (3, descent.FEW_UNITS + 1):
        rows = descent._Rows(lengths, indices, values, [9, units], np.float64)
        weights, delta, sums = rng.normal(size=(9, units)), rng.normal(size=(5, units)), np.ones((9, units))
        rows.add_products(sums, delta)
        assert np.allclose(rows @ weights, dense @ weights) and np.allclose(sums, dense.T @ delta + 1)


def test_earlier_steps_of_large_networks_lie_in_files(monkeypatch):
    scales = np.arange(1.0, 41)

    def bowl(x):
        return float(scales @ (x - 3) ** 2), 2 * scales * (x - 3)

    plain = descent.minimise(bowl, np.zeros(40), 30)
    monkeypatch.setattr(descent, "SUMMED_ON_DRIVER", 10)
    assert isinstance(descent._set_aside(np.zeros(40)), np.memmap)
    assert np.array_equal(descent.minimise(bowl, np.zeros(40), 30), plain) and np.allclose(plain, 3, atol=0.01)


def test_packed_rows_are_cached_without_another_python_step(packed):
    assert not isinstance(packed, PipelinedRDD) and packed.is_cached
    assert sum(len(row[0]) // 4 for row in packed.collect()) == 300


def test_large_networks_are_kept_in_single_precision_during_a_fit(packed, monkeypatch):
    layers, start = [12, 5, 3], np.random.default_rng(4).normal(size=12 * 5 + 5 + 5 * 3 + 3)
    exact = descent.fit_weights(packed, layers, start, 5)
    monkeypatch.setattr(descent, "SUMMED_ON_DRIVER", 10)
    seen = []
    evaluate = descent.loss_and_gradient
    monkeypatch.setattr(descent, "loss_and_gradient", lambda *args: seen.append(args[2].dtype) or evaluate(*args))
    single = descent.fit_weights(packed, layers, start, 5)
    assert set(seen) == {np.dtype(np.float32)} and single.dtype == np.float64
    assert np.allclose(single, exact, atol=1e-3)
    assert descent.hits(packed, layers, single) == descent.hits(packed, layers, exact)
