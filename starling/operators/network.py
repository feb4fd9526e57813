"""Scoring with stored multilayer perceptrons.

A stored network is one row of a model table: width ``N``, layer sizes, class
labels, an IDF weight per hash bucket, and a flat weight vector in which each
layer stores its input-by-output matrix (the weight from input ``i`` to output
``o`` at offset ``i * outputs + o``) followed by its biases. That is the layout
of Spark ML's ``MultilayerPerceptronClassificationModel.weights``, so a model
trained here can be stored and scored the same way.

Scoring hashes the cleaned words in the JVM (``HashingTF``) and runs the
forward pass in an Arrow-batched pandas UDF: sigmoid hidden layers, softmax
output. The first layer multiplies the sparse TF-IDF entries directly against
the weight rows they select, so inputs are never densified to ``N``. Several
networks score in one pass over the rows, one UDF column per network.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.cleaning import WORDS
from starling.operators.features import hashing_tf

# The scoring function and its helpers travel to executors by value, so
# scoring needs no copy of this package on the executors' Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Networks are shipped to every task with the scoring function. Those that score
# in one pass hold at most this many weights (8 bytes each), unless it is a single one.
WEIGHTS_PER_PASS = 20_000_000
# Upper bound on the temporary first-layer products held per batch slice.
_SLICE_BUDGET = 4_000_000

SCORE_TYPE = "struct<raw: array<double>, probability: array<double>, prediction: double>"


@dataclass(frozen=True)
class Network:
    model_id: str
    num_features: int
    layers: tuple[int, ...]
    label_values: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray

    @property
    def classes(self) -> int:
        return self.layers[-1]

    def matrices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per layer: ``(W, b)`` with ``W[i, o]`` the weight from input i to output o."""
        out, offset = [], 0
        for n_in, n_out in zip(self.layers[:-1], self.layers[1:]):
            w = self.weights[offset: offset + n_in * n_out].reshape(n_in, n_out)
            offset += n_in * n_out
            b = self.weights[offset: offset + n_out]
            offset += n_out
            out.append((w, b))
        return out


def weight_count(layers: Sequence[int]) -> int:
    """Weights of a network: inputs x outputs + outputs, summed over layers."""
    return int(sum(i * o + o for i, o in zip(layers[:-1], layers[1:])))


def check_network(net: Network) -> Network:
    """Raise unless width, layers, IDF, weights and labels agree."""
    problems = []
    if len(net.layers) < 2:
        problems.append("needs at least an input and an output layer")
    elif net.layers[0] != net.num_features:
        problems.append(f"first layer {net.layers[0]} differs from width {net.num_features}")
    if any(size < 1 for size in net.layers):
        problems.append(f"layer sizes must be positive: {net.layers}")
    if len(net.idf) != net.num_features:
        problems.append(f"idf has {len(net.idf)} entries for width {net.num_features}")
    expected = weight_count(net.layers) if len(net.layers) >= 2 else 0
    if len(net.weights) != expected:
        problems.append(f"weights has {len(net.weights)} entries, layers need {expected}")
    if len(net.label_values) != net.layers[-1]:
        problems.append(f"{len(net.label_values)} label values for {net.layers[-1]} outputs")
    if problems:
        raise ValueError(f"model {net.model_id!r}: " + "; ".join(problems))
    return net


def network_from_row(row) -> Network:
    return check_network(
        Network(
            model_id=row["model_id"],
            num_features=int(row["num_features"]),
            layers=tuple(int(x) for x in row["layers"]),
            label_values=tuple(row["label_values"]),
            idf=np.asarray(row["idf"], dtype=np.float64),
            weights=np.asarray(row["weights"], dtype=np.float64),
        )
    )


def load_networks(artifacts: DataFrame, model_ids: Sequence[str] | None = None) -> list[Network]:
    """Collect stored networks (model parameters only), ordered by ``model_id``."""
    rows = artifacts
    if model_ids is not None:
        rows = rows.where(F.col("model_id").isin(list(model_ids)))
    cols = ["model_id", "num_features", "layers", "label_values", "idf", "weights"]
    nets = [network_from_row(r) for r in rows.select(*cols).orderBy("model_id").collect()]
    if model_ids is not None:
        missing = set(model_ids) - {n.model_id for n in nets}
        if missing:
            raise ValueError(f"no stored model named {sorted(missing)}")
    return nets


def networks_by_pass(artifacts: DataFrame, weights_per_pass: int = WEIGHTS_PER_PASS) -> list[list[str]]:
    """Ids of all stored networks, in groups that are small enough to score in one pass over the rows."""
    passes: list[list[str]] = []
    room = 0
    for row in artifacts.select("model_id", F.size("weights").alias("size")).orderBy("model_id").collect():
        room -= row["size"]
        if not passes or room < 0:
            passes.append([])
            room = weights_per_pass - row["size"]
        passes[-1].append(row["model_id"])
    return passes


def _sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _first_layer(indices: Sequence, counts: Sequence, idf: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x @ W + b`` for sparse rows ``x[idx] = count * idf[idx]`` (indices unique per row).

    Narrow inputs are expanded to dense slices of rows and multiplied with
    one BLAS product; inputs too wide for that gather the weight rows each
    entry selects and sum them per row. Either way the temporary arrays stay
    within a fixed budget per slice.
    """
    n, n_in, width = len(indices), w.shape[0], w.shape[1]
    out = np.tile(b, (n, 1))
    lengths = np.fromiter((0 if a is None else len(a) for a in indices), dtype=np.int64, count=n)
    if lengths.sum() == 0:
        return out

    def flat(rows: range | list[int]) -> tuple[np.ndarray, np.ndarray]:
        idx = np.concatenate([np.asarray(indices[r], dtype=np.int64) for r in rows if lengths[r] > 0])
        val = np.concatenate([np.asarray(counts[r], dtype=np.float64) for r in rows if lengths[r] > 0])
        return idx, val * idf[idx]

    dense_rows = _SLICE_BUDGET // n_in
    if dense_rows >= 64:
        for start in range(0, n, dense_rows):
            stop = min(n, start + dense_rows)
            if lengths[start:stop].sum() == 0:
                continue
            idx, val = flat(range(start, stop))
            x = np.zeros((stop - start, n_in))
            x[np.repeat(np.arange(stop - start), lengths[start:stop]), idx] = val
            out[start:stop] += x @ w
        return out

    per_slice = max(1, _SLICE_BUDGET // max(1, width))
    start = 0
    while start < n:
        # Take rows until their entries fill the slice budget (at least one row).
        cum = np.cumsum(lengths[start:])
        stop = start + max(1, int(np.searchsorted(cum, per_slice, side="right")))
        rows = [r for r in range(start, stop) if lengths[r] > 0]
        if rows:
            idx, val = flat(rows)
            offsets = np.concatenate(([0], np.cumsum(lengths[rows])[:-1]))
            out[rows] += np.add.reduceat(val[:, None] * w[idx], offsets, axis=0)
        start = stop
    return out


def forward(net: Network, indices: Sequence, counts: Sequence) -> tuple[np.ndarray, np.ndarray]:
    """Raw last-layer outputs and softmax probabilities for sparse TF rows."""
    (w0, b0), *layers = net.matrices()
    raw = []
    # Hidden layers, too, stay within the budget.
    rows = max(1, _SLICE_BUDGET // max(net.layers[1:]))
    for start in range(0, max(1, len(indices)), rows):
        z = _first_layer(indices[start:start + rows], counts[start:start + rows], net.idf, w0, b0)
        for w, b in layers:
            z = _sigmoid(z) @ w + b
        raw.append(z)
    z = np.concatenate(raw)
    return z, _softmax(z)


def score_column(net: Network, tf_col: str) -> Column:
    """A struct column ``raw``, ``probability``, ``prediction`` for a TF vector column."""
    check_network(net)

    @F.pandas_udf(SCORE_TYPE)
    def score(indices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        raw, prob = forward(net, indices.to_numpy(), counts.to_numpy())
        return pd.DataFrame(
            {
                "raw": list(raw),
                "probability": list(prob),
                # Lowest index among equal probabilities.
                "prediction": prob.argmax(axis=1).astype(np.float64) if len(prob) else np.zeros(0),
            }
        )

    parts = F.unwrap_udt(F.col(tf_col))
    return score(parts.getField("indices"), parts.getField("values"))


def label_text(net: Network, prediction: Column) -> Column:
    """The class text at index ``prediction``."""
    labels = F.array(*[F.lit(v) for v in net.label_values])
    return F.element_at(labels, prediction.cast("int") + 1)


def with_scores(words_df: DataFrame, nets: Sequence[Network], words: str = WORDS) -> tuple[DataFrame, list[str]]:
    """Add one score struct column per network; returns the frame and column names.

    Rows are hashed once per distinct width; every network scores in the same
    pass over the rows.
    """
    df = words_df
    tf_cols: dict[int, str] = {}
    for net in nets:
        if net.num_features not in tf_cols:
            tf_cols[net.num_features] = f"__tf_{net.num_features}"
            df = hashing_tf(net.num_features, words, tf_cols[net.num_features]).transform(df)
    names = []
    for i, net in enumerate(nets):
        name = f"__score_{i}"
        df = df.withColumn(name, score_column(net, tf_cols[net.num_features]))
        names.append(name)
    return df.drop(*tf_cols.values()), names


def score(words_df: DataFrame, net: Network, keep: Sequence[str], words: str = WORDS) -> DataFrame:
    """``keep`` columns plus ``raw``, ``probability``, ``prediction`` and ``predicted_stars``."""
    scored, (name,) = with_scores(words_df, [net], words)
    s = F.col(name)
    return scored.select(
        *keep,
        s.getField("raw").alias("raw"),
        s.getField("probability").alias("probability"),
        s.getField("prediction").alias("prediction"),
        label_text(net, s.getField("prediction")).alias("predicted_stars"),
    )


NETWORKS_PER_PASS = 16


def accuracy_by_network(words_df: DataFrame, nets: Sequence[Network], label_col: str = "stars",
                        words: str = WORDS, per_pass: int = NETWORKS_PER_PASS) -> DataFrame:
    """``model_id``, ``scored_rows`` and ``accuracy`` per network.

    Up to ``per_pass`` networks score in one pass over the rows (one UDF
    column each); more networks take more passes, unioned. A row counts for a
    network when its label is one of the network's classes; accuracy is NaN
    when no row counts.
    """
    if len(nets) > per_pass:
        groups = [nets[i: i + per_pass] for i in range(0, len(nets), per_pass)]
        parts = [accuracy_by_network(words_df, g, label_col, words, per_pass) for g in groups]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
    scored, names = with_scores(words_df, nets, words)
    label = F.col(label_col)
    aggs = []
    for net, name in zip(nets, names):
        known = label.isin(list(net.label_values))
        hit = known & (label_text(net, F.col(name).getField("prediction")) == label)
        aggs.append(F.count(F.when(known, 1)).alias(f"n{len(aggs) // 2}"))
        aggs.append(F.count(F.when(hit, 1)).alias(f"h{len(aggs) // 2}"))
    totals = scored.agg(*aggs)
    rows = []
    for i, net in enumerate(nets):
        n, h = F.col(f"n{i}"), F.col(f"h{i}")
        acc = F.when(n == 0, F.lit(float("nan"))).otherwise(h.cast("double") / n.cast("double"))
        rows.append(F.struct(F.lit(net.model_id).alias("model_id"), n.alias("scored_rows"), acc.alias("accuracy")))
    return totals.select(F.inline(F.array(*rows)))


def probability_text(probability: Column) -> Column:
    """``[p0,p1,...]``: each probability as Spark's shortest round-trip double text."""
    return F.concat(F.lit("["), F.array_join(F.transform(probability, lambda p: p.cast("string")), ","), F.lit("]"))
