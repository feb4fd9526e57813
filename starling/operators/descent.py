"""Fitting multilayer perceptrons to sparse rows.

Rows are packed into blocks that keep only their non-zero features, and stay
cached so. Each step of the optimiser (L-BFGS) is one Spark job over them: a task
multiplies a few blocks at a time, and returns one gradient over all its rows.
Memory so depends on the network's size and not on rows times feature width.

Weights lie as in ``starling.operators.network``, which is Spark ML's layout.
"""

from __future__ import annotations

import sys
import tempfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks need no copy of this package on the executors' Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values of dense input that a task holds at once, unless a single block has more.
DENSE_VALUES = 2_000_000
# Units of a first layer whose weights are multiplied entry by entry.
FEW_UNITS = 32
# Weights of a network whose tasks' gradients are summed on the driver. Larger ones are summed
# by tasks, in pieces of this size, and reach the driver once, in single precision.
SUMMED_ON_DRIVER = 100_000
TOLERANCE = 1e-6
# Earlier steps that shape the next one, and those over which the loss must still fall.
REMEMBERED_STEPS = 10
WATCHED_STEPS = 20
LINE_SEARCH_STEPS = 20


def pack(rows: DataFrame, features: str, label: str, block_size: int) -> RDD:
    """Cached blocks of up to ``block_size`` rows: labels, entries per row, and the entries' indices and values.

    ``features`` holds sparse vectors. Call ``unpersist`` on the result when done.
    """
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                labels, indices, values = batch.slice(start, block_size).columns
                parts = (labels.to_numpy(), np.diff(indices.offsets.to_numpy()),
                         indices.flatten().to_numpy(), values.flatten().to_numpy())
                yield pa.RecordBatch.from_pydict({n: pa.array([p.tobytes()], pa.binary()) for n, p in zip("abcd", parts)})

    vector = F.unwrap_udt(F.col(features))
    plain = rows.select(F.col(label).cast("int").alias("label"), vector.getField("indices").alias("indices"),
                        vector.getField("values").alias("values"))
    # Cached as they are: another function over them would keep a second Python worker busy in each task.
    return plain.mapInArrow(blocks, "a binary, b binary, c binary, d binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)


class _Rows:
    """Sparse rows, to be multiplied with a layer's weights from either side.

    Many weights per feature are multiplied densely, without the features that no row has; few of them entry by entry.
    """

    def __init__(self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, layers: Sequence[int], dtype: np.dtype):
        # Numpy selects and counts by indices of this type without converting them each time.
        self.lengths, self.indices, self.values = lengths, indices.astype(np.intp), values
        self.dense = None
        if layers[1] > FEW_UNITS:
            used = np.zeros(layers[0], bool)
            used[indices] = True
            self.used = np.flatnonzero(used)
            self.dense = np.zeros((len(lengths), len(self.used)), dtype)
            self.dense[np.repeat(np.arange(len(lengths)), lengths), (np.cumsum(used) - 1)[indices]] = values

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        if self.dense is not None:
            return self.dense @ weights[self.used]
        out = np.zeros((len(self.lengths), weights.shape[1]))
        filled = np.flatnonzero(self.lengths)
        if len(filled):
            starts = (np.cumsum(self.lengths) - self.lengths)[filled]
            for j, column in enumerate(np.ascontiguousarray(weights.T)):
                out[filled, j] = np.add.reduceat(column.take(self.indices) * self.values, starts)
        return out

    def add_products(self, sums: np.ndarray, delta: np.ndarray) -> None:
        """Add the rows' transpose times ``delta`` to ``sums``."""
        if self.dense is not None:
            sums[self.used] += self.dense.T @ delta
            return
        for j, column in enumerate(delta.T):
            sums[:, j] += np.bincount(self.indices, self.values * np.repeat(column, self.lengths), len(sums))


def _rows(blocks: Iterable[tuple], layers: Sequence[int], dtype: np.dtype) -> Iterator[tuple[_Rows, np.ndarray]]:
    """Rows and their labels, a few blocks at a time."""
    blocks = iter(blocks)
    while first := next(blocks, None):
        group = [first, *islice(blocks, max(0, DENSE_VALUES // (layers[0] * (len(first[0]) // 4)) - 1))]
        labels, lengths, indices, values = (
            np.frombuffer(b"".join(parts), kind) for parts, kind in zip(zip(*group), (np.int32, np.int32, np.int32, np.float64)))
        yield _Rows(lengths, indices, values, layers, dtype), labels


def _matrices(layers: Sequence[int], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's input-by-output matrix and its biases."""
    out, at = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        end = at + n_in * n_out
        out.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return out


def _activations(matrices: Sequence[tuple], x: _Rows) -> list[np.ndarray]:
    """The input, each hidden layer's sigmoids, and the logarithms of the class probabilities."""
    out = [x]
    for w, b in matrices[:-1]:
        # In place, since new arrays of this size take as long to get as to fill.
        z = out[-1] @ w
        z += b
        z *= 0.5
        np.tanh(z, out=z)
        z *= 0.5
        z += 0.5
        out.append(z)
    w, b = matrices[-1]
    z = out[-1] @ w + b
    z -= z.max(axis=1, keepdims=True)
    out.append(z - np.log(np.exp(z).sum(axis=1, keepdims=True)))
    return out


def _add_gradient(matrices: Sequence[tuple], sums: Sequence[tuple], x: _Rows, labels: np.ndarray) -> float:
    """Add the rows' gradient to ``sums``; returns their cross-entropy."""
    *hidden, log_shares = _activations(matrices, x)
    own = np.arange(len(labels)), labels
    delta = np.exp(log_shares)
    delta[own] -= 1
    for i in reversed(range(len(matrices))):
        weights, biases = sums[i]
        biases += delta.sum(axis=0)
        if not i:
            x.add_products(weights, delta)
        else:
            weights += hidden[i].T @ delta
            delta = delta @ matrices[i][0].T
            delta *= hidden[i]
            delta *= np.subtract(1, hidden[i], out=hidden[i])
    return -float(log_shares[own].sum(dtype=np.float64))


def _precision(weights: np.ndarray) -> type:
    """Large networks are fitted and judged in single precision; sums over rows are always in double."""
    return np.float64 if len(weights) <= SUMMED_ON_DRIVER else np.float32


def loss_and_gradient(blocks: RDD, layers: Sequence[int], weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy over all rows, and its gradient."""
    dtype = _precision(weights)
    sent = blocks.context.broadcast(weights.astype(dtype, copy=False))

    def total(part: Iterable[tuple]) -> Iterator[np.ndarray]:
        matrices = _matrices(layers, sent.value)
        sums = np.zeros(len(sent.value) + 2)
        views = _matrices(layers, sums)
        for x, labels in _rows(part, layers, dtype):
            sums[-2] += _add_gradient(matrices, views, x, labels)
            sums[-1] += len(labels)
        yield sums

    totals = blocks.mapPartitions(total)
    if len(weights) <= SUMMED_ON_DRIVER:
        gradient, (loss, rows) = np.split(totals.reduce(np.add), [-2])
    else:
        cuts = [*range(SUMMED_ON_DRIVER, len(weights), SUMMED_ON_DRIVER), len(weights)]
        pieces = totals.flatMap(lambda sums: enumerate(np.split(sums, cuts))).reduceByKey(np.add)
        loss, rows = 0.0, 0.0
        gradient = np.empty(len(weights), np.float32)
        last = len(cuts)
        for i, piece in pieces.mapValues(lambda p: p if len(p) == 2 else p.astype(np.float32)).collect():
            if i == last:
                loss, rows = piece
            else:
                gradient[i * SUMMED_ON_DRIVER:cuts[i]] = piece
    sent.destroy()
    gradient /= rows
    return float(loss / rows), gradient


def hits(blocks: RDD, layers: Sequence[int], weights: np.ndarray) -> tuple[int, int]:
    """How many rows the network gives their own label, and how many there are."""
    dtype = _precision(weights)
    sent = blocks.context.broadcast(weights.astype(dtype, copy=False))

    def count(part: Iterable[tuple]) -> Iterator[np.ndarray]:
        matrices = _matrices(layers, sent.value)
        found = np.zeros(2, np.int64)
        for x, labels in _rows(part, layers, dtype):
            found += (int((_activations(matrices, x)[-1].argmax(axis=1) == labels).sum()), len(labels))
        yield found

    right, rows = blocks.mapPartitions(count).fold(np.zeros(2, np.int64), np.add)
    sent.destroy()
    return int(right), int(rows)


def _direction(gradient: np.ndarray, steps: Sequence[tuple[np.ndarray, np.ndarray, float, float]]) -> np.ndarray:
    """The quasi-Newton direction from earlier ``(move, change of gradient, their product, the change's square)``."""
    d = -gradient
    shares = []
    for move, change, product, _ in reversed(steps):
        shares.append(float(move @ d) / product)
        d -= shares[-1] * change
    if steps:
        d *= steps[-1][2] / steps[-1][3]
    for move, change, product, _ in steps:
        d += (shares.pop() - float(change @ d) / product) * move
    return d


def _set_aside(x: np.ndarray) -> np.ndarray:
    """``x``, if it is large in a file without a name, so that memory need not hold it between two steps."""
    if len(x) <= SUMMED_ON_DRIVER:
        return x
    with tempfile.TemporaryFile() as file:
        kept = np.memmap(file, x.dtype, "w+", shape=x.shape)
    kept[:] = x
    return kept


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int) -> np.ndarray:
    """L-BFGS from ``x``: up to ``max_iter`` steps, each of which meets the Wolfe conditions."""
    if max_iter < 1:
        return x
    loss, gradient = evaluate(x)
    first = loss
    steps: deque = deque(maxlen=REMEMBERED_STEPS)
    losses = deque([loss], maxlen=WATCHED_STEPS)
    for _ in range(max_iter):
        d = _direction(gradient, steps)
        slope = float(gradient @ d)
        if np.linalg.norm(gradient) <= max(TOLERANCE * abs(loss), 1e-8) or slope >= 0:
            break
        size = 1.0 if steps else 1 / float(np.linalg.norm(d))
        low, high = 0.0, np.inf
        for _ in range(LINE_SEARCH_STEPS):
            new_loss, new_gradient = evaluate(x + size * d)
            if not new_loss <= loss + 1e-4 * size * slope:
                high = size
            elif float(new_gradient @ d) < 0.9 * slope:
                low = size
            else:
                break
            size = (low + high) / 2 if high < np.inf else 2 * low
        if not new_loss < loss:
            break
        d *= size
        x = x + d
        change = new_gradient - gradient
        product = float(d @ change)
        if product > 0:
            steps.append((_set_aside(d), _set_aside(change), product, float(change @ change)))
        loss, gradient = new_loss, new_gradient
        losses.append(loss)
        if max(losses) - loss <= TOLERANCE * first:
            break
    return x


def fit_weights(blocks: RDD, layers: Sequence[int], start: np.ndarray, max_iter: int) -> np.ndarray:
    """The weights that up to ``max_iter`` steps from ``start`` lead to."""
    found = minimise(lambda weights: loss_and_gradient(blocks, layers, weights), start.astype(_precision(start), copy=False), max_iter)
    return found.astype(np.float64, copy=False)
