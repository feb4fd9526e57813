"""Hash the words and word shingles of many texts at once, with NumPy.

A word is a run of bytes other than the six ASCII white-space characters; A-Z
count as a-z. Texts come as Arrow string arrays and are worked on in slices of
bounded size, so one batch of long texts never needs many times its own memory.
Hashes are 64 bits wide and the same on every machine and in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values over the whole range; another seed gives another order."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 1)
_powers = np.cumprod(np.full(4096, _FACTOR), dtype=np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(2 * n, _FACTOR), dtype=np.uint64)
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``max_bytes``: first row, bytes, offsets from 0."""
    if len(texts) == 0:
        return
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin; no word goes on from one text into the next."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def _range_sums(values: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values *= _powers_up_to(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0]))


def range_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the exact bytes from each start up to the next."""
    return _range_sums(_BYTE_VALUE[data[starts[0] :]], data, starts) if len(starts) else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word in reading order, and the range of words of each text."""
    starts = word_starts(data, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    rest = data[starts[0] :]
    return _range_sums(_BYTE_VALUE[_LOWER[rest]] * ~_SPACE[rest], data, starts), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of each text, repeats included, and the range of runs of each text.

    A text with fewer words counts as one run of all its words, a text without words has none.
    """
    counts = np.diff(ranges)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_ranges = np.concatenate([[0], np.cumsum(runs)])
    out = np.zeros(out_ranges[-1], dtype=np.uint64)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            rolled += words[k : k + len(rolled)] * _powers[k]
        # Runs that cross from one text into the next are left out.
        whole = np.repeat(ranges[1:], counts)[: len(rolled)] - np.arange(len(rolled)) >= size
        out[np.repeat(counts >= size, runs)] = rolled[whole]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        few = words[ranges[i] : ranges[i + 1]]
        out[out_ranges[i]] = (few * _powers[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
    return mix(out, 2), out_ranges
