"""Find and remove every passage that occurs more than once in a corpus, whatever stands around it.

A passage is a string of ``LENGTH`` bytes. Equal ones must meet in one task, so each
is filed under its anchor: the stretch of ``CORE`` bytes in it with the smallest hash.
Texts are cut where the anchor changes; a piece holds all passages that begin in its
first part. Only pieces whose anchor occurs again are looked at further, equal
pieces once with their number.

In a shard of such pieces, passages are compared by a Burrows-Wheeler transform.
Breadth-first backward extension, from short strings to longer ones, finds where
neighbours in suffix order stop being equal, in the order of their common length. It
stops at ``LENGTH``: neighbours not yet told apart begin with the same passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage, read_table
from starling.llm.words import mix, utf8

LENGTH = 400
CORE = 128
SLICE = 1 << 20
SHARD_BYTES = 1 << 17  # its arrays then fit into a core's cache
CROWDED_BYTES = 4 << 20
WORD_BITS = 64
TEXT = ["one", "two"]
PIECE = ["a", "b"]
BETWEEN = b"\xff"  # no UTF-8 text holds this byte

_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 5) | np.uint64(1)


def stretch_hashes(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for each stretch of ``length`` bytes, put together from hashes of stretches of powers of two."""
    value, factor = _BYTE_VALUE[data], int(mix(np.array([seed], np.uint64), 6)[0]) | 1
    out, covered, size = None, 0, 1
    while True:
        if length & size:
            # The part covered so far comes first.
            n = len(data) - covered - size + 1
            out = value[:n] if out is None else out[:n] * np.uint64(factor) + value[covered : covered + n]
            covered += size
        if covered == length:
            return mix(out, seed)
        value = value[:-size] * np.uint64(factor) + value[size:]
        factor, size = factor * factor & 0xFFFFFFFFFFFFFFFF, size * 2


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def pieces_of(data: np.ndarray, length: int, core: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors' hashes, first passages and numbers of passages of a text's pieces, slice by slice."""
    for begin in range(0, len(data) - length + 1, SLICE):
        part = data[begin : begin + SLICE + length - 1]
        hashes = stretch_hashes(part, core)
        # The place in the lower half makes the first of equal hashes the smallest.
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (lowest_in_windows(ranked, length - core + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(anchor) != 0]))
        yield hashes[anchor[starts]], begin + starts, np.diff(np.append(starts, len(anchor)))


def describe(length: int, core: int):
    """For each text that is long enough, its pieces: anchor, digest, first passage and number of passages."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            rows = np.flatnonzero(np.diff(offsets) >= length)
            found: list[list[np.ndarray]] = []
            digests = []
            for row in rows.tolist():
                text = data[offsets[row] : offsets[row + 1]]
                found.append([np.concatenate(x) for x in zip(*pieces_of(text, length, core), strict=True)])
                view = memoryview(text)
                digests += [hashlib.blake2b(view[s : s + n + length - 1], digest_size=16).digest()
                            for s, n in zip(found[-1][1].tolist(), found[-1][2].tolist(), strict=True)]
            if not found:
                continue
            anchors, starts, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            a, b = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            ends = pa.array(np.cumsum([0, *(len(x[0]) for x in found)]), pa.int32())
            lists = [anchors.view(np.int64), a, b, starts.astype(np.int32), counts.astype(np.int32)]
            yield pa.record_batch(
                [batch[name].take(pa.array(rows)) for name in TEXT]
                + [pa.ListArray.from_arrays(ends, pa.array(x)) for x in lists],
                [*TEXT, "core", *PIECE, "start", "passages"])

    return pieces


def first_bytes(text: np.ndarray, size: int) -> np.ndarray:
    """For each place the ``size`` bytes (1, 2, 4 or 8) from there on, as a number."""
    key, known = text.astype(np.uint64), 1
    while known < size:
        key, known = key << np.uint64(8 * known) | np.roll(key, -known), 2 * known
    return key


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of what follows them (the text's begin after its end), up to ``length`` bytes at least."""
    size = 8
    key = first_bytes(text, size)
    order = np.argsort(key)
    ordered = key[order]
    # Two ranks and a place fit into one number, unless a text is very long. Numbers are sorted several times faster
    # than places by their numbers.
    bits = np.uint64(len(text).bit_length())
    packed = 3 * int(bits) <= WORD_BITS
    places = np.arange(len(text), dtype=np.uint64)
    while True:
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        if size >= length:
            return order
        if packed:
            key = (rank << bits | np.roll(rank, -size)) << bits | places
            key.sort()
            order, ordered = (key & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64), key >> bits
        else:
            key = rank << np.uint64(32) | np.roll(rank, -size)
            order = np.argsort(key)
            ordered = key[order]
        size *= 2


def told_apart(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the suffix order, whether it begins with another passage than the place before it.

    The places that begin with one string are an interval. Extended by a byte to
    the left, it falls into smaller ones, whose borders have a common part one byte
    longer. A border that a shorter string has found needs no further extension.
    The search starts from strings of up to eight bytes, which are compared as numbers.
    """
    n = len(text)
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable").astype(np.int32)
    same = np.concatenate([[False], transform[by_byte[1:]] == transform[by_byte[:-1]], [False]])
    step = np.empty(n, np.int32)  # where the suffix that begins one byte earlier lies
    step[by_byte] = np.arange(n)
    before, after = np.empty(n, np.int32), np.empty(n, np.int32)  # the same byte's neighbours in the transform
    before[by_byte] = np.where(same[:-1], np.roll(by_byte, 1), -1)
    after[by_byte] = np.where(same[1:], np.roll(by_byte, -1), n)
    known = min(8, 1 << length.bit_length() - 1)
    begins = first_bytes(text, known)[order]
    border = np.concatenate([[True], begins[1:] != begins[:-1], [True]])
    edges = np.flatnonzero(border).astype(np.int32)
    low, high = edges[:-1], edges[1:]
    for _ in range(known, length):
        if not len(low):
            break
        sizes = high - low
        rows = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(low - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)
        first = rows[before[rows] < np.repeat(low, sizes)]
        last = rows[after[rows] >= np.repeat(high, sizes)]
        low, high = np.sort(step[first]), np.sort(step[last]) + 1
        fresh = ~border[high]
        low, high = low[fresh], high[fresh]
        border[high] = True
    return border[:n]


def repeated_passages(pieces: list[bytes], passages: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its first ``passages`` places begin a string of ``length`` bytes that occurs again."""
    text = np.frombuffer(BETWEEN.join([*pieces, b""]), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(piece) + 1 for piece in pieces])])[:-1]
    weight = np.zeros(len(text), np.int64)
    for start, n, times in zip(starts.tolist(), passages.tolist(), copies.tolist(), strict=True):
        weight[start : start + n] = times
    order = suffix_order(text, length)
    apart = told_apart(text, order, length)
    total = np.add.reduceat(weight[order], np.flatnonzero(apart))
    again = np.zeros(len(text), bool)
    again[order] = total[np.cumsum(apart) - 1] > 1
    return [again[start : start + n] for start, n in zip(starts.tolist(), passages.tolist(), strict=True)]


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def find_in_shard(length: int):
    """Runs of repeated passages (``low`` to ``high``) in the pieces of one shard."""

    def find(table: pa.Table) -> pa.Table:
        found = repeated_passages(table["piece"].to_pylist(), table["passages"].to_numpy(), table["copies"].to_numpy(), length)
        runs = [_runs(marked) for marked in found]
        piece = np.repeat(np.arange(len(runs)), [len(low) for low, _ in runs])
        low, high = (np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int32) for side in zip(*runs, strict=True))
        return pa.table({**{name: table[name].take(pa.array(piece)) for name in PIECE}, "low": low, "high": high})

    return find


def cut_pieces(length: int):
    """The pieces that are wanted from each text, for shards."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["wanted"]
            wanted = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            chosen = wanted.field("shard").is_valid()
            row, wanted = row[chosen.to_numpy(zero_copy_only=False)], wanted.filter(chosen)
            texts = [text.as_buffer() for text in batch["text"]]
            places = zip(row.tolist(), wanted.field("start").to_pylist(), wanted.field("passages").to_pylist(), strict=True)
            pieces = [memoryview(texts[i])[s : s + n + length - 1] for i, s, n in places]
            names = ["shard", *PIECE, "copies", "passages"]
            yield pa.record_batch([wanted.field(name) for name in names] + [pa.array(pieces, pa.binary())], [*names, "piece"])

    return cut


def passage_digests(length: int):
    """Two hashes of each single passage of the crowded pieces that are wanted from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                wanted = batch["wanted"].slice(row, 1).flatten()
                wanted = wanted.filter(wanted.field("shard").is_null())
                text = np.frombuffer(batch["text"][row].as_buffer(), np.uint8)
                for i in range(len(wanted)):
                    start, n = (wanted.field(name)[i].as_py() for name in ("start", "passages"))
                    data = text[start : start + n + length - 1]
                    own = wanted.take(pa.array(np.full(n, i)))
                    yield pa.record_batch(
                        [*(pa.array(stretch_hashes(data, length, seed).view(np.int64)) for seed in (1, 2)),
                         *(own.field(name) for name in (*PIECE, "copies")), pa.array(np.arange(n, dtype=np.int32))],
                        ["x", "y", *PIECE, "copies", "low"])

    return cut


def repeated_spans(texts: DataFrame, length: int = LENGTH, core: int = CORE, shard_bytes: int = SHARD_BYTES,
                   crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """For each distinct text with repeated passages, ``spans`` of starts (``low`` to ``high``, exclusive).

    ``texts`` has ``text`` and its hashes ``one`` and ``two``, a row for each occurrence.
    """
    lists = "core array<long>, a array<long>, b array<long>, start array<int>, passages array<int>"
    names = ["core", *PIECE, "start", "passages"]
    described = texts.select(*TEXT, "text").mapInArrow(describe(length, core), f"one long, two long, {lists}")
    described = cut_lineage(described.groupBy(*TEXT).agg(
        F.count(F.lit(1)).alias("copies"), *(F.first(name).alias(name) for name in names)))
    placed = described.select(*TEXT, "copies", F.inline(F.arrays_zip(*names)))
    again = cut_lineage(placed.groupBy("core").agg(F.sum("copies").alias("n")).where(F.col("n") > 1).select("core"))
    common = cut_lineage(placed.join(again, "core", "left_semi"))
    pieces = cut_lineage(common.groupBy("core", *PIECE).agg(
        F.sum("copies").alias("copies"), F.min(F.struct(*TEXT, "start")).alias("place"), F.first("passages").alias("passages")))
    size = F.sum(F.col("passages").cast("long") + length)
    shards = max(1, -(-(pieces.agg(size).first()[0] or 0) // shard_bytes))
    crowded = cut_lineage(pieces.groupBy("core").agg(size.alias("bytes")).where(F.col("bytes") > crowded_bytes))
    shard = F.when(F.col("bytes").isNull(), F.pmod(F.xxhash64("core"), F.lit(shards)))
    wanted = pieces.join(crowded, "core", "left").withColumn("shard", shard).groupBy("place.one", "place.two").agg(
        F.collect_list(F.struct("shard", *PIECE, "copies", F.col("place.start").alias("start"), "passages")).alias("wanted"))
    # Equal texts are reduced to one before they are moved.
    filled = texts.groupBy(*TEXT).agg(F.first("text").alias("text")).join(wanted, TEXT).select("text", "wanted")
    found = filled.mapInArrow(
        cut_pieces(length), "shard long, a long, b long, copies long, passages int, piece binary").groupBy("shard").applyInArrow(
        find_in_shard(length), "a long, b long, low int, high int")
    if not crowded.isEmpty():
        # Pieces of an anchor that very many different texts share are compared passage by passage.
        single = cut_lineage(filled.mapInArrow(
            passage_digests(length), "x long, y long, a long, b long, copies long, low int"))
        twice = cut_lineage(single.groupBy("x", "y").agg(F.sum("copies").alias("n")).where(F.col("n") > 1).select("x", "y"))
        found = found.union(single.join(twice, ["x", "y"], "left_semi").select(*PIECE, "low", (F.col("low") + 1).alias("high")))
    # All of these are stored, so that Spark's skew join can split a piece that many texts have.
    placed = common.join(cut_lineage(found), PIECE).select(
        *TEXT, F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).alias("span"))
    return cut_lineage(placed.groupBy(*TEXT).agg(F.collect_list("span").alias("spans")))


def without_spans(length: int) -> Column:
    """What is left of a text without the bytes that passages at the given starts cover; their number; and that of gaps."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        kept, removed, gaps = [], [], []
        for row in range(len(texts)):
            text = data[offsets[row] : offsets[row + 1]]
            own = spans.slice(row, 1).flatten()
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, own.field("low").to_numpy(), 1)
            np.add.at(edges, own.field("high").to_numpy() + length - 1, -1)
            covered = np.cumsum(edges)[:-1] > 0
            kept.append(text[~covered].tobytes())
            removed.append(int(covered.sum()))
            gaps.append(len(_runs(covered)[0]))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(gaps, pa.int64())],
            ["kept", "n_removed", "n_spans"])

    return F.arrow_udf(cut, "kept binary, n_removed long, n_spans long")


def drop_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = LENGTH, core: int = CORE,
                           **limits: int) -> DataFrame:
    """``docs`` with ``kept``, ``n_removed`` and ``n_spans``.

    Every byte goes that is part of a string of ``length`` bytes which also begins
    elsewhere, in another row or the same; none of its places is spared. ``kept`` holds
    the other bytes of the UTF-8 text, ``n_spans`` counts the removed runs. A null text counts
    as empty, and shorter texts than ``length`` stay. Rows that repeat another are copies of it.
    Other columns pass through; ones named like the new ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = [F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two")]
    spans = repeated_spans(docs.select(*hashes, text.alias("text")), length, core, **limits)
    joined = docs.select(F.struct("*").alias("row"), *hashes).join(spans, TEXT, "left")
    none = F.array().cast("array<struct<low:int,high:int>>")
    cut = joined.withColumn("cut", without_spans(length)(F.col("row")[text_col], F.coalesce("spans", none)))
    names = [name for name in docs.columns if name not in ("kept", "n_removed", "n_spans")]
    return cut.select(*(F.col("row")[name].alias(name) for name in names), "cut.*")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size, how much of it recurs elsewhere in at least 400 equal bytes, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = drop_repeated_passages(docs)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed",
                        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
