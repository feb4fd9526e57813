"""Link documents whose sets of word shingles are nearly equal, by exact Jaccard similarity.

Two sets that are similar enough share a shingle among the first few of each,
whatever the order of all shingles. Shingles of one order's prefixes bring
documents together, and pairs stay candidates only if the prefixes of two further
orders agree as well. All orders put frequent shingles last, so common passages
bring nobody together. What the filters leave is verified on the whole sets.

Documents with equal sets are joined once. Groups are compared in blocks of
bounded size, and a block gives a component for each document instead of its
pairs; a row already reached isn't compared again.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage, join_small, read_table
from starling.llm.components import connected_components, local_components
from starling.llm.words import mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS, LEAST_PERCENT = 5, 80
CELLS = 1 << 22  # counters of shingle frequency; several shingles share one
COUNTER_BLOCKS, COUNTER_LANES = 64, 1000
BLOCK_ROWS = 500
BLOCK_SHINGLES = 400_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    for _, data, offsets in slices(texts):
        shingles, ranges = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(ranges, ranges[1:], strict=False):
            yield np.unique(shingles[a:b])


def in_slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of the texts in column ``text``, so that results don't pile up."""
    for batch in batches:
        for first, _, offsets in slices(batch.column(text)):
            yield batch.slice(first, len(offsets) - 1)


def frequency_classes(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """For each counter, how far its shingles stand out from the usual frequency: 0 for not at all, up to 15.

    Each task counts the shingles of its documents. Blocks of counters travel
    compressed and are added up in two steps, so no task gets more than a few of them at once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int32)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                shingles, _ = shingle_hashes(*word_hashes(data, offsets), size)
                np.add.at(total, (shingles % np.uint64(CELLS)).astype(np.int64), 1)
        yield _packed(np.arange(COUNTER_BLOCKS), total.reshape(COUNTER_BLOCKS, -1))

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(counts), np.int64) for counts in table["counts"].to_pylist())
        return pa.Table.from_batches([_packed(table["block"].to_numpy()[:1], [total])])

    kind = "block long, counts binary"
    counted = docs.select(text_col).mapInArrow(count, kind).withColumn("lane", F.spark_partition_id() % COUNTER_LANES)
    counts = counted.groupBy("block", "lane").applyInArrow(add, kind).groupBy("block").applyInArrow(add, kind).toArrow()
    total = np.zeros((COUNTER_BLOCKS, CELLS // COUNTER_BLOCKS))
    for block, packed in zip(counts["block"].to_pylist(), counts["counts"].to_pylist(), strict=True):
        total[block] = np.frombuffer(zlib.decompress(packed), np.int64)
    usual = np.median(total)
    excess = (total.ravel() - usual) / (6 * np.sqrt(usual + 1))
    return np.clip(np.ceil(np.log2(np.maximum(excess, 0.5)) + 1), 0, 15).astype(np.uint8)


def _packed(blocks: np.ndarray, counts) -> pa.RecordBatch:
    packed = [zlib.compress(c.astype(np.int64), 1) for c in counts]
    return pa.record_batch([pa.array(blocks, pa.int64()), pa.array(packed, pa.binary())], ["block", "counts"])


def described(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a signature of their set, and its prefixes in three orders."""
    classes = frequency_classes(docs, text_col, size)
    id_type = docs.schema[id_col].dataType.simpleString()
    lists = [f"{name} array<{kind}>" for name, kind in (("keys", "long"), ("second", "int"), ("third", "int"))]

    kinds = (np.int64, np.int32, np.int32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            counts, signatures, prefixes = [], [], ([], [], [])
            for shingles in shingle_sets(batch.column(1), size):
                n = len(shingles)
                counts.append(n)
                signatures.append([mix(shingles, seed).sum(dtype=np.uint64) for seed in (8, 9)])
                length = n - -(-percent * n // 100) + 1 if n else 0
                rank = classes[shingles % np.uint64(CELLS)].astype(np.uint64) << np.uint64(59)
                for order, prefix in enumerate(prefixes):
                    key = rank | mix(shingles, 10 + order) >> np.uint64(5)
                    key = np.partition(key, length - 1)[:length] if length < n else key
                    # Filters make do with 32 bits; a few shingles that look equal only let more pairs pass.
                    prefix.append(key.view(np.int64) if order == 0 else
                                  ((np.unique(key >> np.uint64(32))).astype(np.int64) - (1 << 31)).astype(np.int32))
            signature = np.array(signatures, np.uint64).reshape(-1, 2).view(np.int64)
            ragged = [pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(list(map(len, p)))]), pa.int32()),
                pa.array(np.concatenate(p) if p else np.zeros(0, kind))) for p, kind in zip(prefixes, kinds, strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(signature[:, 0]),
                                   pa.array(signature[:, 1]), *ragged],
                                  ["id", "n", "one", "two", "keys", "second", "third"])

    return docs.select(id_col, text_col).mapInArrow(
        describe, ", ".join([f"id {id_type}", "n long", "one long", "two long", *lists]))


def in_blocks(members: DataFrame, group: str, weight: str) -> DataFrame:
    """Deal each group's rows to cells (``_cell``) of bounded size, in which any two of its rows meet at least once.

    A small group is one cell. A larger one is split into blocks, and there is a cell for each two of them.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_weight"))
    sizes = sizes.where(F.col("_rows") > 1).select(group, F.ceil(F.greatest(
        F.col("_rows") / BLOCK_ROWS, F.col("_weight") / BLOCK_SHINGLES)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(F.lit(3), "id"), F.col("_blocks")).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_cell", F.struct(group, F.least("_own", "_other").alias("a"), F.greatest("_own", "_other").alias("b")))
        .drop("_blocks", "_own", "_other", group)
    )


def _ragged(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return column.values.to_numpy(), column.offsets.to_numpy()


def _stars(ids: pa.Array, component: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(component != np.arange(len(component)))
    return pa.record_batch([ids.take(pa.array(linked)), ids.take(pa.array(component[linked]))], ["a", "b"])


def _members(batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
    """The rows of each cell."""
    rows = batch.column(0)
    for i in range(len(rows)):
        yield rows.slice(i, 1).flatten()


def split_by_size(percent: int):
    """Cut lists of documents, sorted by set size, where the next set is too large to be similar to any before it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten()
            sizes, ends = rows.field("n").to_numpy(), batch.column(0).offsets.to_numpy()
            cut = np.ones(len(rows) + 1, bool)
            cut[1:-1] = 100 * sizes[:-1] < percent * sizes[1:]
            cut[ends - ends[0]] = True
            starts = np.flatnonzero(cut)
            lengths = np.diff(starts)
            alone = np.repeat(lengths == 1, lengths)
            ids = rows.field("id").filter(pa.array(~alone))
            bounds = np.concatenate([[0], np.cumsum(lengths[lengths > 1])])
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)], ["ids"])

    return split


def candidate_links(percent: int):
    """Components under the prefix filters of the second and third order, for cells of documents that share a key."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _members(batch):
                counts = rows.field("n").to_pylist()
                prefixes = []
                for name in ("second", "third"):
                    lists = rows.field(name)
                    values, ends = _ragged(lists)
                    sorted_ = [values[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)]
                    prefixes.append([(p, set(p)) for p in sorted_])

                def may_link(i: int, j: int) -> bool:
                    if 100 * min(counts[i], counts[j]) < percent * max(counts[i], counts[j]):
                        return False
                    # Similar sets differ in few shingles, so they differ in few up to where the shorter prefix ends.
                    most = (100 - percent) * (counts[i] + counts[j]) // (100 + percent)
                    for prefix in prefixes:
                        (one, ones), (other, others) = prefix[i], prefix[j]
                        shared = len(ones & others)
                        end = min(one[-1], other[-1])
                        if not shared or bisect_right(one, end) + bisect_right(other, end) - 2 * shared > most:
                            return False
                    return True

                component = local_components(
                    len(counts), lambda i, others: np.array([may_link(i, j) for j in others.tolist()], bool))
                yield _stars(rows.field("id"), component)

    return pairs


def verified_links(percent: int):
    """Components by exact similarity, for cells of documents with their whole sets."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _members(batch):
                values, ends = _ragged(rows.field("shingles"))
                _, codes = np.unique(values[ends[0] : ends[-1]], return_inverse=True)
                starts, counts = ends[:-1] - ends[0], np.diff(ends)
                mark = np.zeros(len(codes) + 1, bool)

                def linked(i: int, others: np.ndarray) -> np.ndarray:
                    own = codes[starts[i] : starts[i] + counts[i]]
                    mark[own] = True
                    shared = np.add.reduceat(mark[codes], starts, dtype=np.int64)[others]
                    mark[own] = False
                    return 100 * shared >= percent * (counts[i] + counts[others] - shared)

                yield _stars(rows.field("id"), local_components(len(counts), linked))

    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    percent: int = LEAST_PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's set holds its distinct runs of ``size`` words (A-Z as a-z), or
    its whole sequence if it has fewer. Two documents link if their sets' common
    part is at least ``percent`` per cent of their union; a document without
    words links with none. The component is the smallest id reachable by links,
    the document's own included. Rows with one id count as one document that has
    the links of all its texts. A null id takes part in no link and has no
    component. Columns other than the id and the text don't matter.

    Shingles are compared by 64-bit hashes.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    links = f"a {id_type}, b {id_type}"
    all_docs = cut_lineage(described(docs, id_col, text_col, size, percent))
    filled = all_docs.where(F.col("id").isNotNull() & (F.col("n") > 0))
    same = ["n", "one", "two"]
    sets = filled.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copied = cut_lineage(sets.where(F.col("copies") > 1).drop("copies"))
    firsts = join_small(filled, copied, same, "left").where(F.coalesce("first", "id") == F.col("id")).drop("first")

    # Documents that share a key, then those among them that pass the other orders' filters.
    keyed = firsts.select("id", "n", F.explode("keys").alias("key"))
    cells = in_blocks(keyed.withColumn("_none", F.lit(0)), "key", "_none")
    # Similar documents share many keys, so most cells repeat another one's documents.
    together = cells.groupBy("_cell").agg(F.sort_array(F.collect_set(F.struct("n", "id"))).alias("rows")).select("rows")
    together = together.mapInArrow(split_by_size(percent), f"ids array<{id_type}>").distinct()
    cells = together.select(F.xxhash64("ids").alias("_cell"), F.explode("ids").alias("id"))
    cells = cells.join(firsts.select("id", "n", "second", "third"), "id")
    gathered = cells.groupBy("_cell").agg(F.collect_list(F.struct("id", "n", "second", "third")).alias("members"))
    families = cut_lineage(connected_components(gathered.select("members").mapInArrow(candidate_links(percent), links)))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2):
            sets = list(shingle_sets(batch.column(2), size))
            ends = np.concatenate([[0], np.cumsum(list(map(len, sets)))])
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], ["id", "family", "n", "shingles"])

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    members = join_small(texts, families, ["node"]).select("node", "component", "text")
    members = members.mapInArrow(with_sets, f"id {id_type}, family {id_type}, n long, shingles array<long>")
    cells = in_blocks(members.where(F.col("n") > 0), "family", "n")
    gathered = cells.groupBy("_cell").agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
    verified = gathered.select("members").mapInArrow(verified_links(percent), links)

    # An id with several texts is a link between their sets, as are equal sets.
    equal = join_small(filled.select("id", *same), copied, same).select("id", "first")
    components = connected_components(verified.union(equal))
    result = all_docs.select(F.col("id").alias("node"), F.col("n").alias("n_shingles"))
    result = join_small(result, cut_lineage(components), ["node"], "left")
    return result.select(F.col("node").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Rows that repeat an id and its text are reduced to one; an id's different texts
    stay. A row without an id gets a high one from its text's hash for the comparison,
    so it stays only if no document with a smaller id is like it.
    """
    kind = "string" if docs.schema[id_col].dataType.simpleString() == "string" else "long"
    text_hash = F.xxhash64(text_col)
    high = F.shiftrightunsigned(text_hash, 3).bitwiseOR(F.lit(3 << 61))
    keyed = docs.withColumns({"_key": F.coalesce(F.col(id_col).cast(kind), high.cast(kind)), "_text": text_hash})
    found = near_duplicates(keyed, "_key", text_col).where(F.col("_key") != F.col("component_id"))
    kept = join_small(keyed, cut_lineage(found.select("_key").distinct()), ["_key"], "left_anti")
    row = ["_key", "_text"]
    repeated = cut_lineage(kept.groupBy(*row).count().where(F.col("count") > 1).select(*row))
    once = join_small(kept, repeated, row, "left_semi").dropDuplicates(row)
    return join_small(kept, repeated, row, "left_anti").union(once).select(docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of three-word shingles and its component of documents that are 90 per cent alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=90)
