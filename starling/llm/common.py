"""Shared helpers: cutting lineage in shared storage, labelled samples, reading the document tables."""

from __future__ import annotations

import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors share.

    Only a local session may lack the setting; it gets a scratch folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="starling-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that its rows outlive any executor."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def learning_rows(labels: DataFrame, folds: int, held_out: int, id_col: str = "doc_id") -> DataFrame:
    """The labels that a model may learn from: all but the held-out fold of the ids' checksums."""
    return labels.where(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds != held_out)


def is_held_out(folds: int, held_out: int, id_col: str = "doc_id") -> F.Column:
    """Whether a row belongs to the held-out fold; a null id belongs to no fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == held_out, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int,
                    id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """Whole texts with their 0/1 labels (columns ``text`` and ``label``) for fitting a model on the driver.

    The sample is the same in every run: labelled rows in the order of their
    ids' hashes, at most ``max_rows`` of them, leaving out texts that no longer
    fit ``max_bytes`` in all. Only ids and lengths of at most ``max_rows`` rows are
    looked at to choose it. Rows without an id, a text or a label don't take part.
    """
    labelled = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).dropna()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).dropna()
    first = labelled.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    sizes = texts.join(F.broadcast(first), "_id").select("_id", F.octet_length("text").alias("size"))
    chosen, total = [], 0
    for row in sizes.orderBy(F.xxhash64("_id"), "_id", "size").limit(max_rows).collect():
        if total + row["size"] <= max_bytes:
            chosen.append(row["_id"])
            total += row["size"]
    spark = docs.sparkSession
    if not chosen:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.float64())})
    ids = spark.createDataFrame([(i,) for i in dict.fromkeys(chosen)], first.select("_id").schema)
    rows = texts.join(F.broadcast(first.join(ids, "_id")), "_id").dropDuplicates(["_id"])
    return rows.orderBy(F.xxhash64("_id"), "_id").select("text", "label").toArrow()


SMALL_TABLE_ROWS = 100_000


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Join with a table of narrow rows that is usually short; null matches null.

    Up to ``max_rows`` rows it is broadcast, so that ``left`` isn't shuffled; a
    longer one is joined by a shuffle.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    right = right.withColumnsRenamed({name: f"_of_{name}" for name in on})
    matching = [left[name].eqNullSafe(right[f"_of_{name}"]) for name in on]
    joined = left.join(F.broadcast(right) if small else right, matching, how)
    return joined if how.endswith(("semi", "anti")) else joined.drop(*(f"_of_{name}" for name in on))
