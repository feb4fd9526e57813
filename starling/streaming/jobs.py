"""Structured Streaming jobs: row counts, ingestion and scoring as files land.

Each job watches a folder of Parquet files (or one file) with the file
source, keeps its progress in a checkpoint folder, and writes with a sink
that is exactly-once across restarts:

* ingestion and scoring append to Parquet with Spark's file sink, whose
  metadata log lists only committed files, so a restarted query neither loses
  nor repeats rows;
* running counts keep their state in the checkpoint and each micro-batch
  writes the complete count table under its epoch number, in a folder of its
  own per attempt; a replayed epoch recomputes the same table from the same
  offsets, and readers take one complete attempt of the newest epoch.

No watermark is set, so late rows are counted and scored like any other.
Runs use ``availableNow`` triggers: each run processes what has landed and
stops, and a later run resumes from the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.operators.cleaning import clean_reviews
from starling.plans.common import LINES, REVIEWS, stop_list
from starling.plans.records import read_ingested, route_lines
from starling.plans.scoring import SCORED_COLUMNS, SCORING_MODEL, score_reviews, stored_network
from starling.sources.parquet import is_complete, is_directory, job_path, read_parquet, subfolders, write_parquet
from starling.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing at ``path``.

    ``path`` is a folder that files land in, or a single file, in which case
    its folder is watched for files of that name. The schema is taken from
    the files already there, so no inference runs per batch.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def append_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start(path)


def running_counts(stream: DataFrame, group_cols: Sequence[str], out: str) -> StreamingQuery:
    """Stateful counts per group; each epoch writes the complete table under ``out/snapshots/epoch=N``."""
    counts = stream.groupBy(*group_cols).agg(F.count("*").alias("rows"))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        write_parquet(batch, f"{out}/snapshots/epoch={epoch_id}/attempt=a{uuid.uuid4().hex}")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_counts(spark: SparkSession, out: str, columns: Sequence[str], schema: str) -> DataFrame:
    """The count table of the newest epoch that was written to the end (empty before the first)."""
    epochs = [name for name in subfolders(spark, f"{out}/snapshots") if name.startswith("epoch=")]
    for epoch in sorted(epochs, key=lambda name: int(name.removeprefix("epoch=")), reverse=True):
        for attempt in subfolders(spark, f"{out}/snapshots/{epoch}"):
            if is_complete(spark, folder := f"{out}/snapshots/{epoch}/{attempt}"):
                return spark.read.schema(schema).parquet(folder).select(*columns)
    return spark.createDataFrame([], schema)


# Files that one micro-batch takes, so that a first run over a backlog can be resumed part-way.
FILES_PER_BATCH = 1000
COUNT_STATE_PARTITIONS = 8


def stream_count_rows(spark: SparkSession, tables_dir: str, source_path: str | None = None,
                      out_path: str | None = None, max_files_per_trigger: int | None = FILES_PER_BATCH,
                      state_partitions: int = COUNT_STATE_PARTITIONS) -> DataFrame:
    """Running review counts per split and language, resumed from the checkpoint.

    The groups are few, so the state lives in ``state_partitions`` partitions
    (fixed by the checkpoint at the first run) rather than the session's
    shuffle setting; the stream runs in a session of its own for that, sharing
    the caller's Spark context. Counts are partially aggregated before the
    shuffle, so a hot split or language stays cheap.
    """
    src = source_path or table_path(tables_dir, REVIEWS)
    out = out_path or job_path(spark, "stream_counts", src)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    stream = file_stream(session, src, max_files_per_trigger).select("split", "language")
    _run([running_counts(stream, ["split", "language"], out)])
    return latest_counts(spark, out, ["split", "language", "rows"], "split string, language string, rows bigint")


def stream_ingest_reviews(spark: SparkSession, tables_dir: str, source_path: str | None = None,
                          out_path: str | None = None, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Landed lines parsed, quarantined, cleaned and appended as they arrive.

    One query parses each line once and appends to one table partitioned by
    status and split (``status=kept`` the cleaned records, ``status=malformed``
    the quarantine); returns the cleaned records.
    """
    src = source_path or table_path(tables_dir, LINES)
    out = out_path or job_path(spark, "stream_ingest", src)
    routed = route_lines(file_stream(spark, src, max_files_per_trigger), stop_list(spark, tables_dir))
    _run([append_parquet(routed, f"{out}/routed", f"{out}/checkpoint", ["status", "split"])])
    return read_ingested(spark, f"{out}/routed")


def stream_score_reviews(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL,
                         source_path: str | None = None, out_path: str | None = None,
                         max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Arriving reviews cleaned, scored by a stored network and appended."""
    src = source_path or table_path(tables_dir, REVIEWS)
    out = out_path or job_path(spark, "stream_scores", src, model_id)
    net = stored_network(spark, tables_dir, model_id)
    stream = clean_reviews(file_stream(spark, src, max_files_per_trigger), stop_list(spark, tables_dir))
    scored = score_reviews(stream, net)
    _run([append_parquet(scored, f"{out}/scored", f"{out}/checkpoint")])
    return read_parquet(spark, f"{out}/scored", SCORED_COLUMNS, schema=scored.schema)


# Reference SQL for the final result of the counting stream (DuckDB dialect).
ROWS_PER_SPLIT_AND_LANGUAGE_SQL = "SELECT split, language, count(*) AS rows FROM product_reviews GROUP BY split, language"
