"""Parquet sinks, complete-table checks and where job outputs live.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is storage every
executor shares. Outputs are versioned: each run writes a new run folder and
the newest complete one is the table, so nothing is ever overwritten or
deleted. A written table counts as complete only when the writer's
``_SUCCESS`` marker exists; a job stopped mid-write leaves no marker, so its
partial output is never read or reused.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
# Ask the output committer for the success marker, whatever the cluster default.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder; jobs keep their outputs below it.

    The folder is the same for every application that is given it, so a later
    one finds what an earlier one stored. On a cluster it must be set
    (``spark.checkpoint.dir``), since a machine-local folder is invisible to
    other executors. A local-mode session without one gets a scratch folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # Spark keeps each application's checkpoints in a subfolder of the folder it was given.
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder is set: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="starling-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable output folder for ``job`` run over the input at ``source``.

    Runs over different inputs never share outputs or stream checkpoints;
    reruns over the same input find their earlier state.
    """
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), "starling", job, key, *parts])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def source_version(spark: SparkSession, path: str, *settings: object) -> str:
    """A digest of the files at ``path`` (names, lengths, times) and of ``settings``.

    Stored results that are reused carry it in their path, so changed input is worked on again.
    """
    p, fs = _hadoop_path(spark, path)
    statuses = fs.listStatus(p) if fs.exists(p) else []
    files = sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in statuses)
    return hashlib.sha1(repr((files, settings)).encode("utf-8")).hexdigest()[:12]


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, sorted; none if it doesn't exist."""
    p, fs = _hadoop_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was written to the end."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path`` (by default a path that must not exist yet)."""
    writer = df.write.mode(mode).options(**_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read a table back; with ``schema`` partition columns keep their written types."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*(columns or (schema.names if schema is not None else df.columns)))


# Outputs are versioned: each run writes a new ``run-<UTC time>-<id>`` folder
# under the output path, and the newest folder whose write completed is the
# table. A new run so replaces the earlier output for every reader without
# deleting anything; a stopped write is never read. Old runs are left for the
# storage's own retention.
RUN_PREFIX = "run-"


def new_run_folder(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{base.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def run_folders(spark: SparkSession, base: str) -> list[str]:
    """Run folders under ``base``, oldest first."""
    return [f"{base.rstrip('/')}/{n}" for n in subfolders(spark, base) if n.startswith(RUN_PREFIX)]


def latest_complete_run(spark: SparkSession, base: str, marker: str = SUCCESS_MARKER) -> str | None:
    """The newest run folder under ``base`` that holds ``marker``, if any."""
    for folder in reversed(run_folders(spark, base)):
        if path_exists(spark, f"{folder}/{marker}"):
            return folder
    return None


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The current version of a table that a job wrote under ``base``."""
    folder = latest_complete_run(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no complete run under {base}")
    return spark.read.parquet(folder)


def publish(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new run under ``base``; returns the run folder."""
    folder = new_run_folder(base)
    write_parquet(df, folder, "errorifexists", partition_by)
    return folder


def publish_and_read(df: DataFrame, base: str, partition_by: Sequence[str] = (),
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Publish ``df`` as the newest run under ``base`` and return it read back."""
    folder = publish(df, base, partition_by)
    return read_parquet(df.sparkSession, folder, columns or df.columns, schema=df.schema)


def reuse_or_publish(df: DataFrame, base: str, reuse: bool = True, partition_by: Sequence[str] = ()) -> DataFrame:
    """The newest complete run under ``base`` if ``reuse``; otherwise ``df`` published first.

    A run without its completion marker (a stopped write) is never reused.
    """
    spark = df.sparkSession
    folder = latest_complete_run(spark, base) if reuse else None
    if folder is None:
        folder = publish(df, base, partition_by)
    return read_parquet(spark, folder, df.columns, schema=df.schema)


def publish_figures(spark: SparkSession, base: str, **figures: float | int | str) -> None:
    """Write a job's figures (accuracy, best widths) as a one-row table beside its output and log them."""
    log.info("%s: %s", base, ", ".join(f"{name} {value}" for name, value in figures.items()))
    publish(spark.createDataFrame([tuple(figures.values())], list(figures)), f"{base.rstrip('/')}/figures")
