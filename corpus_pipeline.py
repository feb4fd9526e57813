"""Turn the document table into training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns the same
columns; the last returns token ids. Stages are written as Parquet in between, and
a run that follows a stopped one goes on from its last finished stage.
Null and empty texts, repeated rows and empty tables pass as each stage's operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import log_templates, mixing, pieces, shingle_join, toxicity
from starling.llm.common import read_table, shared_folder
from starling.sources.parquet import (
    latest_complete_run,
    new_run_folder,
    publish_and_read,
    read_latest,
    run_folders,
    source_version,
)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by a model fitted on the labels table."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur across them; those of which nothing is left go."""
    cleaned = log_templates.drop_recurring_lines(docs)
    left = cleaned.where((F.col("lines_dropped") == 0) | F.col("text").rlike(mixing.WORDS))
    n_chars = F.when(F.col("lines_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return left.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly equal sets of five-word shingles."""
    return shingle_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a mix of sources; a document that the mix takes twice is there twice."""
    return mixing.repeat_by_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids with an end id."""
    encoded = pieces.encode(docs, pieces.read_model())
    return encoded.select("doc_id", "lang", "source", F.size("pieces.ids").alias("n_tokens"), F.col("pieces.ids").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is kept below the session's shared folder.

    Stages that an unfinished run over the same files has written are read back, not repeated.
    """
    version = source_version(spark, f"{tables_dir}/documents.parquet", tables_dir, [name for name, _ in STAGES])
    paths = [name.replace(" ", "-") for name, _ in STAGES]
    base = f"{shared_folder(spark)}/corpus/{version}"
    runs = run_folders(spark, base)
    started = bool(runs) and latest_complete_run(spark, f"{runs[-1]}/{paths[-1]}") is None
    folder = runs[-1] if started else new_run_folder(base)
    docs = read_table(spark, tables_dir, "documents")
    for (_, stage), path in zip(STAGES, paths, strict=True):
        written = f"{folder}/{path}"
        if started and latest_complete_run(spark, written):
            docs = read_latest(spark, written)
        else:
            docs = publish_and_read(stage(spark, docs, tables_dir), written)
    return docs
