"""Keep token totals by source, language and tokenizer version up to date from signed changes.

A state folder holds one pair of tables per committed batch: the changed
documents, with how many copies came (positive) or went (negative) and their
token counts, and the sums of these changes. Totals are the sums over all
batches, so a delete or a revised text costs no more than its own rows. A batch
counts once its sums are complete; committing it again changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage, join_small, read_table, shared_folder
from starling.llm.pieces import BATCH_BYTES, marked_words, read_model, word_table
from starling.llm.words import slices
from starling.sources.parquet import latest_complete_run, publish, run_folders

DOCUMENT = ["doc_id", "source", "lang", "text_hash"]
GROUP = ["source", "lang", "tokenizer"]


def piece_counter(model: bytes) -> Callable[[Column], Column]:
    """A column function that counts a text's SentencePiece ids, without an end id."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = word_table(model)
        for batch in batches:
            texts, counts = batch.fill_null(""), np.zeros(len(batch), np.int64)
            for first, _, offsets in slices(texts, BATCH_BYTES):
                words, rows = marked_words(texts.slice(first, len(offsets) - 1))
                lengths = np.diff(table.begins)[places] if len(places := table.look_up(words.flatten())) else places
                ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
                counts[first + rows] = np.diff(ends)
            yield pa.array(counts)

    return count.asNondeterministic()


class TokenRollup:
    """Totals kept in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _batches(self) -> list[str]:
        return [f for f in run_folders(self.spark, self.folder) if latest_complete_run(self.spark, f"{f}/sums")]

    def _read(self, part: str) -> DataFrame | None:
        paths = [latest_complete_run(self.spark, f"{batch}/{part}") for batch in self._batches()]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add signed changes (DOCUMENT columns, ``tokenizer``, ``copies``, ``n_tokens``) under a name of their own.

        A batch that was committed before is left as it is. A commit that was
        stopped doesn't count and can be made again.
        """
        folder = f"{self.folder}/run-{batch}"
        if latest_complete_run(self.spark, f"{folder}/sums"):
            return
        written = publish(changes, f"{folder}/changes")
        sums = self.spark.read.schema(changes.schema).parquet(written).groupBy(*GROUP).agg(
            F.sum("copies").alias("n_documents"), F.sum(F.col("copies") * F.col("n_tokens")).alias("n_tokens"))
        publish(sums, f"{folder}/sums")

    def documents(self) -> DataFrame | None:
        """The documents that the totals hold at present, with their copies and token counts."""
        changes = self._read("changes")
        if changes is None:
            return None
        held = changes.groupBy(*DOCUMENT, "tokenizer").agg(
            F.sum("copies").alias("copies"), F.max("n_tokens").alias("n_tokens"))
        return held.where(F.col("copies") != 0)

    def totals(self) -> DataFrame:
        """``n_documents`` and ``n_tokens`` by source, language and tokenizer version; groups without documents are left out."""
        sums = self._read("sums")
        if sums is None:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, n_documents long, n_tokens long")
        return sums.groupBy(*GROUP).agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        ).where(F.col("n_documents") != 0)

    def follow(self, docs: DataFrame, tokenizer: str, count: Callable[[Column], Column]) -> None:
        """Commit what has changed in ``docs`` since the last time; only new and revised texts are tokenized.

        ``docs`` has doc_id, source, lang and text; other columns are ignored. Nulls
        are values like others, a null text has no tokens, and repeated rows
        count as often as they occur.
        """
        docs = docs.select("doc_id", "source", "lang", "text", F.xxhash64("text").alias("text_hash"))
        held = self.documents()
        held = None if held is None else held.where(F.col("tokenizer") == tokenizer).drop("tokenizer")
        if held is None:
            new, gone = docs.withColumn("copies", F.lit(1).cast("long")), None
        else:
            signed = docs.groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("copies")).withColumn(
                "n_tokens", F.lit(None).cast("long")).unionByName(held.withColumn("copies", -F.col("copies")))
            changed = cut_lineage(signed.groupBy(*DOCUMENT).agg(
                F.sum("copies").alias("copies"), F.max("n_tokens").alias("n_tokens")).where(F.col("copies") != 0))
            if changed.isEmpty():
                return
            came = changed.where(F.col("copies") > 0).drop("n_tokens")
            new = join_small(docs, came, DOCUMENT).dropDuplicates(DOCUMENT)
            gone = changed.where(F.col("copies") < 0)
        changes = new.withColumn("n_tokens", count(F.col("text"))).select(*DOCUMENT, "copies", "n_tokens")
        changes = changes if gone is None else changes.unionByName(gone)
        self.commit(f"{len(self._batches()):08d}", changes.withColumn("tokenizer", F.lit(tokenizer)))


def token_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the token totals of the documents up to date and return them.

    The state is kept below the session's shared folder, one for each input, unless ``state_dir`` names another.
    """
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    rollup = TokenRollup(spark, state_dir or f"{shared_folder(spark)}/token-totals/{key}")
    rollup.follow(read_table(spark, tables_dir, "documents"), "piece_bpe_32k", piece_counter(read_model()))
    return rollup.totals()
