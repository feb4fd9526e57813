"""Drop lines that recur across documents, found by a log-template tree.

Lines are parsed into a tree of fixed depth: by their number of words, then by
their leading words, with every word that holds a digit read as a variable. In a
leaf that many documents share, words that vary from document to document are
read as variables too, so lines that differ only in names, dates or numbers have
one template. A template of many documents stays in its first place alone, and
so does a line whose exact words a second document has.

All work is done by DataFrame operations; lines travel as hashes, and only the
few lines of shared leaves are ever split into rows of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage, join_small, read_table

LEADING_WORDS = 3
LEAST_COPIES = 2
LEAST_DOCUMENTS = 10
LEAST_CONSTANT_SHARE = 0.7
LEAST_CONSTANT_WORDS = 6
_ROW = ["_id", "_text"]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line: its place, hash of its exact words, normal form, number of words, and leaf of the tree.

    The normal form has single blanks between words, and ``<*>`` for words with a digit. It
    is made in steps, and no filter follows here, so that Spark works each step out once.
    """
    lines = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"),
                        F.posexplode(F.split(text_col, "\n")).alias("_line", "_normal"))
    line = F.col("_normal")
    uneven = line.contains("  ") | line.contains("\t") | line.contains("\r")
    steps = {
        "_normal": F.trim(line, F.lit(" \t\r\x0b\x0c")),
        "_words": F.when(uneven, F.regexp_replace(line, r"[\x20\t-\r]++", " ")).otherwise(line),
    }
    for name, step in steps.items():
        lines = lines.withColumn(name, step)
    words = F.col("_words")
    variable = F.regexp_replace(words, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "<*>")
    lines = lines.withColumns({
        "_exact": F.xxhash64(words), "_normal": F.when(words.rlike("[0-9]"), variable).otherwise(words)})
    size = F.length("_normal") - F.length(F.replace("_normal", F.lit(" "))) + 1
    leaf = F.xxhash64("_size", F.substring_index("_normal", " ", LEADING_WORDS))
    return lines.withColumn("_size", F.when(F.col("_normal") == "", 0).otherwise(size)).withColumn("_leaf", leaf)


def _recurring(lines: DataFrame, key: str, least_documents: int) -> DataFrame:
    """Keys that enough documents have, with their first place."""
    per_document = lines.groupBy(key, *_ROW).agg(F.min("_line").alias("_line"))
    keys = per_document.groupBy(key).agg(
        F.count(F.lit(1)).alias("_documents"), F.min(F.struct(*_ROW, "_line")).alias("_first"))
    return keys.where(F.col("_documents") >= least_documents).drop("_documents")


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Recurring lines but for the first of each line and template: ``_id``, ``_text`` (its hash), ``_line``."""
    parsed = _lines(docs, id_col, text_col)
    lines = cut_lineage(parsed.select(*_ROW, "_line", "_size", "_leaf", "_exact"))
    lines = lines.where(F.col("_size") > 0)
    found = join_small(lines, cut_lineage(_recurring(lines, "_exact", LEAST_COPIES)), ["_exact"])

    # Only leaves that many documents share, with different lines, can hold a template with variables.
    long = lines.where(F.col("_size") >= LEAST_CONSTANT_WORDS)
    per_document = long.groupBy("_leaf", *_ROW).agg(F.min("_exact").alias("_least"), F.max("_exact").alias("_most"))
    leaves = per_document.groupBy("_leaf").agg(
        F.count(F.lit(1)).alias("_documents"), F.min("_least").alias("_least"), F.max("_most").alias("_most"))
    leaves = leaves.where((F.col("_documents") >= least_documents) & (F.col("_least") != F.col("_most")))
    varied = join_small(parsed, cut_lineage(leaves.select("_leaf")), ["_leaf"])
    placed = cut_lineage(varied.select(*_ROW, "_line", "_leaf", "_size",
                                       F.posexplode(F.split("_normal", " ")).alias("_place", "_word")))
    place = ["_leaf", "_place", "_word"]
    constant = placed.where(F.col("_word") != "<*>").groupBy(*place, *_ROW).agg(F.lit(1)).groupBy(*place).count()
    constant = cut_lineage(constant.where(F.col("count") >= least_documents))
    word = F.struct("count", F.xxhash64("_place", "_word").alias("word"))
    # A line's constant words are those as common in its leaf as the rarest that it needs, so a
    # field's values stay variable however many documents there are.
    needed = F.greatest(F.ceil(F.col("_size") * LEAST_CONSTANT_SHARE).cast("int"), F.lit(LEAST_CONSTANT_WORDS))
    common = F.filter("_common", lambda w: w["count"] >= F.element_at("_common", needed)["count"])
    general = (
        join_small(placed, constant, place)
        .groupBy(*_ROW, "_line", "_leaf", "_size")
        .agg(F.sort_array(F.collect_set(word), asc=False).alias("_common"))
        .where(F.size("_common") >= needed)
        .select(*_ROW, "_line", "_leaf", common.alias("_constant"))
        .select(*_ROW, "_line", F.xxhash64("_leaf", "_constant.word").alias("_general"))
    )
    general = cut_lineage(general)
    similar = join_small(general, cut_lineage(_recurring(general, "_general", least_documents)), ["_general"])
    place = F.struct(*_ROW, "_line")
    columns = [*_ROW, "_line"]
    return found.where(place != F.col("_first")).select(columns).union(
        similar.where(place != F.col("_first")).select(columns))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` without lines that recur across documents, and ``lines_dropped``.

    A line recurs if another document has the same words, or if ``least_documents``
    or more have its template, which needs six constant words. It stays where it
    occurs first, by document id and place. Blank lines stay. A null text stays null, and a text may end up
    empty. Rows with equal ids and texts count as one document and get equal
    results; rows without an id take part like others. Other columns pass
    through; one named ``lines_dropped`` is replaced.
    """
    recurring = recurring_lines(docs, id_col, text_col, least_documents)
    dropped = recurring.groupBy(*_ROW).agg(F.collect_set("_line").alias("_dropped"))
    joined = docs.drop("lines_dropped").join(
        dropped, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text")), "left")
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({
        text_col: text, "lines_dropped": F.coalesce(F.size("_dropped"), F.lit(0)),
    }).drop("_dropped", *_ROW)


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their remaining text and the number of lines dropped from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)
