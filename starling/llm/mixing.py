"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document first gets its certain
whole copies; for the fraction that is left, documents are ranked by their
random odds divided by their inclusion odds, and the first ones are taken until
the source's words are reached. The place where a source's ranking ends is
found from sums over ever finer bins, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.common import cut_lineage, join_small, read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
BINS = 4096
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` times all sizes. A target stops at ``most_copies`` times its
    source's size; the excess goes to the others by weight until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    weighed = weighed.withColumn("_most", F.col("source_size") * F.lit(most_copies))
    # From the source that its weight fills first: is it full when the rest shares what those before it leave?
    fullest = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    weighed = (
        weighed.withColumn("_words", F.sum("source_size").over(everyone) * F.lit(total_share))
        .withColumn("_left", F.col("_words") - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_sharing", F.sum("_weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_full", F.col("_left") * F.col("_weight") >= F.col("_most") * F.col("_sharing"))
    )
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everyone)
    open_words = F.col("_words") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everyone), F.lit(0.0))
    target = F.when(F.col("_full"), F.col("_most")).otherwise(open_words * F.col("_weight") / open_weight)
    return weighed.withColumn("target", target).select("source", "source_size", "target")


def _odds(p: Column) -> Column:
    return p / (1 - p)


def add_copies(docs: DataFrame, expected: str, size: str, id_col: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Add ``copies``: how often the mix takes each document of a table with a ``source`` column.

    ``expected`` names the expected number of copies, which may differ from row
    to row; null counts as 0. A document gets its whole copies for certain, and
    one more if it ranks among the first of its source. A source's extra copies
    come as near as whole documents allow to the words that their fractions add
    up to. The draw depends on ``seed`` and the id alone, so reruns agree; rows
    with equal ids and sizes are interchangeable. An empty table gives an empty one.
    """
    fraction = F.coalesce(F.col(expected) - F.floor(expected), F.lit(0.0))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    ratio = _odds(u) / _odds(fraction)
    ranked = docs.withColumn("_part", fraction).withColumn(
        "_rank", F.when(F.col("_part") > 0, ratio / (1 + ratio)))  # the ratio, on a scale from 0 to 1
    drawn = cut_lineage(
        ranked.where(F.col("_part") > 0).select("source", F.col(id_col).alias("_id"), F.col(size).alias("_size"),
                                                 "_part", "_rank"))
    last = _last_taken(drawn)
    order = F.struct(F.col("_rank"), F.col(id_col).alias("_id"), F.col(size).alias("_size"))
    extra = F.coalesce((F.col("_part") > 0) & (order <= F.col("_last")), F.lit(False)).cast("int")
    whole = F.coalesce(F.floor(expected), F.lit(0)).cast("int")
    return join_small(ranked, last, ["source"], "left").withColumn("copies", whole + extra).drop("_part", "_rank", "_last")


def _last_taken(drawn: DataFrame) -> DataFrame:
    """For each source the last document that is taken in the order of ranks, as a struct ``_last``."""
    goals = drawn.groupBy("source").agg(F.sum(F.col("_part") * F.col("_size")).alias("_goal"))
    near = join_small(drawn, goals, ["source"]).withColumn("_before", F.lit(0).cast("long"))
    scaled = F.col("_rank")
    for _ in range(2):
        # Keep only the bin in which the sum of words reaches the goal, and the words of the bins before it.
        scaled = scaled * BINS
        near = near.withColumn("_bin", F.floor(scaled))
        scaled = scaled - F.floor(scaled)
        bins = near.groupBy("source", "_bin").agg(
            F.sum("_size").alias("_words"), F.first("_goal").alias("_goal"), F.first("_before").alias("_start"))
        up_to = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin"))
        reached = bins.withColumn("_up_to", F.col("_start") + up_to)
        # The last bin serves if rounding leaves the goal just above all words.
        key = F.struct((F.col("_up_to") < F.col("_goal")).cast("int").alias("short"),
                       F.when(F.col("_up_to") < F.col("_goal"), -F.col("_bin")).otherwise(F.col("_bin")).alias("bin"))
        chosen = reached.groupBy("source").agg(
            F.min_by(F.struct("_bin", (F.col("_up_to") - F.col("_words")).alias("_before")), key).alias("_chosen"))
        near = (join_small(near.drop("_before"), chosen, ["source"]).where(F.col("_bin") == F.col("_chosen._bin"))
                .withColumn("_before", F.col("_chosen._before")).drop("_chosen"))
    by_rank = Window.partitionBy("source").orderBy("_rank", "_id", "_size")
    up_to = F.col("_before") + F.sum("_size").over(by_rank.rowsBetween(Window.unboundedPreceding, 0))
    row = F.struct("_rank", "_id", "_size")
    ends = near.withColumn("_taken", up_to - F.col("_size") / 2 <= F.col("_goal")).withColumn("_row", row)
    # If not even the bin's first document is taken, the source's ranking ends just before it.
    just_before = F.struct(F.min("_rank").alias("_rank"), F.lit(None).cast(drawn.schema["_id"].dataType).alias("_id"),
                           F.lit(None).cast(drawn.schema["_size"].dataType).alias("_size"))
    return ends.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("_taken"), F.col("_row"))), just_before).alias("_last"))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target`` and ``copies``; of their other columns only ``source``,
    the id and the text take part. A null text has no words, a null source is a source of its own."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    with_targets = join_small(sized, cut_lineage(source_targets(sizes)), ["source"])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return add_copies(with_targets.withColumn("_expected", expected), "_expected", "size").drop("_expected")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with all their columns."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    taken = mixed(packed).where(F.col("copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
