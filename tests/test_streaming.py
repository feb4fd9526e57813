import glob
import os
import shutil


from starling.plans import scoring
from starling.plans import text as text_plans
from starling.streaming import jobs
from oracle import rows_of


def _landing(spark, tables_dir, table, scratch, parts=4):
    """Split a table into part files, landed in two waves by the caller."""
    staged = f"{scratch}/staged-{table}"
    spark.read.parquet(f"{tables_dir}/{table}.parquet").repartition(parts).write.parquet(staged)
    files = sorted(glob.glob(f"{staged}/part-*.parquet"))
    landing = f"{scratch}/landing-{table}"
    os.makedirs(landing)
    return files, landing


def _land(files, landing):
    for f in files:
        shutil.copy(f, landing)


def test_counts_resume_without_loss_or_double_counting(spark, sf001, scratch):
    files, landing = _landing(spark, sf001, "product_reviews", scratch)
    out = f"{scratch}/counts"
    _land(files[:2], landing)
    first = jobs.stream_count_rows(spark, sf001, source_path=landing, out_path=out, max_files_per_trigger=1)
    _land(files[2:], landing)
    final = jobs.stream_count_rows(spark, sf001, source_path=landing, out_path=out, max_files_per_trigger=1)
    again = jobs.stream_count_rows(spark, sf001, source_path=landing, out_path=out)
    batch = text_plans.reviews(spark, sf001).groupBy("split", "language").count()
    assert rows_of(final) == rows_of(batch) == rows_of(again)
    assert sum(r.rows for r in first.collect()) < sum(r.rows for r in final.collect())


def test_scoring_stream_equals_batch_scoring(spark, sf001, scratch):
    files, landing = _landing(spark, sf001, "product_reviews", scratch)
    out = f"{scratch}/scores"
    _land(files[:1], landing)
    jobs.stream_score_reviews(spark, sf001, source_path=landing, out_path=out)
    _land(files[1:], landing)
    streamed = jobs.stream_score_reviews(spark, sf001, source_path=landing, out_path=out)
    batch = scoring.score_reviews(scoring.cleaned(spark, sf001), scoring.stored_network(spark, sf001, scoring.SCORING_MODEL))
    assert rows_of(streamed, 9) == rows_of(batch, 9)


def test_single_file_tables_stream_from_their_folder(spark, sf001):
    counts = jobs.stream_count_rows(spark, sf001)
    batch = text_plans.reviews(spark, sf001).groupBy("split", "language").count()
    assert rows_of(counts) == rows_of(batch)


def test_counts_are_empty_before_the_first_batch(spark, scratch):
    out = jobs.latest_counts(spark, f"{scratch}/nothing", ["split", "language", "rows"],
                             "split string, language string, rows bigint")
    assert out.count() == 0 and out.columns == ["split", "language", "rows"]
