"""Feature jobs: width, label index, hashed counts, IDF and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import features as X
from starling.operators.cleaning import WORDS
from starling.plans.common import CLEANED_REVIEWS_SQL, REVIEWS, cleaned, cleaned_split
from starling.sources.parquet import job_path, publish_and_read
from starling.sources.tables import table_path

HASH_WIDTH = 1000


def max_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of the longest cleaned training review (the default width)."""
    return X.max_token_count(cleaned_split(spark, tables_dir, "train"))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of each training star text, by falling frequency."""
    df = X.label_counts(cleaned_split(spark, tables_dir, "train"))
    return df.select("stars", F.col("frequency").cast("long"), "label")


def hashing_tf(spark: SparkSession, tables_dir: str, num_features: int = HASH_WIDTH) -> DataFrame:
    """Per cleaned review and non-empty bucket: the count of its words there."""
    df = X.bucket_counts(cleaned(spark, tables_dir), num_features, ["review_id", "split"])
    return df.select("review_id", "split", F.col("bucket").cast("int"), F.col("count").cast("double"))


def _train_and_width(spark: SparkSession, tables_dir: str, num_features: int | None):
    train = cleaned_split(spark, tables_dir, "train")
    n = num_features if num_features is not None else X.feature_width(train)
    return train, n


def idf_fit(spark: SparkSession, tables_dir: str, num_features: int | None = None) -> DataFrame:
    """Document frequency and IDF per bucket over the cleaned training reviews."""
    train, n = _train_and_width(spark, tables_dir, num_features)
    tf = X.hashing_tf(n, WORDS, X.TF).transform(train.select(WORDS))
    return X.document_frequency(tf, n)


def _weighted(spark: SparkSession, tables_dir: str, splits: tuple[str, ...], num_features: int | None) -> DataFrame:
    """Weights of the reviews of ``splits``; their words are stored once for the width, the IDF and the result."""
    rows = cleaned(spark, tables_dir).where(F.col("split").isin("train", *splits)).select("review_id", "split", WORDS)
    rows = publish_and_read(rows, job_path(spark, "cleaned_words", table_path(tables_dir, REVIEWS), *splits))
    train = rows.where(F.col("split") == "train")
    model = X.fit_tfidf(train.select(WORDS), num_features if num_features is not None else X.feature_width(train))
    weighted = model.transform(rows.where(F.col("split").isin(list(splits))))
    return X.sparse_entries(weighted, X.FEATURES, ["review_id", "split"], "bucket", "weight")


def idf_transform(spark: SparkSession, tables_dir: str, num_features: int | None = None) -> DataFrame:
    """Test reviews' bucket counts weighted by the training IDF."""
    return _weighted(spark, tables_dir, ("test",), num_features).select("review_id", "bucket", "weight")


def vectorize_text(spark: SparkSession, tables_dir: str, num_features: int | None = None) -> DataFrame:
    """TF-IDF entries of training and test reviews, width and IDF from training rows."""
    return _weighted(spark, tables_dir, ("train", "test"), num_features)


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned training word: reviews containing it and total occurrences."""
    return X.term_document_frequency(cleaned_split(spark, tables_dir, "train"))


def bucket_collisions(spark: SparkSession, tables_dir: str, num_features: int = HASH_WIDTH) -> DataFrame:
    """Distinct words and their occurrences per hash bucket."""
    return X.bucket_collisions(cleaned(spark, tables_dir), num_features)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per split and star text, with shares within the split."""
    return X.class_distribution(cleaned(spark, tables_dir)).select("split", "stars", "rows", "share")


def token_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of cleaned training review length in words."""
    return X.token_length_quantiles(cleaned_split(spark, tables_dir, "train"))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cleaned words per split."""
    return X.approx_distinct_terms(cleaned(spark, tables_dir))


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of always predicting the most frequent training star text."""
    top = (
        X.label_counts(cleaned_split(spark, tables_dir, "train"))
        .where(F.col("label") == 0.0)
        .select("stars", F.lit(True).alias("is_top"))
    )
    test = cleaned_split(spark, tables_dir, "test", labelled=True).groupBy("stars").agg(F.count("*").alias("n"))
    both = test.join(top, "stars", "full")
    rows = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    hits = F.coalesce(F.sum(F.when(F.col("is_top"), F.col("n"))), F.lit(0))
    acc = F.when(rows == 0, F.lit(float("nan"))).otherwise(hits.cast("double") / rows.cast("double"))
    return both.agg(F.max(F.when(F.col("is_top"), F.col("stars"))).alias("stars"), rows.alias("test_rows"),
                    acc.alias("accuracy"))


# Reference SQL for the jobs above (DuckDB dialect, tables as views by name).
LONGEST_TRAINING_REVIEW_SQL = (
    f"WITH {CLEANED_REVIEWS_SQL} SELECT CAST(max(len(words)) AS INTEGER) AS max_tokens FROM cleaned "
    "WHERE split = 'train'"
)
TRAINING_LABEL_INDEX_SQL = f"""
WITH {CLEANED_REVIEWS_SQL}
SELECT stars, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, stars) - 1 AS DOUBLE) AS label
FROM cleaned WHERE split = 'train' AND stars IS NOT NULL
GROUP BY stars"""
TRAINING_TERM_FREQUENCY_SQL = f"""
WITH {CLEANED_REVIEWS_SQL},
numbered AS (SELECT row_number() OVER () AS rid, words FROM cleaned WHERE split = 'train'),
occurrences AS (SELECT rid, unnest(words) AS term FROM numbered)
SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS occurrences
FROM occurrences GROUP BY term"""
STARS_PER_SPLIT_SQL = f"""
WITH {CLEANED_REVIEWS_SQL}
SELECT split, stars, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM cleaned GROUP BY split, stars"""
MAJORITY_CLASS_ACCURACY_SQL = f"""
WITH {CLEANED_REVIEWS_SQL},
top AS (
    SELECT stars FROM cleaned WHERE split = 'train' AND stars IS NOT NULL
    GROUP BY stars ORDER BY count(*) DESC, stars LIMIT 1
),
test AS (SELECT stars FROM cleaned WHERE split = 'test' AND stars IS NOT NULL)
SELECT (SELECT stars FROM top) AS stars, count(*) AS test_rows,
       CASE WHEN count(*) = 0 THEN CAST('NaN' AS DOUBLE)
            ELSE avg(CASE WHEN stars = (SELECT stars FROM top) THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM test"""

# Hash buckets in SQL: Murmur3 x86 32-bit with seed 42 over each cleaned
# word's bytes (cleaned words are ASCII), computed in 128-bit integers and
# reduced modulo 2^32 at each step. ``terms`` must be defined before it; it
# defines ``hashed(term, signed_hash)``, the hash read as a signed 32-bit
# integer. Constants: the two block multipliers, the block-fold addend and
# the two finalising multipliers of Murmur3.
_U32 = "4294967295"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_U32})"


def _mix_block(k: str) -> str:
    return f"((({_rotl(f'((({k}) * 3432918353) & {_U32})', 15)}) * 461845907) & {_U32})"


def _fold_block(h: str, k: str) -> str:
    return f"((({_rotl(f'xor({h}, {k})', 13)}) * 5 + 3864292196) & {_U32})"


TERM_HASHES_SQL = f"""
term_bytes AS (
    SELECT term, length(term) AS n,
           list_transform(range(length(term)), lambda i: CAST(ascii(substr(term, i + 1, 1)) AS HUGEINT)) AS b
    FROM terms
),
term_blocks AS (
    SELECT term, n,
           list_transform(range(n // 4),
               lambda k: b[4 * k + 1] | (b[4 * k + 2] << 8) | (b[4 * k + 3] << 16) | (b[4 * k + 4] << 24)) AS whole,
           list_sum(list_transform(range(n % 4), lambda j: b[4 * (n // 4) + j + 1] << (8 * j))) AS tail
    FROM term_bytes
),
term_folded AS (
    SELECT term, n, tail,
           list_reduce(list_transform(whole, lambda k: {_mix_block('k')}),
                       lambda h, k: {_fold_block('h', 'k')}, CAST(42 AS HUGEINT)) AS h
    FROM term_blocks
),
term_tailed AS (
    SELECT term, xor(CASE WHEN n % 4 > 0 THEN xor(h, {_mix_block('tail')}) ELSE h END, n) AS h FROM term_folded
),
term_mixed AS (
    SELECT term, (xor(h2, h2 >> 13) * 3266489909) & {_U32} AS h3
    FROM (SELECT term, (xor(h, h >> 16) * 2246822507) & {_U32} AS h2 FROM term_tailed)
),
hashed AS (
    SELECT term, CAST(CASE WHEN xor(h3, h3 >> 16) >= 2147483648 THEN xor(h3, h3 >> 16) - 4294967296
                           ELSE xor(h3, h3 >> 16) END AS BIGINT) AS signed_hash
    FROM term_mixed
)"""

BUCKET_COUNTS_SQL = f"""
WITH {CLEANED_REVIEWS_SQL},
numbered AS (SELECT row_number() OVER () AS rid, review_id, split, words FROM cleaned),
occurrences AS (SELECT rid, review_id, split, unnest(words) AS term FROM numbered),
terms AS (SELECT DISTINCT term FROM occurrences),
{TERM_HASHES_SQL}
SELECT review_id, split, CAST(((signed_hash % {HASH_WIDTH}) + {HASH_WIDTH}) % {HASH_WIDTH} AS INTEGER) AS bucket,
       CAST(count(*) AS DOUBLE) AS count
FROM occurrences JOIN hashed USING (term)
GROUP BY rid, review_id, split, 3"""

# Width, document frequencies and IDF from the training rows; ``entries``
# holds every (row, bucket, count) of the training and test rows.
_TRAINING_IDF_SQL = f"""
WITH {CLEANED_REVIEWS_SQL},
numbered AS (SELECT row_number() OVER () AS rid, review_id, split, words FROM cleaned WHERE split IN ('train', 'test')),
width AS (SELECT max(len(words)) AS n, count(*) AS m FROM numbered WHERE split = 'train'),
occurrences AS (SELECT rid, review_id, split, unnest(words) AS term FROM numbered),
terms AS (SELECT DISTINCT term FROM occurrences),
{TERM_HASHES_SQL},
entries AS (
    SELECT o.rid, o.review_id, o.split, ((h.signed_hash % w.n) + w.n) % w.n AS bucket, count(*) AS cnt
    FROM occurrences o JOIN hashed h USING (term) CROSS JOIN width w
    GROUP BY o.rid, o.review_id, o.split, 4
),
frequencies AS (SELECT bucket, count(*) AS doc_freq FROM entries WHERE split = 'train' GROUP BY bucket),
buckets AS (SELECT unnest(range(n)) AS bucket FROM width),
idf AS (
    SELECT b.bucket, coalesce(f.doc_freq, 0) AS doc_freq,
           CASE WHEN coalesce(f.doc_freq, 0) >= {X.MIN_DOC_FREQ}
                THEN ln((w.m + 1.0) / (coalesce(f.doc_freq, 0) + 1.0)) ELSE 0.0 END AS idf
    FROM buckets b CROSS JOIN width w LEFT JOIN frequencies f USING (bucket)
)"""
TRAINING_IDF_SQL = f"{_TRAINING_IDF_SQL} SELECT CAST(bucket AS INTEGER) AS bucket, doc_freq, idf FROM idf"
TEST_WEIGHTS_SQL = f"""{_TRAINING_IDF_SQL}
SELECT e.review_id, CAST(e.bucket AS INTEGER) AS bucket, e.cnt * i.idf AS weight
FROM entries e JOIN idf i USING (bucket) WHERE e.split = 'test'"""
TRAIN_AND_TEST_WEIGHTS_SQL = f"""{_TRAINING_IDF_SQL}
SELECT e.review_id, e.split, CAST(e.bucket AS INTEGER) AS bucket, e.cnt * i.idf AS weight
FROM entries e JOIN idf i USING (bucket)"""
BUCKET_COLLISIONS_SQL = f"""
WITH {CLEANED_REVIEWS_SQL},
occurrences AS (SELECT unnest(words) AS term FROM cleaned),
per_term AS (SELECT term, count(*) AS occ FROM occurrences GROUP BY term),
terms AS (SELECT term FROM per_term),
{TERM_HASHES_SQL}
SELECT CAST(((signed_hash % {HASH_WIDTH}) + {HASH_WIDTH}) % {HASH_WIDTH} AS INTEGER) AS bucket,
       count(*) AS distinct_terms, CAST(sum(occ) AS BIGINT) AS occurrences
FROM per_term JOIN hashed USING (term)
GROUP BY 1"""
