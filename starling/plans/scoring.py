"""Scoring jobs over stored networks: predictions, accuracy, sinks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import network as NW
from starling.plans.common import ARTIFACTS, CLEANED_REVIEWS_SQL, cleaned, cleaned_split
from starling.plans.features import TERM_HASHES_SQL
from starling.sources.parquet import job_path, publish_and_read
from starling.sources.tables import read_table, table_path

SCORING_MODEL = "mlp-small-64-v1"
EVALUATION_MODEL = "mlp-deep-128-v3"


def stored_network(spark: SparkSession, tables_dir: str, model_id: str) -> NW.Network:
    return NW.load_networks(read_table(spark, tables_dir, ARTIFACTS), [model_id])[0]


def label_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored model and class index: the star text it stands for."""
    models = read_table(spark, tables_dir, ARTIFACTS)
    return models.select("model_id", F.posexplode("label_values").alias("pos", "stars")).select(
        "model_id", F.col("pos").cast("double").alias("label"), "stars"
    )


def predict(spark: SparkSession, tables_dir: str, model_id: str = EVALUATION_MODEL) -> DataFrame:
    """Raw outputs, class probabilities and predicted class of each cleaned test review."""
    net = stored_network(spark, tables_dir, model_id)
    test = cleaned_split(spark, tables_dir, "test")
    return NW.score(test, net, ["review_id"]).select("review_id", "raw", "probability", "prediction")


def _scored_test(spark: SparkSession, tables_dir: str, model_id: str):
    """Cleaned test reviews whose stars is one of the model's classes, scored."""
    net = stored_network(spark, tables_dir, model_id)
    test = cleaned_split(spark, tables_dir, "test").where(F.col("stars").isin(list(net.label_values)))
    return NW.score(test, net, ["review_id", "stars"]), net


def accuracy(spark: SparkSession, tables_dir: str, model_id: str = EVALUATION_MODEL) -> DataFrame:
    """Rows scored and the share whose predicted stars equal the true stars."""
    net = stored_network(spark, tables_dir, model_id)
    test = cleaned_split(spark, tables_dir, "test")
    return NW.accuracy_by_network(test, [net]).select("scored_rows", "accuracy")


def accuracy_by_model(spark: SparkSession, tables_dir: str,
                      weights_per_pass: int = NW.WEIGHTS_PER_PASS) -> DataFrame:
    """Test accuracy of every stored model; as many score in one pass as ``weights_per_pass`` allows."""
    artifacts, test = read_table(spark, tables_dir, ARTIFACTS), cleaned_split(spark, tables_dir, "test")
    passes = [NW.accuracy_by_network(test, NW.load_networks(artifacts, model_ids))
              for model_ids in NW.networks_by_pass(artifacts, weights_per_pass)]
    if not passes:
        return spark.createDataFrame([], "model_id string, scored_rows bigint, accuracy double")
    return reduce(DataFrame.union, passes)


def probability_to_string(spark: SparkSession, tables_dir: str, model_id: str = EVALUATION_MODEL) -> DataFrame:
    """Each prediction's probabilities as ``[p0,p1,...]`` text."""
    scored = predict(spark, tables_dir, model_id)
    return scored.select("review_id", NW.probability_text(F.col("probability")).alias("probability_text"))


def confusion_counts(spark: SparkSession, tables_dir: str, model_id: str = EVALUATION_MODEL) -> DataFrame:
    """Scored test reviews per true and predicted star text."""
    scored, _ = _scored_test(spark, tables_dir, model_id)
    return scored.groupBy("stars", "predicted_stars").agg(F.count("*").alias("rows"))


def accuracy_by_split(spark: SparkSession, tables_dir: str, model_id: str = EVALUATION_MODEL) -> DataFrame:
    """A stored network's accuracy on each split, to compare held-out with training accuracy.

    Rows are cleaned English reviews whose stars is one of the model's classes.
    """
    net = stored_network(spark, tables_dir, model_id)
    rows = cleaned(spark, tables_dir).where(F.col("stars").isin(list(net.label_values)))
    scored = NW.score(rows, net, ["split", "stars"])
    hit = (F.col("predicted_stars") == F.col("stars")).cast("double")
    return scored.groupBy("split").agg(F.count("*").alias("scored_rows"), F.avg(hit).alias("accuracy"))


SCORED_COLUMNS = ["review_id", "split", "stars", "prediction", "predicted_stars", "probability"]


def score_reviews(reviews: DataFrame, net: NW.Network) -> DataFrame:
    """Cleaned reviews (with ``words``) scored by a stored network."""
    return NW.score(reviews, net, ["review_id", "split", "stars"]).select(*SCORED_COLUMNS)


def score_with_saved_model(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL,
                           out_path: str | None = None) -> DataFrame:
    """Score every cleaned English review, write the scored table as a new run, return it read back."""
    net = stored_network(spark, tables_dir, model_id)
    scored = score_reviews(cleaned(spark, tables_dir), net)
    path = out_path or job_path(spark, "scored_reviews", table_path(tables_dir, ARTIFACTS), model_id)
    return publish_and_read(scored, path)


def sink_predictions(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL,
                     out_path: str | None = None) -> DataFrame:
    """Write test predictions as ``review_id, prediction, label, probability`` text.

    Each run is a new version under the output path, which replaces the
    earlier output for readers (see ``sources.parquet``)."""
    scored, net = _scored_test(spark, tables_dir, model_id)
    labels = F.array(*[F.lit(v) for v in net.label_values])
    out = scored.select(
        "review_id",
        "prediction",
        (F.array_position(labels, F.col("stars")) - 1).cast("double").alias("label"),
        NW.probability_text(F.col("probability")).alias("probability"),
    )
    path = out_path or job_path(spark, "predictions", table_path(tables_dir, ARTIFACTS), model_id)
    return publish_and_read(out, path)


# Reference SQL (DuckDB dialect, tables as views by name).
CLASS_LABELS_SQL = """
SELECT model_id, CAST(generate_subscripts(label_values, 1) - 1 AS DOUBLE) AS label, unnest(label_values) AS stars
FROM model_artifacts"""


def forward_pass_sql(models: str, rows: str, cleaning: str = CLEANED_REVIEWS_SQL) -> str:
    """Reference SQL scoring cleaned reviews with stored networks, as joins.

    ``models`` filters ``model_artifacts``; ``rows`` filters the cleaned
    reviews, which ``cleaning`` defines. Every weight becomes a row ``links(model_id, k, i, o, w)`` (layer
    ``k`` input ``i`` to output ``o``) and every bias a row of ``biases``. The
    first layer joins a row's bucket counts x IDF with the links of layer 1;
    each later layer joins the sigmoid of the previous outputs with the next
    links, recursively. Defines ``scores(model_id, rid, review_id, split,
    stars, raw, probability, prediction, label_values)``.
    """
    return f"""
WITH RECURSIVE {cleaning},
models AS (
    SELECT model_id, num_features AS n, layers, label_values, idf, weights,
           list_transform(range(len(layers) - 1), lambda j: CAST(coalesce(list_sum(list_transform(range(j),
               lambda t: layers[t + 1] * layers[t + 2] + layers[t + 2])), 0) AS BIGINT)) AS offsets
    FROM model_artifacts WHERE {models}
),
model_layers AS (
    SELECT model_id, layers, weights, offsets, unnest(range(1, len(layers))) AS k FROM models
),
links AS (
    SELECT model_id, k, idx // layers[k + 1] AS i, idx % layers[k + 1] AS o, weights[offsets[k] + idx + 1] AS w
    FROM (SELECT *, unnest(range(layers[k] * layers[k + 1])) AS idx FROM model_layers)
),
biases AS (
    SELECT model_id, k, o, weights[offsets[k] + layers[k] * layers[k + 1] + o + 1] AS b
    FROM (SELECT *, unnest(range(layers[k + 1])) AS o FROM model_layers)
),
numbered AS (SELECT row_number() OVER () AS rid, review_id, split, stars, words FROM cleaned WHERE {rows}),
occurrences AS (SELECT rid, unnest(words) AS term FROM numbered),
terms AS (SELECT DISTINCT term FROM occurrences),
{TERM_HASHES_SQL},
entries AS (
    SELECT m.model_id, o.rid, ((h.signed_hash % m.n) + m.n) % m.n AS bucket, count(*) * m.idf[bucket + 1] AS x
    FROM occurrences o JOIN hashed h USING (term) CROSS JOIN models m
    GROUP BY m.model_id, o.rid, 3, m.idf
),
units(model_id, rid, k, unit, z) AS (
    SELECT e.model_id, e.rid, 2, l.o, sum(e.x * l.w) + any_value(b.b)
    FROM entries e
    JOIN links l ON l.model_id = e.model_id AND l.k = 1 AND l.i = e.bucket
    JOIN biases b ON b.model_id = e.model_id AND b.k = 1 AND b.o = l.o
    GROUP BY e.model_id, e.rid, l.o
    UNION ALL
    SELECT u.model_id, u.rid, u.k + 1, l.o,
           sum((CASE WHEN u.z < -700 THEN 0.0 ELSE 1.0 / (1.0 + exp(-u.z)) END) * l.w) + any_value(b.b)
    FROM units u
    JOIN links l ON l.model_id = u.model_id AND l.k = u.k AND l.i = u.unit
    JOIN biases b ON b.model_id = u.model_id AND b.k = u.k AND b.o = l.o
    GROUP BY u.model_id, u.rid, u.k, l.o
),
outputs AS (
    SELECT model_id, rid, raw,
           list_transform(raw, lambda v: exp(v - list_max(raw))
               / list_sum(list_transform(raw, lambda t: exp(t - list_max(raw))))) AS probability
    FROM (
        SELECT u.model_id, u.rid, list(u.z ORDER BY u.unit) AS raw
        FROM units u JOIN models m USING (model_id)
        WHERE u.k = len(m.layers)
        GROUP BY u.model_id, u.rid
    )
),
scores AS (
    SELECT o.model_id, o.rid, r.review_id, r.split, r.stars, o.raw, o.probability,
           CAST(list_position(o.probability, list_max(o.probability)) - 1 AS DOUBLE) AS prediction,
           m.label_values
    FROM outputs o JOIN numbered r USING (rid) JOIN models m USING (model_id)
)"""


_TEST_ROWS = "split = 'test'"
_KNOWN_STARS = "list_contains(label_values, stars)"
PREDICTIONS_SQL = (
    forward_pass_sql(f"model_id = '{EVALUATION_MODEL}'", _TEST_ROWS)
    + " SELECT review_id, raw, probability, prediction FROM scores"
)
ACCURACY_SQL = (
    forward_pass_sql(f"model_id = '{EVALUATION_MODEL}'", _TEST_ROWS)
    + f""" SELECT count(*) AS scored_rows,
       CASE WHEN count(*) = 0 THEN CAST('NaN' AS DOUBLE)
            ELSE avg(CASE WHEN label_values[CAST(prediction AS INTEGER) + 1] = stars THEN 1.0 ELSE 0.0 END) END
       AS accuracy
FROM scores WHERE {_KNOWN_STARS}"""
)
ACCURACY_PER_MODEL_SQL = (
    forward_pass_sql("true", _TEST_ROWS)
    + f""", per_model AS (
    SELECT model_id, count(*) FILTER (WHERE {_KNOWN_STARS}) AS scored_rows,
           count(*) FILTER (WHERE {_KNOWN_STARS} AND label_values[CAST(prediction AS INTEGER) + 1] = stars) AS hits
    FROM scores GROUP BY model_id
)
SELECT m.model_id, coalesce(p.scored_rows, 0) AS scored_rows,
       CASE WHEN coalesce(p.scored_rows, 0) = 0 THEN CAST('NaN' AS DOUBLE)
            ELSE CAST(p.hits AS DOUBLE) / p.scored_rows END AS accuracy
FROM models m LEFT JOIN per_model p USING (model_id)"""
)
CONFUSION_SQL = (
    forward_pass_sql(f"model_id = '{EVALUATION_MODEL}'", _TEST_ROWS)
    + f""" SELECT stars, label_values[CAST(prediction AS INTEGER) + 1] AS predicted_stars, count(*) AS rows
FROM scores WHERE {_KNOWN_STARS} GROUP BY 1, 2"""
)
SCORED_REVIEWS_SQL = (
    forward_pass_sql(f"model_id = '{SCORING_MODEL}'", "true")
    + """ SELECT review_id, split, stars, prediction, label_values[CAST(prediction AS INTEGER) + 1] AS predicted_stars,
       probability FROM scores"""
)
ACCURACY_PER_SPLIT_SQL = (
    forward_pass_sql(f"model_id = '{EVALUATION_MODEL}'", "true")
    + f""" SELECT split, count(*) AS scored_rows,
       avg(CASE WHEN label_values[CAST(prediction AS INTEGER) + 1] = stars THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scores WHERE {_KNOWN_STARS} GROUP BY split"""
)
