import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.functions import text as T
from starling.operators import cleaning as C
from starling.plans import text as plans
from starling.sources.tables import read_stop_words
from oracle import assert_matches_sql

# Hand-made review bodies covering each cleaning rule, with the expected
# cleaned text by default and when 'not' is spared (None: row dropped).
CASES = [
    ("I don't like it at all!", "like", "not like"),
    ("Can't open, won't close", "ca open wo close", "ca not open wo not close"),
    ("It didn't.", None, None),
    ("DON'T BUY", "buy", "buy"),
    ("doesn’t fit", "fit", "fit"),
    ("Café 5/5\tgood\n\nvalue", "caf good value", "caf good value"),
    ("12345 !!!", None, None),
    ("the theme is another", "theme another", "theme another"),
    ("Would buy, could not resist", "would buy could resist", "would buy could not resist"),
    ("good good bad", "good good bad", "good good bad"),
    ("  Tabs\tand   spaces  ", "tabs spaces", "tabs spaces"),
    ("emoji 👍 and 中文 text", "emoji text", "emoji text"),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def stop_words(spark, sf001):
    return read_stop_words(spark, sf001)


def _cases_frame(spark, language="en"):
    rows = [(str(i), body, language, "train", "5") for i, (body, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "review_id string, review_body string, language string, split string, stars string")


def test_stop_list_keeps_only_matchable_entries(stop_words):
    assert "not" in stop_words and "the" in stop_words
    assert all(w.isalpha() and w.islower() and w.isascii() for w in stop_words)
    assert "The" not in stop_words and "very " not in stop_words and "don't" not in stop_words
    assert len(stop_words) == len(set(stop_words))


@pytest.mark.parametrize("keep_not", [False, True])
def test_clean_reviews_on_hand_made_cases(spark, stop_words, keep_not):
    words = [w for w in stop_words if not (keep_not and w == "not")]
    out = C.clean_reviews(_cases_frame(spark), words).select("review_id", C.FEATURE_TEXT).collect()
    got = {r.review_id: r.feat_review_body for r in out}
    want = {str(i): (kept if keep_not else default) for i, (_, default, kept) in enumerate(CASES)}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_step_columns_compose_to_fused_cleaning(spark, stop_words):
    steps = C.cleaning_step_columns(F.col("review_body"), stop_words)
    df = _cases_frame(spark).select(
        steps["trim_text"].alias("steps"), T.join_words(T.clean_tokens("review_body", stop_words)).alias("fused")
    )
    for row in df.collect():
        assert row.steps == row.fused


def test_individual_steps(spark, stop_words):
    df = spark.createDataFrame([("Café 5/5 don't N'T the theme",)], "t string")
    steps = C.cleaning_step_columns(F.col("t"), stop_words)
    row = df.select(*[c.alias(n) for n, c in steps.items()]).first()
    assert row.expand_negation == "Café 5/5 do not N'T the theme"
    assert row.letters_only == "Caf      do not N T the theme"
    assert len(row.letters_only) == len("Café 5/5 do not N'T the theme")
    assert row.lowercase == row.letters_only.lower()
    assert row.remove_stop_words == "caf        n   theme"
    assert row.collapse_whitespace == "caf n theme"
    assert row.trim_text == "caf n theme"


def test_language_filter_is_exact(spark, stop_words):
    rows = [("1", "good", "en"), ("2", "good", "EN"), ("3", "good", "en "), ("4", "good", None), ("5", "good", "de")]
    df = spark.createDataFrame(rows, "review_id string, review_body string, language string")
    assert [r.review_id for r in C.clean_reviews(df, stop_words).collect()] == ["1"]
    reasons = {r.review_id: r.reason for r in C.rejected_reviews(df, stop_words).collect()}
    assert reasons == {"2": "not_english", "3": "not_english", "4": "not_english", "5": "not_english"}


def test_rejected_and_kept_cover_the_input(spark, stop_words):
    df = _cases_frame(spark).union(_cases_frame(spark, "de"))
    kept = C.clean_reviews(df, stop_words).count()
    rejected = C.rejected_reviews(df, stop_words)
    assert kept + rejected.count() == df.count()
    first = {r.review_id: r.reason for r in rejected.where("language = 'en'").collect()}
    assert first["13"] == "null_body" and first["2"] == "empty_after_cleaning"


def test_concat_title_body(spark):
    rows = [("a", "b"), (None, "b"), ("a", None), (None, None), ("", "b")]
    df = spark.createDataFrame(rows, "title string, body string")
    out = [r[0] for r in df.select(T.concat_title_body(F.col("title"), F.col("body"))).collect()]
    assert out == ["a b", "b", "a", None, " b"]


def test_cleaning_is_a_single_expression_without_python(spark, sf001):
    df = plans.clean_text(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("regexp_replace") == 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(list("ab tNn'T.\t\nxyzé") + ["the ", "not ", "n't ", "don't ", "theme"]), max_size=20).map("".join))
def test_cleaning_properties(spark_for_properties, text):
    spark, words = spark_for_properties
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        T.join_words(T.clean_tokens("t", words)).alias("once"),
        T.clean_text(F.col("t"), words).alias("steps"),
    ).first()
    assert row.once == row.steps
    assert set(row.once) <= set("abcdefghijklmnopqrstuvwxyz ")
    assert "  " not in row.once and row.once == row.once.strip()
    again = spark.createDataFrame([(row.once,)], "t string").select(T.join_words(T.clean_tokens("t", words))).first()[0]
    assert again == row.once
    assert not set(row.once.split()) & set(words)


@pytest.fixture(scope="module")
def spark_for_properties(spark, stop_words):
    return spark, stop_words


ORACLES = [
    (plans.clean_text, plans.CLEANED_TEXT_SQL),
    (plans.clean_text_keep_not, plans.CLEANED_TEXT_KEEPING_NOT_SQL),
    (plans.expand_negation, plans.NEGATION_EXPANDED_SQL),
    (plans.letters_only, plans.LETTERS_ONLY_SQL),
    (plans.lowercase, plans.LOWER_CASED_SQL),
    (plans.remove_stop_words, plans.STOP_WORDS_REMOVED_SQL),
    (plans.collapse_whitespace, plans.WHITESPACE_COLLAPSED_SQL),
    (plans.trim_text, plans.TRIMMED_TEXT_SQL),
    (plans.concat_title_body, plans.TITLE_AND_BODY_SQL),
    (plans.filter_nonempty_text, plans.NONEMPTY_TEXT_SQL),
    (plans.filter_language, plans.ENGLISH_REVIEWS_SQL),
    (plans.rejected_reviews, plans.REJECTED_REVIEWS_SQL),
    (plans.tokenize, plans.REVIEW_WORDS_SQL),
    (plans.token_count, plans.WORD_COUNTS_SQL),
    (plans.project_columns, plans.TEXT_AND_LABEL_SQL),
    (plans.count_rows, plans.ROWS_PER_SPLIT_SQL),
    (plans.union_splits, plans.TRAIN_AND_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_text_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_text_jobs_match_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_union_of_split_frames_keeps_duplicates(spark):
    from starling.operators import dataset as D
    train = spark.createDataFrame([("a", "5"), ("a", "5")], "review_id string, stars string")
    test = spark.createDataFrame([("5", "a")], "stars string, review_id string")
    rows = sorted(tuple(r) for r in D.stack_tagged({"train": train, "test": test}).collect())
    assert rows == [("a", "5", "test"), ("a", "5", "train"), ("a", "5", "train")]


def test_built_in_stop_list_covers_the_table(spark, sf001, scratch):
    table = set(read_stop_words(spark, sf001))
    built_in = set(read_stop_words(spark, scratch))
    assert table <= built_in and len(built_in) == len(T.DEFAULT_ENGLISH_STOP_WORDS) == 153
