"""Operators that work on one text at a time: pieces, personal data, quality, toxicity."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starling.llm import personal_data, pieces, quality, toxicity

# Made up for the tests: texts with blanks, markers, odd characters and no words at all.
ODD_TEXTS = ["", " ", "a  b", " a", "a ", "a▁b ▁", "\n\n x", "\0 x", "é 😀  ①", "x" * 5000, "one\ttwo\r\nthree", None]


def documents(spark, texts):
    """A table with repeated rows and a column whose name an operator might use."""
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(0, texts[0], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int")


@pytest.fixture(scope="module")
def processor():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, processor):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice(" ab▁\t\n.é😀ก-　") for _ in range(draw.randint(0, 40))) for _ in range(300)]
    rows = pieces.encode(documents(spark, texts), pieces.read_model()).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = processor.encode(row["text"] or "", add_eos=True)
        assert row["pieces"]["ids"] == ids
        assert row["pieces"]["decoded"] == processor.decode(ids)
        assert row["score"] == 1


def test_encoded_documents_digest_the_ids_and_the_text(spark, processor, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = pieces.encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = processor.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(processor.decode(ids).encode()).hexdigest()


BASE = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")),
    ("ip", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")),
    ("card", re.compile(r"[0-9]([\x20-]?[0-9])+")),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
]


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def base_spans(text):
    """The plain patterns, one match at a time."""
    found = []
    for order, (kind, pattern) in enumerate(BASE):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


# Made up for the test; the numbers only pass the checksums.
PERSONAL = [
    "écrire à a.b@c.de_x@y.org, z@@q.com et 😀 k@l", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "4111 1111 1111 1111",
    "+1 (269) 555-3296 4111111111111111", "+49 30 1234567 call 555-123-4567", "DE89 3704 0044 0532 0130 00", "+1+22",
    "a@b." * 300, "7" * 3000, "-" * 3000 + "@", "", None,
]


def test_personal_data_keeps_all_base_spans(spark):
    draw = random.Random(4)
    texts = PERSONAL + ["".join(draw.choice("a1@.+ -(5_é4") for _ in range(60)) for _ in range(500)]
    for row in personal_data.find_personal_data(documents(spark, texts)).collect():
        spans = [f"{s['kind']}:{s['start']}:{s['end']}" for s in row["personal_data"] if s["base"]]
        assert spans == base_spans(row["text"] or ""), row["text"]


def test_personal_data_adds_confirmed_spans(spark):
    found = personal_data.find_personal_data(documents(spark, PERSONAL)).orderBy("doc_id").collect()
    more = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["personal_data"] if not s["base"]]
            for r in found}
    assert more[3] == [("phone", "+1 (269) 555-3296"), ("card", "4111111111111111")]
    assert more[4] == [("phone", "555-123-4567")]
    assert more[5] == [("iban", "DE89 3704 0044 0532 0130 00")]


def test_account_numbers_end_before_the_next_word(spark):
    # Example numbers from the format's documentation, in sentences made up for the test.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    texts = [f"{number} {after}" for number in numbers for after in ("BIC COBADEFFXXX", "EUR 500", "today")]
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    for row in found:
        spans = [row["text"][s["start"] : s["end"]] for s in row["personal_data"] if s["kind"] == "iban"]
        assert spans == [next(n for n in numbers if row["text"].startswith(n))]


def held_out_scores(scored, tables_dir, spark, label):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.col(label).isNotNull())
    rows = scored.where("held_out").join(labels, "doc_id").select("score", label).toPandas()
    return rows["score"].to_numpy(), rows[label].to_numpy() == 1


def separation(scores, positive):
    return (scores[positive][:, None] > scores[~positive][None, :]).mean()


@pytest.fixture(scope="module")
def sf01():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.mark.parametrize("module, label, least", [(quality, "quality", 0.98), (toxicity, "toxic", 0.9)])
def test_classifiers_tell_held_out_documents_apart(spark, sf01, module, label, least):
    scored = module.scored_documents(spark, sf01).cache()
    assert scored.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert separation(*held_out_scores(scored, sf01, spark, label)) > least


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_score_each_text_by_itself(spark, module):
    texts = ["good words here", "bad!! words!!", "more good words", "so bad!! again"] * 5
    model = module.fit(pa.array(texts), np.array([1.0, 0.0, 1.0, 0.0] * 5))
    rows = module.score(documents(spark, ODD_TEXTS), model, output="score").collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    alone = {t: module.score(documents(spark, [t]), model, output="score").first()["score"] for t in ODD_TEXTS[:4]}
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(abs(r["score"] - alone[r["text"]]) < 1e-6 for r in rows if r["text"] in alone)


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_without_labels_or_rows(spark, module, label):
    docs = documents(spark, ["some text"])
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    model = module.fit_on_labels(docs, labels)
    assert module.score(docs, model, output="p").count() == 2
    assert module.score(docs.limit(0), model, output="p").count() == 0


def test_many_numbers_take_time_in_proportion(spark):
    def seconds(n):
        # Numbers made up for this test; none passes a checksum.
        text = "1234 5678 9012 3456, " * n
        table = spark.createDataFrame([(text,)], "text string")
        start = time.perf_counter()
        assert personal_data.find_personal_data(table).select("personal_data").first()[0] == []
        return time.perf_counter() - start

    seconds(10)
    assert seconds(20_000) < 4 * seconds(10_000) + 1
