"""Operators that compare, count or mix the rows of a whole table."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import fingerprints, log_templates, mixing, shingle_join, token_rollups, vector_links
from starling.llm.components import connected_components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None, sources=None):
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in zip(
        ids or range(len(texts)), texts, sources or [None] * len(texts), strict=True)]
    return spark.createDataFrame(rows, COLUMNS)


def components(nodes, links):
    """The smallest node of each node's component, by repeated search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        waiting = [] if node in found else [node]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = node
                waiting.extend(near[at])
    return found


def test_connected_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    links += [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    expected = components({n for a, b in links if a != b for n in (a, b)}, links)
    assert {r["node"]: r["component"] for r in found.collect()} == expected


def edited_texts(draw):
    """Texts with groups of near copies, a passage that many share, copies, and texts of few words or none."""
    words = [f"w{i}" for i in range(3000)]
    passage = draw.choices(words, k=30)
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([12, 60, 250]))
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=40) + passage) for _ in range(20)]
    return texts + ["", None, "  ", "one", "ONE", "one two", "one\ttwo", "one two three four"]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 4)  # groups are split into blocks
    texts = edited_texts(random.Random(size))
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    rows = shingle_join.near_duplicates(documents(spark, texts), size=size, percent=percent).collect()
    expected = components(sets, links)
    assert len(set(expected.values())) < len(texts) - 10
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), expected[i]) for i in sets}


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ["a b c d e f"] * 3 + ["x y z"], [4, None, 2, 2]).withColumn("component_id", F.lit(0))
    rows = sorted(map(tuple, shingle_join.near_duplicates(docs).collect()), key=str)
    assert rows == [(2, 1, 2), (2, 2, 2), (4, 2, 2), (None, 2, None)]
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_are_reduced(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (None, f"{two} end"), (5, three), (7, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in shingle_join.keep_one_of_each(docs).collect()]
    assert len(kept) == 3 and {(5, one), (5, three)} < set(kept)
    assert any(i is None and text.startswith(two) for i, text in kept)


def test_near_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_VALUES", 320)
    monkeypatch.setattr(vector_links, "LEAF_ROWS", 8)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] * (1 + i % 3) + draw.normal(0, 0.25, 8)).tolist() for i in range(150)]
    vectors += vectors[:20] + [[2 * x for x in vectors[0]]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    expected = components(range(len(vectors)), zip(*np.nonzero(near), strict=True))
    odd = [None, [0.0] * 8, [1.0] * 7 + [float("nan")], [1.0] * 7 + [None], [float("inf")] * 8, [1.0], []]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = {r["vec_id"]: tuple(r)[1:] for r in vector_links.near_vectors(table).collect()}
    assert len(rows) == len(vectors) + len(odd)
    for i in rows:
        links, component = (int(near[i].sum()), expected[i]) if i < len(vectors) else (0, i)
        assert rows[i] == (links, component, component == i)
    assert vector_links.near_vectors(table.limit(0)).count() == 0


def test_vectors_link_within_their_length(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [1.0, 0.0, 0.0], [0.9, 0.0, 0.1], [0.0, 1.0], [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = sorted(tuple(r)[:3] for r in vector_links.near_vectors(table).collect())
    assert rows == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2), (4, 0, 4), (5, 0, 5)]


def test_recurring_lines_stay_once(spark):
    own = [f"The {w} of this document is about {w} and {w} only" for w in "abcdefghijkl"]
    texts = [f"{line}\nPage {i} of 12 in the printed report\nWritten by author {chr(97 + i)} for the yearly report on trade\nyes"
             for i, line in enumerate(own)]
    rows = log_templates.drop_recurring_lines(documents(spark, [*texts, None, ""])).orderBy("doc_id").collect()
    assert rows[0]["text"] == texts[0]
    for row, line in zip(rows[1:12], own[1:], strict=True):
        assert row["text"] == line and row["lines_dropped"] == 3
    assert [r["text"] for r in rows[12:]] == [None, ""]
    assert kept_texts(spark, texts[:9]) == [texts[0], *(text.removesuffix("\nyes") for text in texts[1:9])]
    assert log_templates.drop_recurring_lines(documents(spark, ["a"]).limit(0)).count() == 0


def kept_texts(spark, texts):
    kept = log_templates.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id")
    return [row["text"] for row in kept.collect()]


def test_passages_of_two_documents_stay_once(spark):
    passage = " ".join(f"word{i} and" for i in range(30))
    assert kept_texts(spark, [f"own {w} text here\n{passage}" for w in "abc"]) == [
        f"own a text here\n{passage}", "own b text here", "own c text here"]


@pytest.mark.parametrize("n", [500, 5000])
def test_varying_words_stay_variable_at_every_size(spark, n):
    values = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    texts = [f"We are glad that {values[i % 100]} has come to {values[(i + i // 100) % 100]} with our ferry"
             for i in range(n)]
    assert [i for i, text in enumerate(kept_texts(spark, texts)) if text] == [0]


def test_different_short_lines_stay(spark):
    texts = [f"{i} {i * 7} {i * 9}\nI went to {w}\nI would like to see {w}" for i, w in enumerate("abcdefghijklmnop")]
    assert kept_texts(spark, texts) == texts


def test_short_lines_recur_by_their_exact_words(spark):
    assert kept_texts(spark, ["Yes.\n\nPage 1", " Yes. \n\nPage 2", "Yes\n\nPage  1"]) == [
        "Yes.\n\nPage 1", "\nPage 2", "Yes\n"]


def targets(sizes, weights, share, most):
    """Share by weight, stop at the limit, and share the excess again until none is above."""
    left, words, out = list(range(len(sizes))), share * sum(sizes), {}
    while left:
        part = words / sum(weights[i % len(weights)] for i in left)
        full = [i for i in left if part * weights[i % len(weights)] > most * sizes[i]]
        if not full:
            return out | {i: part * weights[i % len(weights)] for i in left}
        for i in full:
            out[i] = most * sizes[i]
            words -= out[i]
            left.remove(i)
    return out


def test_mix_reaches_its_targets(spark):
    draw = random.Random(9)
    names = ["a", "b", "c", "d", "é", None]
    sources = [draw.choices(names, [30, 8, 4, 2, 1, 3])[0] for _ in range(4000)]
    texts = [" ".join("w" * draw.randrange(1, 60)) for _ in sources]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mixed(docs).collect()
    sizes = [sum(len(t.split()) for t, s in zip(texts, sources, strict=True) if s == name) for name in names]
    expected = targets(sizes, mixing.WEIGHTS, mixing.TOTAL_SHARE, mixing.MOST_COPIES)
    assert len(rows) == len(texts)
    for i, name in enumerate(names):
        own = [r for r in rows if r["source"] == name]
        assert own[0]["source_size"] == sizes[i]
        assert own[0]["target"] == pytest.approx(expected[i])
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(expected[i], abs=60)
        assert max(r["copies"] for r in own) <= 2
    assert sorted(r["copies"] for r in mixing.mixed(docs).collect()) == sorted(r["copies"] for r in rows)
    assert mixing.repeat_by_mix(docs.withColumn("size", F.lit("x"))).where("size = 'x'").count() == sum(
        r["copies"] for r in rows)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_unequal_inclusion(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).alias("size"),
                                      F.when(F.col("id") % 2 == 0, 0.2).otherwise(1.6).alias("expected"))
    found = {r["odd"]: r["mean"] for r in mixing.add_copies(docs, "expected", "size").groupBy(
        (F.col("doc_id") % 2).alias("odd")).agg(F.avg("copies").alias("mean")).collect()}
    assert found[0] == pytest.approx(0.2, abs=0.02) and found[1] == pytest.approx(1.6, abs=0.02)


def test_token_totals_follow_changes(spark, scratch):
    words = F.size(F.split("text", " ")).cast("long")
    first = documents(spark, ["a b", "c", "d e f", None, "g"], sources=["x", "x", "y", "y", None])
    later = documents(spark, ["a b", "c c c", None, "g", "g"], ids=[0, 1, 3, 4, 9], sources=["x", "x", "y", None, None])
    rollup = token_rollups.TokenRollup(spark, scratch)

    def count(text):
        return F.coalesce(F.when(text.isNotNull(), words), F.lit(0).cast("long"))

    for docs in (first, first, later, later, first):
        rollup.follow(docs, "words", count)
        expected = docs.groupBy("source", "lang").agg(F.count("*"), F.sum(count(F.col("text"))))
        assert sorted(map(str, rollup.totals().drop("tokenizer").toPandas().to_numpy().tolist())) == sorted(
            map(str, expected.toPandas().to_numpy().tolist()))
    before = rollup.totals().collect()
    rollup.commit("00000000", rollup.documents())
    assert sorted(map(str, rollup.totals().collect())) == sorted(map(str, before))


def test_fingerprints(spark):
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdé", k=5)) for _ in range(draw.randrange(200, 600))) for _ in range(30)]
    texts = [t.replace("a ", "\n", draw.randrange(9)) for t in texts] + ["", None, texts[0]]
    docs = documents(spark, texts).withColumn("text", F.coalesce("text", F.lit("")))
    prints = [r["f"] for r in docs.withColumn("f", fingerprints.fingerprint("text")).orderBy("doc_id").collect()]
    assert prints[0] == prints[-1] and prints[30] == prints[31] and len(set(prints)) == len(texts) - 2
    assert fingerprints.likeness(prints[0], prints[1]) < 0.05
    import pyarrow as pa

    cut = texts[2][: len(texts[2]) * 2 // 3] + texts[3][: len(texts[2]) // 3]
    (edited,) = fingerprints.fingerprints(pa.array([cut]))
    assert 0.5 < fingerprints.likeness(prints[2], edited) < 0.8
    lines = ["one line of text", "another line of it", "a third one", "and the last"]
    whole, changed = fingerprints.fingerprints(pa.array(["\n".join(lines), "\n".join([*lines[:2], "edited", lines[3]])]))
    assert fingerprints.edited_paragraphs(whole, changed) == [2]


def test_fingerprints_do_not_depend_on_neighbours():
    import pyarrow as pa

    texts = [text for i in range(60) for text in (f"neighbour {i}", " \t the same text")]
    assert len(set(fingerprints.fingerprints(pa.array(texts))[1::2])) == 1


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count()
    assert corpus_pipeline.run(spark, sf0001).where("n_tokens = size(ids)").count() > 150


def test_a_stopped_pipeline_goes_on_from_its_last_stage(spark, sf0001, monkeypatch):
    done = []

    def stage(name, fails=()):
        def run(spark, docs, tables_dir):
            done.append(name)
            if done.count(name) in fails:
                raise RuntimeError("stopped for this test")
            return docs.limit(5)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("made up one", stage("a")), ("made up two", stage("b", fails=[1]))])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf0001)
    assert corpus_pipeline.run(spark, sf0001).count() == 5 and done == ["a", "b", "b"]
    corpus_pipeline.run(spark, sf0001)
    assert done == ["a", "b", "b", "a", "b"]


def test_pipeline_of_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, name
