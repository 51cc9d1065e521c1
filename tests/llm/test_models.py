"""Learned models: accuracy on rows held out from learning, and their odd cases.

The texts are made up for these tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclebook.llm import language, quality, toxicity
from cyclebook.llm.common import bounded_sample
from cyclebook.llm.statistics import document_statistics

WORDS = {"aa": "the and with this that thing would there which".split(), "bb": "der und nicht eine schön über für zwischen auch".split(),
         "cc": "это не было который тогда чтобы привет когда меня".split()}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(5), []
    for i in range(900):
        lang = ("aa", "bb", "cc")[i % 3]
        words = [rng.choice(WORDS[lang]) for _ in range(rng.randrange(20, 80))]
        good, toxic = int(rng.random() < 0.7), int(rng.random() < 0.3)
        if not good:
            words = [w + rng.choice(["###", "%%%"]) for w in words]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["slurword", "cursedly"])
        rows.append((i, " ".join(words), lang, good, toxic, "clash"))
    rows += [(900, None, "aa", 1, 0, ""), (901, "", None, 0, 0, ""), (902, "12 345 !!", "aa", None, None, ""), (903, "x" * 40_000, None, None, None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int, score string").repartition(4).cache()


def accuracy(found, label):
    rows = [(r[label], r.score >= 0.5) for r in found.filter("doc_id % 4 = 0 and doc_id < 900").collect()]
    return np.mean([bool(a) == b for a, b in rows])


def test_languages(docs):
    model = language.learn_languages(docs.filter("doc_id % 4 <> 0"))
    got = {r.doc_id: r for r in docs.select("doc_id", F.col("lang").alias("is"), model.predict("text").alias("p")).select("doc_id", "is", "p.*").collect()}
    assert np.mean([got[i].lang == got[i]["is"] for i in range(0, 900, 4)]) > 0.98
    assert all((got[i].lang, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_profiles_follow_their_definition():
    vectors = language._letters(256, 3)
    symbols = language._symbol_of()
    total = np.zeros(256)
    text = "  héllo w "
    for i in range(1, len(text) - 1):
        if text[i].isalpha():
            a, b, c = (symbols[ord(x)] for x in text[i - 1:i + 2])
            total += vectors[0][a].astype(int) * vectors[1][b] * vectors[2][c]
    np.testing.assert_allclose(language.profiles(["héllo w", "?"], 256, 3), [total / np.linalg.norm(total), np.zeros(256)], atol=1e-5)


def test_languages_without_known_texts(docs):
    model = language.learn_languages(docs.limit(0))
    assert {tuple(r.p) for r in docs.select(model.predict("text").alias("p")).collect()} == {("und", 0.0)}


def test_quality(docs):
    model = quality.learn_quality(docs, docs.filter("doc_id % 4 <> 0").select("doc_id", "quality"))
    scored = docs.select("doc_id", "quality", model.score("text").alias("score"))
    assert accuracy(scored, "quality") > 0.95
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_quality_collects_as_much_from_many_tasks_as_from_one(docs, monkeypatch):
    frame, collected = type(docs), []

    def noted(df, run=frame.collect):
        rows = run(df)
        collected.append(sum(len(value) for row in rows for value in row if isinstance(value, bytes | bytearray)))
        return rows
    monkeypatch.setattr(frame, "collect", noted)
    stored = quality.stored
    models = []
    for tasks in (1, 8):
        monkeypatch.setattr(quality, "stored", lambda df, tasks=tasks: stored(df.repartition(tasks, "id")))
        models.append(quality.learn_quality(docs, docs.select("doc_id", "quality"), n_features=40))
    size = 40 + len(quality.NAMES) + 1
    assert [n for n in collected if n] == [8 * size * (size + 1)] * 2
    np.testing.assert_allclose(models[0].weights, models[1].weights, rtol=1e-4, atol=1e-6)


def test_toxicity(docs):
    model = toxicity.learn_toxicity(docs, docs.filter("doc_id % 4 <> 0").select("doc_id", "toxic"))
    scored = docs.select("doc_id", "toxic", model.score("text").alias("score"))
    assert accuracy(scored, "toxic") > 0.95
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert len(model.weights) < 5_000


@pytest.mark.parametrize(("learn", "label"), [(quality.learn_quality, "quality"), (toxicity.learn_toxicity, "toxic")])
def test_one_or_no_label(docs, learn, label):
    none = learn(docs, docs.select("doc_id", label).limit(0))
    assert {r.s for r in docs.select(none.score("text").alias("s")).collect()} == {0.5}
    same = learn(docs, docs.select("doc_id", F.lit(1).alias(label)))
    assert min(r.s for r in docs.select(same.score("text").alias("s")).collect()) > 0.5
    assert docs.limit(0).select(same.score("text")).count() == 0


def test_isotonic_fit():
    knots, values = quality.isotonic(np.array([1.0, 2, 3, 4]), np.array([0, 1, 0, 1]))
    assert knots.tolist() == [1, 1, 2, 3, 4, 4] and values.tolist() == [0, 0, 0.5, 0.5, 1, 1]


def test_sample_is_bounded_and_repeatable(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    first = {r.doc_id for r in bounded_sample(ids, "doc_id", 2_000).collect()}
    assert 1_700 < len(first) < 2_300
    assert first == {r.doc_id for r in bounded_sample(ids.repartition(7), "doc_id", 2_000).collect()}
    assert bounded_sample(ids, "doc_id", 30_000).count() == 20_000


def test_every_known_text_counts(spark):
    """More texts than one would look at by hand, and a few lengths and languages that occur once."""
    rare = [(30_000 + i, "the and with " * (1 << i), f"rare{i}", i % 2) for i in range(10)]
    docs = (spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("which").alias("text"), F.lit("aa").alias("lang"), (F.col("id") % 2).alias("quality"))
            .union(spark.createDataFrame(rare, "doc_id long, text string, lang string, quality long")))
    model = language.learn_languages(docs)
    assert set(model.languages) == {"aa", *(r[2] for r in rare)}
    found = docs.filter("doc_id >= 30000").select(language.least_score(model, docs).alias("least"), model.predict("text").alias("p")).collect()
    assert [r.least for r in found] == pytest.approx([0.9 * r.p.score for r in found], abs=1e-3)
    mean = (30_000 * np.array(document_statistics("which")) + sum(np.array(document_statistics(r[1])) for r in rare)) / 30_010
    np.testing.assert_allclose(quality.learn_quality(docs, docs.select("doc_id", "quality")).mean, mean)
