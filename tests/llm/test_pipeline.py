"""Stages of the document pipeline. The documents are made up for these tests."""

import random

import pytest

import corpus_pipeline
from tests.llm.tables import write_tables

ENGLISH = "the people of this town have always known that water comes down from the hills in spring and goes on to the sea".split()
GERMAN = "die leute in dieser stadt wissen seit jeher dass das wasser im frühling von den hügeln kommt und weiter zum meer fließt".split()
# The first article of the declaration of human rights.
OTHERS = [
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
]


def test_only_documents_in_a_named_language_stay(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices((ENGLISH, GERMAN)[i % 2], k=rng.choice([2, 8, 20, 60]))), ("en", "de")[i % 2]) for i in range(400)]
    rows += [(1000 + i, text, None) for i, text in enumerate([*OTHERS, "123 456", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.documents_in_a_language(spark, docs, "").collect()} == set(range(400))


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_documents, corpus_pipeline.dissimilar_documents])
def test_repeated_rows_and_ids(spark, stage):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abc")
    rows = [(1, a, 0), (2, a, 0), (2, b, 0), (3, c, 0), (3, c, 0), (None, b + " ", 0), (4, "d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone int").repartition(3)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text.strip() for r in kept.collect()) == [a, b, c, "d"]


def test_sequences_mix_a_bounded_number_of_documents(spark):
    docs = spark.createDataFrame([(i, "word") for i in range(200)], "doc_id long, text string")
    sizes = [r["count"] for r in corpus_pipeline.packed_sequences(spark, docs, "").groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 200 and max(sizes) <= 64


@pytest.mark.parametrize("stage", [corpus_pipeline.documents_in_a_language, corpus_pipeline.packed_sequences])
def test_no_step_reads_a_text_twice(spark, monkeypatch, stage):
    frame, plans = type(spark.range(0)), []
    for name in ("collect", "checkpoint"):
        def noted(df, *args, run=getattr(frame, name), **options):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return run(df, *args, **options)
        monkeypatch.setattr(frame, name, noted)
    docs = spark.createDataFrame([(i, " ".join(ENGLISH[i % 9:]), "en") for i in range(20)], "doc_id long, text string, lang string")
    assert stage(spark, docs, "").count() == 20
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_all_stages_together(spark, tmp_path):
    rng = random.Random(8)
    good = {i: " ".join(rng.choices((ENGLISH, GERMAN)[i % 2], k=60)).capitalize() + "." for i in range(60)}
    junk = {i: "$$ 1 %% 22 ## " * rng.randrange(5, 30) for i in range(100, 160)}
    copies = {200: good[4] + "  ", 201: good[7] + " und", 202: None}
    documents = [(i, text, ("en", "de")[i % 2]) for i, text in (good | junk | copies).items()]
    labels = [(i, int(i in good), 0) for i in (*good, *junk)]
    folder = write_tables(spark, tmp_path, documents=(documents, "doc_id long, text string, lang string"),
                          labels=(labels, "doc_id long, quality int, toxic int"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = [p.doc_id for p in pieces]
    # The exact copy with more characters stays, and of near copies the one with the smaller id.
    assert sorted(kept) == sorted({*good, 200} - {4})
    assert max(p.offset + p.length for p in pieces) <= 4096
