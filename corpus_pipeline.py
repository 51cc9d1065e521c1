"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those it keeps,
with the same columns; the last one returns the packed pieces. Every result is written as
Parquet and read again, so a stage that fails can be repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm import exact_dedup, language, near_dedup, packing, quality
from cyclebook.llm.common import shared_path, table, tokenizer_file
from cyclebook.llm.jobs import DECISION, WORD_TOKENIZER

# Most documents in a training sequence.
SEQUENCE_DOCUMENTS = 64


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good; it learns from the table ``labels``."""
    model = quality.learn_quality(docs, table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= DECISION)


def documents_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the documents name: as much like
    it as nearly all documents of that length with a named language are."""
    model = language.learn_languages(docs)
    found = model.predict("text")
    return docs.filter((found["lang"] != language.UNKNOWN) & (found["score"] >= language.least_score(model, docs)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of the documents that are equal, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by runs of five words and a similarity of 0.8."""
    return near_dedup.drop_near_duplicates(docs, params=near_dedup.NearDuplicates(words=5, percent=80, rows=6))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, which mix a bounded number of documents."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER), max_documents=SEQUENCE_DOCUMENTS)


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_a_language),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
