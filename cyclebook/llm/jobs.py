"""Jobs over a folder of document tables: each applies one operator to a whole table.

They read ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(text), ``conversations`` (conv_id, turn, role, text) or ``embeddings`` (vec_id, embedding).
Long texts appear in the results as digests, so that results stay small and comparable.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (exact_dedup, filter_audit, inner_product, language, near_dedup, packing, quality, resampling, sentencepiece_codec,
               sharding, toxicity)
from .common import remainder, stored, table, tokenizer_file

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
# Score from which a document counts as good, or as toxic.
DECISION = 0.3


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    model = tokenizer_file(PIECE_MODEL)
    return (table(spark, folder, "documents").select("doc_id", sentencepiece_codec.encode("text", model).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(sentencepiece_codec.decode("ids", model).cast("binary"), 256).alias("decoded_sha256")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good; a fifth of the documents is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.learn_quality(docs, labels.filter(remainder("doc_id", 5) != 0))
    return (docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(remainder("doc_id", 3) != 1))
    return (docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), model.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; a quarter of the documents is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(remainder("doc_id", 4) != 2))
    return (docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: at least 85 % of 3-word shingles in common."""
    return near_dedup.near_duplicate_groups(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those equal to it, white space aside."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five others with the largest inner product, on a grid of 1/256."""
    vectors = table(spark, folder, "embeddings").select("vec_id", inner_product.whole_numbers("embedding", 256).alias("vector"))
    return inner_product.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source, alone and together, in each order they can run in.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of the characters
    are capitals. D: holds any of ``#$%&*|``. E: a document with a smaller id has the same text.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    docs = (table(spark, folder, "documents")
            .select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words)
            .select("doc_id", "part", filter_audit.text_hash(F.col("text")).alias("hash"), (F.size("words") < 200).alias("short"),
                    (F.size(F.array_distinct("words")) * 100 < F.size("words") * 50).alias("repetitive"),
                    (capitals * 100 > F.length("text") * 2).alias("shouting"), F.col("text").rlike("[#$%&*|]").alias("signs")))
    labels = (table(spark, folder, "labels").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    docs = filter_audit.with_earlier_copy(stored(docs), "doc_id", "hash", "copy").join(labels, "doc_id", "left")
    failures = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "signs", "copy"))))
    return filter_audit.filter_interactions(docs, "part", failures, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents with 20 words or more, drawn to resemble the benchmark's texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size in bytes."""
    return (sharding.cut_into_shards(table(spark, folder, "documents"), 40)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
