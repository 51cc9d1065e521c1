"""Exact duplicates of documents, white space aside.

Rows are grouped by a 128-bit hash of their text without white space. The grouping moves
small rows only. Texts whose hash occurs more than once are then compared byte by byte:
all texts of a hash are the same exactly when the smallest equals the largest, which each
task finds out for its own rows before anything is moved. Hashes shared by different
texts are grouped again by the texts themselves.

Null counts as the empty text, and all empty texts are equal to each other. Rows with
the same id are members of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import drop_by_group, stored

WHITE_SPACE = " \t\n\v\f\r"
# Shares into which the texts of one hash are dealt for the comparison.
SALTS = 16


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def content_hash(sha256: Column) -> Column:
    """128 bits of a hexadecimal SHA-256."""
    return F.unhex(F.substring(sha256, 1, 32))


def _groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every row with the id that stays in its group and the group's size."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id"))
    groups = rows.groupBy(*keys).agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    # Stored apart from the grouping, so that the rows of a text with very many copies can be split.
    return (rows.join(stored(groups), keys, "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the row of its group that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of its text without white space).

    The row with the longest original text stays, of equals the one with the smallest id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n_chars"), without_white_space(text).alias("bare"))
             .withColumn("text_sha256", F.sha2("bare", 256)).withColumn("hash", hash_of(F.col("text_sha256"))))
    rows = stored(texts.drop("bare"))

    repeated = rows.groupBy("hash").count().filter("count > 1").select("hash")
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    span = [F.min("low").alias("low"), F.max("high").alias("high")]
    compared = (texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
                .join(salted, ["hash", "salt"]).select("hash", "salt", F.col("bare").alias("low"), F.col("bare").alias("high"))
                .groupBy("hash", "salt").agg(*span).groupBy("hash").agg(*span))
    collided = stored(compared.filter("low <> high").select("hash"))

    if collided.isEmpty():
        found = _groups(rows, ["hash"])
    else:
        by_text = texts.join(collided, "hash", "left_semi")
        found = _groups(rows.join(collided, "hash", "left_anti"), ["hash"]).unionByName(_groups(by_text, ["hash", "bare"]))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; ids may repeat."""
    return drop_by_group(docs, id_col, text_col, lambda rows, key: exact_groups(rows, key, text_col))
