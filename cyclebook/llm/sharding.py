"""Cutting documents into shards of nearly equal size.

Documents are ordered by a hash of their text, which mixes them and keeps copies together.
The order is made as in a sample sort. Keys are drawn in proportion to the size of their
documents, quantiles of the drawn keys cut the keys into ranges, and a range that got more
than its share, such as that of a text with very many copies, is subdivided row by row.
Each piece is then numbered on its own, and adding up the pieces before it gives every
document its place in the whole. Shards are cut where an equal part of the size is reached.

A document larger than a shard's part gets a shard to itself, and the others share the rest,
so no shard exceeds its part by more than one document. Shards may stay empty if there are
fewer documents than shards. Null counts as the empty text. Repeated rows are documents of
their own. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

# Ranges into which the keys are cut, and keys drawn for each of them.
RANGES = 128
DRAWN = 64
# From how many times its share on a range is subdivided.
OVERFULL = 1.5
# Most rows of a piece, which one task sorts.
PIECE_ROWS = 1_000_000


def _splitters(rows: DataFrame, total: int) -> list[int]:
    """Keys that cut the rows into ranges of about equal size. A key that fills several of them
    gets a range to itself."""
    chance = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / (1 << 30)
    draws = F.floor(F.col("size") * (RANGES * DRAWN / total) + chance).cast("int")
    drawn = rows.select("key", draws.alias("draws")).where("draws > 0").select(F.explode(F.array_repeat("key", F.col("draws"))).alias("key"))
    quantiles = F.percentile_approx("key", [i / RANGES for i in range(1, RANGES)], 100 * RANGES)
    keys = drawn.agg(quantiles).first()[0] or []
    return sorted({*keys, *(a - 1 for a, b in pairwise(keys) if a == b)})


def _own_shards(rows: DataFrame, total: int, shards: int) -> tuple[int, int]:
    """How many documents exceed the part that a shard would get of the others, and their size."""
    count = size = 0
    for row in rows.select("size").orderBy(F.desc("size")).limit(shards - 1).collect():
        if row["size"] * (shards - count) <= total - size:
            break
        count, size = count + 1, size + row["size"]
    return count, size


def cut_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (bytes of the text and ``overhead``), ``text_crc32``,
    ``shard`` (from 0) and ``slot``, its place there (from 0, without gaps)."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"), F.monotonically_increasing_id().alias("row")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    own, own_size = _own_shards(rows, total, shards)
    rest = total - own_size

    # Documents with shards of their own come first, as range -1.
    splitters = F.lit(_splitters(rows, max(total, 1))).cast("array<bigint>")
    below = F.size(F.filter(splitters, lambda s: s < F.col("key")))
    placed = rows.withColumn("range", F.when(F.col("size") * (shards - own) > rest, -1).otherwise(below))
    share = F.greatest(F.sum("size") * RANGES / max(total, 1), F.count("*") * RANGES / max(count, 1), F.count("*") / PIECE_ROWS)
    parts = F.when((F.col("range") < 0) | (share < OVERFULL), 1).otherwise(F.ceil(share))
    # At most one row a range.
    ranges = F.broadcast(placed.groupBy("range").agg(parts.cast("int").alias("parts")))
    placed = placed.join(ranges, "range").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))

    piece = Window.partitionBy("range", "part").orderBy("key", "doc_id", "row")
    numbered = stored(placed.select("doc_id", "size", "text_crc32", "range", "part", F.row_number().over(piece).alias("at"),
                                    F.sum("size").over(piece.rowsBetween(Window.unboundedPreceding, 0)).alias("through")))
    # One row a piece, however many documents it has.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (numbered.groupBy("range", "part").agg(F.max("at").alias("n"), F.max("through").alias("bytes"))
              .select("range", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                      F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before")))
    at = F.col("rows_before") + F.col("at") - 1
    # A document belongs where its middle lies.
    doubled = (F.col("bytes_before") + F.col("through") - own_size) * 2 - F.col("size")
    reached = F.call_function("div", doubled * (shards - own), F.lit(max(rest, 1) * 2))
    cut = (numbered.join(F.broadcast(pieces), ["range", "part"])
           .select("doc_id", "size", "text_crc32", F.when(F.col("range") < 0, at).otherwise(own + reached).cast("int").alias("shard"), at.alias("at")))
    starts = cut.groupBy("shard").agg(F.min("at").alias("start"))
    return (cut.join(F.broadcast(starts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("at") - F.col("start")).cast("long").alias("slot")))
