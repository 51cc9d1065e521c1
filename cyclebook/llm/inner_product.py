"""Exact search for the largest inner products.

Vectors are put into blocks by falling length. The block of the longest vectors gives each
query a first set of results and with it a floor that further results must reach. By
Cauchy-Schwarz an inner product is at most the product of the lengths, so a query visits
only blocks whose longest vector can still reach its floor. Within a block, vectors and
queries are rotated onto the principal axes of the data; partial sums over the leading
axes plus the product of the remaining lengths discard most vectors, and the rest get
their exact product.

Vectors are arrays of whole numbers; missing trailing components count as 0. Null vectors
and those with null or non-finite components take no part. Equal vectors are results of their
own, and equal scores go to the smaller id. Ids must not repeat. Without vectors or queries
there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import numbered, stored

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
# Vectors looked at between two updates of the floors.
STRIDE = 1_024
# Steps to each doubling of length by which queries find the blocks to visit.
LEVELS = 32
HITS = "query_id long, vec_id long, score long"


def whole_numbers(vector: str | Column, factor: int) -> Column:
    """floor(factor * x) for each component x, taken as double; null if one isn't finite."""
    col = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(col, lambda x: F.floor(F.lit(float(factor)) * x.cast("double"))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of all vectors, from sums of outer products made by each task."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            total += rows.T @ rows
        yield pd.DataFrame({"i": range(width), "row": list(total)})

    parts = vectors.select("vector").mapInPandas(summed, "i int, row array<double>")
    total = np.zeros((width, width))
    for r in parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        total[r.i, r.j] = r.x
    return np.linalg.eigh(total)[1][:, ::-1]


def _level(length: Column) -> Column:
    """Lengths on a scale of ``LEVELS`` steps to each doubling; below 1, where only 0 lies, it is 0."""
    return F.floor(F.log2(F.greatest(length, F.lit(1.0))) * LEVELS)


def _blocks_by_level(rows: DataFrame) -> list[int]:
    """For each level of length, the last block that reaches it. However many vectors there are,
    the list has at most a few thousand entries."""
    longest = rows.groupBy("block").agg(F.max("norm").alias("norm"))
    last = {r.level: r.block for r in longest.groupBy(_level(F.col("norm")).alias("level")).agg(F.max("block").alias("block")).collect()}
    # A level that no block has ends where the next higher one does.
    found, block = [], 0
    for level in range(max(last), -1, -1):
        block = max(block, last.get(level, 0))
        found.append(block)
    return found[::-1]


def _search(block: pd.DataFrame, queries: pd.DataFrame, axes: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query, if they reach its floor."""
    width = len(axes)
    lead = max(1, width // 4)
    block = block.sort_values(["norm", "id"], ascending=[False, True])
    ids, query_ids = block["id"].to_numpy(), queries["id"].to_numpy()
    vectors, wanted = _matrix(block["vector"], width), _matrix(queries["vector"], width)
    turned, asked = vectors @ axes, wanted @ axes
    rest, asked_rest = np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(asked[:, lead:], axis=1)
    norms, asked_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(wanted, axis=1)
    floors = queries["floor"].to_numpy(float, copy=True)
    # What rounding can add to a bound; beyond 2**52 whole products need integers.
    slack = 1 + 1e-9 * norms.max() * asked_norms.max()
    if norms.max() * asked_norms.max() >= 2**52:
        vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    for start in range(0, len(ids), STRIDE):
        part = slice(start, start + STRIDE)
        open_queries = np.flatnonzero(asked_norms * norms[start] + slack >= floors)
        if not len(open_queries):
            break
        bound = asked[open_queries, :lead] @ turned[part, :lead].T + np.outer(asked_rest[open_queries], rest[part]) + slack
        able = bound >= floors[open_queries, None]
        columns = np.flatnonzero(able.any(axis=0))
        exact = (wanted[open_queries] @ vectors[part][columns].T).astype(np.int64)
        own_ids = ids[part][columns]
        for i, q in enumerate(open_queries):
            hit = (exact[i] >= floors[q]) & (own_ids != query_ids[q])
            if hit.any():
                scores, found = np.concatenate([best[q][0], exact[i][hit]]), np.concatenate([best[q][1], own_ids[hit]])
                order = np.lexsort((found, -scores))[:k]
                best[q] = scores[order], found[order]
                if len(order) == k:
                    floors[q] = max(floors[q], best[q][0][-1])
    return pd.DataFrame({"query_id": np.repeat(query_ids, [len(b[0]) for b in best]),
                         "vec_id": np.concatenate([b[1] for b in best]), "score": np.concatenate([b[0] for b in best])})


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "vector",
                       k: int = 5) -> DataFrame:
    """For every row that ``is_query`` marks, the ``k`` other rows with the largest inner
    product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
            .filter("vector is not null").withColumn("norm", norm))
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.count_if("asks").alias("queries")).first()
    if not size.queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Block 0 holds the longest vectors.
    rows = numbered(rows, "place", F.desc("norm"), F.col("id")).withColumn("block", F.floor((F.col("place") - 1) / BLOCK_ROWS))
    width = max(1, size.width)
    axes = _axes(rows, width)

    shares = size.queries // QUERY_ROWS + 1
    # New names for the columns, as these rows meet the others again below.
    own = [F.col(c).alias(c) for c in ("id", "vector", "norm")]
    queries = rows.filter("asks").select(*own, F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"))

    def searched(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search(block, asked, axes, k)

    def visit(asked: DataFrame, among: DataFrame) -> DataFrame:
        return among.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInPandas(searched, HITS)

    nothing = F.lit(float("-inf"))
    every_share = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))
    longest = rows.filter("block = 0").repartition(shares).withColumn("share", every_share)
    opening = stored(visit(queries.withColumns({"block": F.lit(0).cast("long"), "floor": nothing}), longest))
    floors = opening.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    # The length that a block must have for the query's floor, one level lower against rounding.
    # No length lies between 0 and 1, and a query of length 0 visits all blocks.
    needed = F.greatest(_level((F.col("floor") - 1) / F.greatest("norm", F.lit(1.0))) - 1, F.lit(0))
    last = F.get(F.lit(_blocks_by_level(rows)), needed.cast("int"))
    asked = (queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn("floor", F.coalesce("floor", nothing))
             .withColumn("last", last).filter("last > 0")
             .select("id", "vector", "norm", "share", "floor", F.explode(F.sequence(F.lit(1).cast("long"), F.col("last").cast("long"))).alias("block")))
    # Vectors go only where a query visits their block.
    visited = asked.select("block", F.col("share").alias("share")).distinct()
    hits = opening.unionByName(visit(asked, rows.select("id", "vector", "norm", "block").join(visited, "block")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
