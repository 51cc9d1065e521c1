"""Near duplicates: groups of documents linked by the overlap of their word shingles.

Signatures are circulant MinHashes: one permutation scatters the shingles of a document
over a ring of positions, and one second permutation, turned by k positions, gives the
k-th coordinate as the smallest value it has there. Bands of coordinates select candidate
pairs; every link is then confirmed on the full shingle sets.

Documents with the same set are one candidate. Each document is first compared with one
hub in the middle of its surroundings, which settles most copies. Buckets whose documents
then still belong to several groups are compared in full, block by block, so that no link
between groups is missed and no table of pairs arises.

Null and empty texts have no shingles and no links. Texts shorter than one shingle count
as a single one. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import drop_by_group, stored, text_slices
from .components import connected_components

# Positions of the ring for most sets, and of the one for sets of at least LARGE_SET shingles.
RING, WIDE_RING, LARGE_SET = 1 << 16, 1 << 22, 1 << 13
# Most shingles and documents of a block whose documents are all compared, and columns of
# shingles looked at together.
BLOCK_SHINGLES = 400_000
BLOCK_ROWS = 1_024
COLUMNS = 2_048
# Probability that two documents at exactly the threshold share no band.
MISSED = 2.5e-7


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a link: ``percent`` of the union of two sets must be shared.

    There are as many bands as it takes for two documents at exactly the threshold to share
    none with a probability below one in a million. Fewer ``rows`` in a band need fewer bands,
    but let more pairs below the threshold be compared.
    """

    words: int = 3
    percent: int = 85
    rows: int = 8
    seed: int = 7

    @property
    def bands(self) -> int:
        agree = (self.percent / 100) ** self.rows
        return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words, A-Z in lower case."""
    split = text.encode().lower().split()
    if not split:
        return np.empty(0, np.uint64)
    if len(split) < words:
        return np.array([xxh3_64_intdigest(b" ".join(split), seed=1)], np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    runs = len(split) - words + 1
    mixed = hashed[:runs].copy()
    for i in range(1, words):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashed[i:i + runs]
    return np.unique(mixed)


@lru_cache(maxsize=4)
def _ring(params: NearDuplicates, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation of a ring, and every turn of the second as a row of a view."""
    rng, values = np.random.default_rng(params.seed), params.bands * params.rows
    kind = np.uint16 if size <= 1 << 16 else np.uint32
    first, second = rng.permutation(size).astype(np.int32), rng.permutation(size).astype(kind)
    return first, np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[:values]]), values)


def signature(hashes: np.ndarray, first: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """All coordinates of the circulant MinHash of a non-empty set."""
    places = np.unique(first[hashes & np.uint64(len(first) - 1)])
    low = turns[places[:1024]].min(axis=0)
    for start in range(1024, len(places), 1024):
        np.minimum(low, turns[places[start:start + 1024]].min(axis=0), out=low)
    return low


def band_keys(hashes: np.ndarray, params: NearDuplicates) -> list[int]:
    """A key for each band of each ring that the set is put on.

    Large sets would fill a small ring and look alike there, so they go on a wide one. Sets a
    little smaller than these go on both: whatever a set may be linked with shares a ring with it.
    """
    keys = []
    for wide, size in enumerate((RING, WIDE_RING)):
        if 100 * len(hashes) >= params.percent * LARGE_SET if wide else len(hashes) < LARGE_SET:
            rows = signature(hashes, *_ring(params, size)).reshape(params.bands, params.rows)
            keys += [xxh3_64_intdigest(row.tobytes(), seed=wide * params.bands + i) - (1 << 63) for i, row in enumerate(rows)]
    return keys


def sketch(text: str | Column, params: NearDuplicates) -> Column:
    """Size and 128-bit digest of the shingle set, and a key for each band (null if empty)."""

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,bands:array<bigint>>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in (t for texts in text_slices(batch) for t in texts):
                found = shingles(text, params.words)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                bands.append(band_keys(found, params) if len(found) else None)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "digest", "bands"])

    return sketches(text)


def shingle_set(text: str | Column, words: int) -> Column:
    """The hashes of a text's shingles as ``array<long>``."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shingles(t, words).view(np.int64) for texts in text_slices(batch) for t in texts]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.empty(0, np.int64))

    return sets(text)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b")


def _links_between_groups(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """One link (a, b) for every two groups of a block that have one.

    Columns stand for shingles, taken a few thousand at a time; the product of the matrix
    with itself counts what any two documents share.
    """
    ids, groups = rows["id"].to_numpy(), rows["group"].to_numpy()
    sizes = rows["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, seen = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True, return_counts=True)
    common = seen > 1
    keep = common[column]
    owner, column = owner[keep], (np.cumsum(common) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(rows), COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    found = pd.DataFrame({"a": ids[:0], "b": ids[:0], "x": groups[:0], "y": groups[:0]})
    for start in range(0, len(rows), 128):
        some, shared_by_some = slice(start, start + 128), shared[start:start + 128]
        union = sizes[some, None] + sizes[None, :] - shared_by_some
        a, b = np.nonzero((100 * shared_by_some >= percent * union) & (groups[some, None] < groups[None, :]))
        a += start
        more = pd.DataFrame({"a": ids[a], "b": ids[b], "x": groups[a], "y": groups[b]})
        found = pd.concat([found, more]).drop_duplicates(["x", "y"])
    return found[["a", "b"]]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          params: NearDuplicates | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to) and ``kept`` (whether that is the document itself)."""
    params = params or NearDuplicates()
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(F.col(id_col).alias("id"), sketch(text_col, params).alias("s")).select("id", "s.*"))
    classes = (rows.filter("n_shingles > 0").groupBy("digest")
               .agg(F.min("id").alias("class"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))

    keys = classes.select(F.col("class").alias("id"), "size", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").count().filter("count > 1")
    buckets = stored(keys.join(crowded, "band"))
    # Documents with the most neighbours lie in the middle of their group.
    middle = buckets.groupBy("id").agg(F.sum("count").alias("near"))
    buckets = stored(buckets.drop("count").join(middle, "id"))
    members = buckets.select("id").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(members, "id", "left_semi")
    sets = stored(texts.select("id", shingle_set("text", params.words).alias("shingles")))

    # First, each document meets one hub: of the most central documents of its buckets, the
    # one that most of its bands agree on.
    hubs = buckets.groupBy("band").agg(F.max(F.struct("near", "id", "size")).alias("hub")).select("band", "hub.id", "hub.size")
    close = 100 * F.least("size", "hub_size") >= params.percent * F.greatest("size", "hub_size")
    pairs = (buckets.join(hubs.toDF("band", "hub", "hub_size"), "band").filter((F.col("id") != F.col("hub")) & close)
             .groupBy("id", "hub").count().groupBy("id").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub")))
    groups = connected_components(_linked(pairs.toDF("a", "b"), sets, params.percent))

    # Then all documents of buckets that still hold several groups meet each other, in blocks.
    placed = (buckets.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "size", "band", F.coalesce("component", "id").alias("group")))
    blocks = F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_ROWS)).cast("int")
    mixed = (placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), blocks.alias("blocks"))
             .filter("low <> high").select("band", "blocks"))
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (placed.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("met", met)
             .select("id", "group", "band", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")))
    links = (cells.join(sets, "id").groupBy("band", "i", "j")
             .applyInPandas(lambda rows: _links_between_groups(rows, params.percent), f"a {id_type}, b {id_type}"))
    tied = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(links.unionByName(tied))

    # Stored apart from the grouping, so that the rows of a set with very many copies can be split.
    copied = stored(classes.filter("copies > 1").select("digest", "class"))
    return (rows.select("id", "n_shingles", "digest").join(copied, "digest", "left")
            .select("id", "n_shingles", F.coalesce("class", "id").alias("class"))
            .join(groups.withColumnRenamed("node", "class"), "class", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "class").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         params: NearDuplicates | None = None) -> DataFrame:
    """One document of each group, with all its columns; ids may repeat."""
    return drop_by_group(docs, id_col, text_col, lambda rows, key: near_duplicate_groups(rows, key, text_col, params))
