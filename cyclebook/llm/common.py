"""Helpers shared by the document operators."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclebook.session import checkpoint_root

# Texts turned into Python strings at a time, so that memory follows the length of a few
# hundred texts and not that of a whole Arrow batch.
SLICE_ROWS = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read where the job starts and sent along with it.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def return_memory() -> None:
    """Gives memory that is free, but still held for later use, back to the machine.

    Spark's Python workers live on after a task, several for each core, and would together keep
    what the largest batch of each took, while other tasks need it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Linux with glibc has it
    if trim:
        trim(0)


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array in lists of bounded size; a null counts as empty. After the
    last one, free memory is returned."""
    for start in range(0, len(texts), SLICE_ROWS):
        yield [t or "" for t in texts.slice(start, SLICE_ROWS).to_pylist()]
    return_memory()


def sized_slices(texts: pa.Array, max_bytes: int) -> Iterator[list[str]]:
    """The texts of an Arrow array in lists of at most ``max_bytes``, or of one longer text.
    After the last one, free memory is returned."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + max_bytes, "right")))
        yield [t or "" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop
    return_memory()


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows written once to the shared folder.

    Cuts the lineage: what follows reads the files, also after an executor is lost.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """The rows with their place in an order, from 1. Each task sorts and numbers a range of
    rows; the rows of the ranges before it are added."""
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    # The number holds the partition above its 33 lowest bits, and the row in it below.
    part, at = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row a partition.
    starts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(starts), part == starts["_part"]).select(*df.columns, (F.col("_before") + at + 1).alias(name))


def remainder(id_col: str | Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed split of the rows."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % parts


def _told_apart(docs: DataFrame, id_col: str, text_col: str, row_col: str) -> DataFrame:
    """One of the rows that agree in id and text, numbered in the order of the ids."""
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    keys = docs.select(F.col(id_col).alias("_id"), digest.alias("_digest")).distinct().orderBy("_id", "_digest")
    keys = stored(keys.withColumn(row_col, F.monotonically_increasing_id()))
    same = docs[id_col].eqNullSafe(keys["_id"]) & (digest == keys["_digest"])
    return stored(docs.join(keys, same).drop("_id", "_digest").dropDuplicates([row_col]))


def drop_by_group(docs: DataFrame, id_col: str, text_col: str, groups: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows that ``groups`` keeps, with all their columns.

    ``groups`` gets the documents and the name of their id column, and gives ``doc_id`` and
    ``kept``. Where ids repeat it works on numbered rows instead: of rows that agree in id
    and text one stays, and different texts with the same id are documents of their own.
    """
    columns = docs.columns
    if not docs.groupBy(id_col).count().filter("count > 1").isEmpty():
        docs, id_col = _told_apart(docs, id_col, text_col, "_row"), "_row"
    gone = groups(docs, id_col).filter("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone"]), "left_anti").select(*columns)


def bounded_sample(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them chosen by a hash of their id if there are more."""
    rows, steps = df.count(), 1 << 30
    if rows <= max_rows:
        return df
    return df.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(steps)) < steps * max_rows // rows)


class Remembered(dict[str, bytes]):
    """Encodings of strings by string, each made when it is first asked for.

    When ``limit`` strings are kept, those not asked for since the last time are forgotten,
    so memory stays bounded on any text.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit // 2
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.encode(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found
