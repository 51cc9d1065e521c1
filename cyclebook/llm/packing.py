"""Packing documents into training sequences by vector best fit.

Documents become token ids and are cut into pieces of at most one sequence. Each open
sequence has three capacities left: tokens, documents and attention cost (the sum of the
squares of its pieces' lengths, which is what attention over separate documents costs).
Pieces are placed longest first, each into the sequence where, under every limit, the
weighted norm of what stays free is smallest; if none can take it, a new one is opened.

Pieces are dealt into shares by a hash, each worth a fixed number of sequences, and every
share is packed by one task; a share leaves at most about one sequence partly empty. The
tokens themselves never move: the tasks see lengths only.

Null and empty texts are documents of just the end id. Empty tables give no rows. Rows
with the same id are packed as documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sized_slices, stored
from .word_encoder import WordEncoder

END_ID = 1
# Bytes of the texts that a task encodes at a time. Larger slices repeat fewer words, but take
# about twenty times their size of memory.
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(text: str | Column, definition: bytes, capacity: int = 4096) -> Column:
    """Per text an array of its pieces: length and crc32 of the ids (little-endian, 32 bits).

    The ids of a text are followed by the end id; only what exceeds ``capacity`` is cut.
    """

    @F.arrow_udf("array<struct<length:int,ids_crc32:bigint>>")
    def pieces_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for batch in batches:
            counts, lengths, sums = [0], [], []
            for texts in sized_slices(batch, SLICE_BYTES):
                for ids in encoder.encode_all(texts):
                    ids = np.append(ids, np.array([END_ID], "<u4"))
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                    counts.append(len(lengths))
            pieces = pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())],
                                                ["length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pieces)

    return pieces_of(text)


def best_fit(lengths: np.ndarray, capacity: int, max_documents: int, max_attention: int,
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one share.

    A sequence takes a piece only if all three of its residual capacities allow it. Of
    those, the one with the smallest weighted norm of the residuals afterwards is chosen,
    each as a share of its full capacity; of equals, the one opened first.
    """
    full = np.array([capacity, max_documents, max_attention], float)
    scale = np.asarray(weights) / full
    free = np.empty((3, 1024))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    owner = np.empty(1024, np.int64)
    opened = used = 0
    smallest = lengths.min(initial=capacity)
    for i in np.argsort(-lengths, kind="stable"):
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size])
        left = free[:, :used] - need[:, None]
        fits = (left >= 0).all(axis=0)
        if fits.any():
            norm = np.where(fits, ((left * scale[:, None]) ** 2).sum(axis=0), np.inf)
            at = int(norm.argmin())
        else:
            if used == free.shape[1]:
                free, owner = np.concatenate([free, np.empty_like(free)], axis=1), np.concatenate([owner, owner])
            at = used
            free[:, at], owner[at] = full, opened
            used, opened = used + 1, opened + 1
        sequence[i], offset[i] = owner[at], capacity - free[0, at]
        free[:, at] -= need
        if free[0, at] < smallest or free[1, at] < 1:
            # Nothing fits here any more: close it by moving the last open one into its place.
            used -= 1
            free[:, at], owner[at] = free[:, used], owner[used]
    return sequence, offset


def pack(docs: DataFrame, definition: bytes, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096,
         max_documents: int | None = None, max_attention: int | None = None,
         share_sequences: int = 2048) -> DataFrame:
    """One row per piece: its document, its place there, and its sequence and offset.

    ``max_documents`` and ``max_attention`` default to values that a full sequence can
    never exceed, so that tokens alone decide; lower ones bound the documents mixed in a
    sequence and the cost of attention over it.
    """
    # Exploded where they are made: of a column, Spark would first look for empty arrays, and
    # encode each text once more for that.
    exploded = F.posexplode(token_pieces(text_col, definition, capacity)).alias("piece", "p")
    pieces = stored(docs.select(F.col(id_col).alias("doc_id"), exploded)
                    .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                            F.col("p.length").cast("long").alias("length"), "p.ids_crc32"))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shares = int(total // (capacity * share_sequences)) + 1
    limits = (capacity, max_documents or capacity, max_attention or capacity * capacity)

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), *limits)
        share = rows.pop("share").to_numpy()
        return rows.assign(sequence_id=sequence * shares + share, offset=offset)

    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares))
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return (pieces.withColumn("share", share).groupBy("share")
            .applyInPandas(packed, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                   "sequence_id long, offset long"))
