"""Drawing documents that resemble a target collection.

Words and pairs of neighbouring words are counted in hashed buckets, once for the documents
and once for the target. A document's weight is the mean logarithm of how much more frequent
its features are in the target. With a random term from the Gumbel distribution added,
the highest scores are a draw without replacement in proportion to the weights.

The documents' counts come from their lines. Each distinct line is cut into words once and
counts as often as it occurs, and the pairs across line ends are added from the texts.

Null texts have no features. Repeated rows count each, and are drawn each. An empty table
gives no rows, and an empty target only the random order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored, text_slices

# ASCII letters in lower case; all else in ASCII but digits parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
LETTERS_AND_LINES = LETTERS[:10] + b"\n" + LETTERS[11:]


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of every text, and the hashes of all words and of all pairs of neighbouring
    ones; a pair has the place of its first word, and that of a text's last word means nothing."""
    words = [t.encode().translate(LETTERS).split() for t in texts]
    flat = list(chain.from_iterable(words))
    single = list(map(crc32, flat))
    pairs = map(crc32, flat[1:], map(crc32, repeat(b" "), single))
    return (np.fromiter(map(len, words), np.int64, len(words)), np.array(single, np.int64),
            np.fromiter(chain(pairs, [0] if flat else []), np.int64, len(flat)))


def _pairs_across_lines(text: str) -> list[int]:
    """Hashes of the pairs of a line's last word and the first word of the next line with words."""
    lines = [x for x in text.encode().translate(LETTERS_AND_LINES).split(b"\n") if x and not x.isspace()]
    return [crc32(after.split(None, 1)[0], crc32(b" ", crc32(line.rsplit(None, 1)[-1]))) for line, after in zip(lines, lines[1:])]


def _summed(counts: DataFrame, buckets: int) -> np.ndarray:
    found = np.zeros(buckets, np.int64)
    # At most one row a bucket.
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def _rows(counts: np.ndarray) -> pa.RecordBatch:
    bucket = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(counts[bucket], pa.int64())], ["bucket", "n"])


def feature_counts(docs: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How often all texts together have a feature of each bucket."""

    def of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets)
        for batch in batches:
            times, start = batch["times"].to_numpy(), 0
            for texts in text_slices(batch["line"]):
                sizes, single, pairs = _features(texts)
                of_word = np.repeat(times[start:start + len(texts)], sizes)
                start += len(texts)
                found += np.bincount(single % buckets, of_word, buckets)
                of_word[np.cumsum(sizes)[sizes > 0] - 1] = 0
                found += np.bincount(pairs % buckets, of_word, buckets)
        yield _rows(found.astype(np.int64))

    def across_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                pairs = np.fromiter(chain.from_iterable(map(_pairs_across_lines, texts)), np.int64)
                found += np.bincount(pairs % buckets, minlength=buckets)
        yield _rows(found)

    texts = docs.select(F.col(text_col).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    schema = "bucket int, n long"
    return _summed(lines.mapInArrow(of_lines, schema).unionByName(
        texts.where(F.contains("text", F.lit("\n"))).mapInArrow(across_lines, schema)), buckets)


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of how much more frequent it is in the target."""
    size = len(documents)
    ratio = (target + 1) * float(documents.sum() + size) / ((documents + 1) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, id_col: str, text_col: str, gain: np.ndarray) -> DataFrame:
    """Per document its ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features."""

    @F.arrow_udf("struct<n_words:bigint,total:bigint>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in text_slices(batch):
                size, single, pairs = _features(texts)
                ends = np.cumsum(size)
                of_word = gain[single % len(gain)] + gain[pairs % len(gain)]
                last = ends[size > 0] - 1
                of_word[last] -= gain[pairs[last] % len(gain)]
                through = np.concatenate([[0], np.cumsum(of_word)])
                sizes.append(size)
                totals.append(through[ends] - through[ends - size])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (sizes, totals)], ["n_words", "total"])

    n = F.greatest(F.col("w.n_words") * 2 - 1, F.lit(0))
    rest = F.pmod("w.total", n)
    weight = F.when(n > 0, F.call_function("div", F.col("w.total") - rest, n)).otherwise(0)
    return (docs.select(F.col(id_col).alias("doc_id"), weighed(text_col).alias("w"))
            .select("doc_id", "w.n_words", n.alias("n_features"), weight.alias("weight")))


def resample(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text",
             buckets: int = 10_000, min_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` of 100 are drawn and
    ranked from 1; the rank of all others is null. Of equal scores the smaller id is first.
    """
    gain = gains(feature_counts(docs, text_col, buckets), feature_counts(target, text_col, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    random = F.floor(-1000 * F.log(-F.log(chance)))
    enough = F.col("n_words") >= min_words
    scored = stored(weigh(docs, id_col, text_col, gain)
                    .select("doc_id", "n_features", "weight", (F.col("weight") + random).alias("score"), enough.alias("enough")))
    drawn = scored.where("enough").count() * percent // 100
    ranked = numbered(scored, "rank", F.desc("enough"), F.desc("score"), F.asc("doc_id"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
