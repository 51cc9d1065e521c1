"""What each filter removes, in every order in which the filters can run.

A document leaves at the first filter it fails, so which filter gets the credit depends on
the order. The documents are first counted by the set of filters they fail, at most
``2 ** filters`` sets a part of the corpus. The steps at which these sets leave come from a
min-plus product: a matrix that is 0 where a set fails a filter and infinite elsewhere,
with the matrix of each filter's position in each order. Adding the counts up by these
steps gives all orders at once, and no document is looked at twice.

Null conditions count as passed, and weights that are null as 0. Repeated rows count each.
A null part is a part of its own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The orders of more filters than this no longer fit in memory.
MOST_FILTERS = 7


@lru_cache(maxsize=2)
def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders of the filters; the step (from 0) at which each set of failed filters leaves in
    each order, and whether a step's filter would only fail what has left already.

    A set is a number with a bit per filter. The empty one never leaves: its step is ``filters``.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    passes = np.where(fails == 1, 0, filters)
    leaves = np.minimum((passes[:, None, :] + position).min(axis=2), filters)
    late = (fails[:, orders] == 1) & (leaves[:, :, None] < np.arange(filters))
    return orders, leaves, late


def audit(filters: int, documents: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Per order and step: kept, removed, redundant, unique failures, credit, and each weight lost;
    from the number of documents, and their weights, by the set of filters they fail."""
    orders, leaves, late = removal_steps(filters)
    cell = (np.arange(len(orders)) * (filters + 1) + leaves).ravel()

    def scattered(counts: np.ndarray) -> np.ndarray:
        sums = np.bincount(cell, np.repeat(counts, len(orders)), len(orders) * (filters + 1))
        return sums.reshape(len(orders), -1)[:, :filters].astype(np.int64)

    removed = scattered(documents)
    credit = np.bincount(orders.ravel(), removed.ravel(), filters).astype(np.int64)
    return [documents.sum() - removed.cumsum(axis=1), removed, np.tensordot(documents, late, 1), documents[1 << orders], credit[orders],
            *map(scattered, weights)]


def filter_interactions(docs: DataFrame, part: str, failures: dict[str, Column], weights: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, with counts of the part's documents.

    ``failures`` gives for each filter, named by one letter, when a document fails it, and
    ``weights`` further counts of what is lost. Columns: the part, ``filter_order``, ``step``
    (from 1), ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its filter,
    but gone already), ``unique_fails`` (failing no other), ``shapley`` (what its filter
    removes in all orders together) and the weights of what is removed.
    """
    names, k = "".join(failures), len(failures)
    if len(names) != k or not 0 < k <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters with names of one letter are needed")
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    sums = [F.sum(F.coalesce(w.cast("long"), F.lit(0))) for w in weights.values()]
    sets = docs.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(F.array(F.count("*"), *sums).alias("counts"))
    columns = ["kept", "removed", "redundant", "unique_fails", "shapley", *weights]

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = np.repeat(["".join(o) for o in permutations(names)], k)
        for batch in batches:
            for name, failed, counts in zip(batch["part"], batch["failed"], batch["counts"]):
                by_set = np.zeros((len(counts[0]), 1 << k), np.int64)
                by_set[:, failed] = np.stack(counts).T
                found = audit(k, by_set[0], by_set[1:])
                yield pd.DataFrame({"part": [name] * len(orders), "filter_order": orders, "step": np.arange(len(orders)) % k + 1}
                                   | {c: x.ravel() for c, x in zip(columns, found)})

    schema = f"part {sets.schema['part'].dataType.simpleString()}, filter_order string, step int, "
    # At most 2 ** filters rows a part.
    return (sets.groupBy("part").agg(F.collect_list("failed").alias("failed"), F.collect_list("counts").alias("counts"))
            .mapInPandas(audited, schema + ", ".join(f"`{c}` long" for c in columns)).withColumnRenamed("part", part))


def text_hash(text: Column) -> Column:
    """256 bits that stand for a text; null counts as the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def with_earlier_copy(docs: DataFrame, id_col: str, hash_col: str, name: str) -> DataFrame:
    """The documents with a column that says whether one with a smaller id has the same text.

    Only the first id of each text is sought and joined by that id, so that a text with very
    many copies is spread like all others. A null id counts as larger than all others.
    """
    firsts = docs.groupBy(F.col(hash_col).alias("_hash")).agg(F.min(id_col).alias("_first"))
    is_first = docs[id_col].eqNullSafe(firsts["_first"]) & (docs[hash_col] == firsts["_hash"])
    return docs.join(firsts, is_first, "left").select(*docs.columns, F.col("_hash").isNull().alias(name))
