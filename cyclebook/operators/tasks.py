"""Tasks of bounded size for work that needs much memory per row.

Spark sizes tasks by the bytes that were shuffled. Rows that are joined to wide ones and sorted
for several windows take many times as much memory as that, so where it matters the number of
tasks follows from the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 500_000
# Up to so many parts (``spark.shuffle.sort.bypassMergeThreshold``) a shuffle writes each row to the
# file of its part at once. For more parts it first collects and sorts all rows of a task.
UNSORTED_PARTS = 200


def in_bounded_tasks(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """``df`` dealt out by ``keys`` to tasks of about ``ROWS_PER_TASK`` rows, if it has about
    ``rows`` of them. What fits into two tasks stays as it is."""
    if rows <= 2 * ROWS_PER_TASK:
        return df
    # With fewer tasks than other shuffles have, a join would deal the rows out once more.
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(math.ceil(rows / ROWS_PER_TASK), least), *keys)


def dealt_unsorted(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """Like ``in_bounded_tasks``, for rows as they are read from files. A few bytes of a file can
    hold very many rows, so the tasks that read them must not collect any."""
    if rows <= 2 * ROWS_PER_TASK:
        return df
    return df.repartition(min(math.ceil(rows / ROWS_PER_TASK), UNSORTED_PARTS), *keys)
