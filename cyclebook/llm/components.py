"""Connected components of a graph given by its links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every node that has a link, as ``node``, with the smallest node it is connected to,
    as ``component``; the smallest node of a component itself is left out.

    ``links`` has two columns of nodes. Each pass ties the larger neighbours of a node, then
    the smaller ones, to the smallest of them; a few passes leave only links to the smallest
    node of each component. A node with very many links is never gathered in one task.
    """
    a, b = links.columns
    down = stored(links.filter(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if state == before:
            return down.withColumnRenamed("low", "component")
        before = state
        both = down.unionByName(down.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        upper = both.join(lowest, "node").filter("low > node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        lowest = upper.groupBy("node").agg(F.min("low").alias("m"))
        lower = upper.join(lowest, "node").filter("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        down = stored(reduce(DataFrame.unionByName, [lower, lowest.withColumnRenamed("m", "low")]).distinct())
