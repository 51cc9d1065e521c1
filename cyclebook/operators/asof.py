"""As-of join by carrying the latest state forward in time.

Joining every fact with every earlier state row of its key grows with the product of
the two. Instead, state rows and facts are unioned and ordered by date with state rows
first on a tie; each fact takes the last state seen so far. State and fact travel as one
struct each, so fields always come from the same row. The window is partitioned by key
and passes over its rows once.

A key with very many facts can be cut into parts, each of which gets a copy of the key's
states; parts are windows of their own and can run on different machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.operators.tasks import in_bounded_tasks


def asof_carry_forward(facts: DataFrame, states: DataFrame, key: str, date: str, state_cols: list[str],
                       parts: DataFrame | None = None, spread_by: str | None = None, rows: int = 0) -> DataFrame:
    """Each row of ``facts`` with the ``state_cols`` of the latest ``states`` row of the
    same key dated on or before it (NULLs when there is none).

    ``states`` must hold at most one row per (key, date) and no NULL dates. ``parts`` names the
    keys to cut, with the number of ``parts`` of each; facts are dealt out to them by the column
    ``spread_by``. It is sent to every machine, so it should name only keys that need it.
    ``rows`` says about how many facts and states there are, so that tasks stay bounded.
    """
    st = states.select(F.col(key).alias("_key"), F.col(date).alias("_date"), F.lit(0).alias("_kind"),
                       F.struct(*state_cols).alias("_state"))
    sources = {c: f"_fact.{c}" for c in facts.columns} | {key: "_key", date: "_date"}
    fa = facts.select(F.col(key).alias("_key"), F.col(date).alias("_date"), F.lit(1).alias("_kind"),
                      F.struct(*[c for c in facts.columns if c not in (key, date)]).alias("_fact"))
    window_keys = ["_key"]
    if parts is not None:
        cut = F.broadcast(parts.select(F.col(key).alias("_key"), F.col("parts").alias("_parts")))
        n = F.coalesce("_parts", F.lit(1))
        st = st.join(cut, "_key", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts")
        own = F.pmod(F.xxhash64(F.col("_fact")[spread_by]), n).cast("int")
        fa = fa.join(cut, "_key", "left").withColumn("_part", own).drop("_parts")
        window_keys.append("_part")
    w = (Window.partitionBy(*window_keys).orderBy("_date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (in_bounded_tasks(fa.unionByName(st, allowMissingColumns=True), rows, *window_keys)
               .withColumn("_carried", F.last("_state", ignorenulls=True).over(w)))
    return carried.where(F.col("_kind") == 1).select(*[F.col(source).alias(c) for c, source in sources.items()],
                                                  *[F.col(f"_carried.{c}").alias(c) for c in state_cols])
