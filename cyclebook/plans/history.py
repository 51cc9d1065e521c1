"""The customer dimension with all its past versions.

Each full export of customers is merged into a stored table: a version begins with the first
export that shows it and ends with the next one in which the customer has another name or is
missing. Versions that have ended are kept in cells by their last day, so a merge reads and
writes the current ones only, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.sources.store import VersionedTable

SCHEMA = "customer_id int, valid_from date, valid_to date, customer_name string"


def merge_customer_export(table: VersionedTable, dim_customer: DataFrame, exported_on: dt.date) -> None:
    """Merge the customers of a full export; exports must come in order of their dates.

    Names are compared exactly, and null equals null. Merging the latest export again changes
    nothing, and a corrected one of the same day replaces it. A customer listed more than once
    counts with the name that sorts last.
    """
    base, day = table.current(), F.lit(exported_on)
    merged = table.content(base)["batches"] if base else []
    if merged and merged[-1] > exported_on.isoformat():
        raise ValueError(f"an export of {merged[-1]} is merged already, so {exported_on} comes too late")
    cells = ["current", exported_on.isoformat()]
    known = table.read(cells=cells) if base else table.spark.createDataFrame([], SCHEMA)
    listed = dim_customer.groupBy(F.col("customer_id").alias("id")).agg(F.max("customer_name").alias("name"), F.lit(True).alias("listed"))
    both = known.where("valid_to is null").join(listed, F.col("customer_id") == F.col("id"), "full_outer")
    same = F.coalesce(F.col("listed") & F.col("valid_from").isNotNull() & F.col("customer_name").eqNullSafe(F.col("name")), F.lit(False))

    def version(condition, customer, start, end, name):
        return F.when(condition, F.struct(customer.alias("customer_id"), start.alias("valid_from"), end.alias("valid_to"), name.alias("customer_name")))

    open_end = F.lit(None).cast("date")
    # A version that began with an earlier export of the same day is replaced, not ended.
    before = version(F.col("valid_from").isNotNull() & (same | (F.col("valid_from") < day)), F.col("customer_id"), F.col("valid_from"),
                     F.when(~same, day), F.col("customer_name"))
    after = version(F.col("listed") & ~same, F.col("id"), day, open_end, F.col("name"))
    rows = both.select(F.explode(F.array_compact(F.array(before, after))).alias("v")).select("v.*")
    table.commit(known.where("valid_to is not null").unionByName(rows), {*merged, exported_on.isoformat()}, ["customer_id"],
                 cell=F.coalesce(F.col("valid_to").cast("string"), F.lit("current")), touched=cells, base=base)
