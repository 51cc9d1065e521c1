"""Running totals over usage and payment streams.

Rows arrive as files; each micro-batch updates the aggregation state kept in the
checkpoint, and the complete totals are committed as a new version of the output table
(``VersionedTable``) after every batch; readers see the latest committed totals.
No watermark is set: an event that arrives late still counts in its own day or cycle,
so state holds one row per key (item-day or account).

The checkpoint records which files each batch consumed, and each batch writes totals over
everything consumed so far. A batch that is repeated after a stop therefore writes the
same totals again, and a stream started anew over an existing output replaces them with
its own, so every row counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclebook.functions.money import MONEY_SUM, cents_to_dollars
from cyclebook.plans.analytics import allowance_alerts
from cyclebook.plans.incremental import DAY, ITEM, ItemResults, upsert_by_key
from cyclebook.plans.ledgers import usage_day_metrics
from cyclebook.plans.marts import attach_items, fct_usage_monthly, usage_day_totals
from cyclebook.plans.staging import stg_usage
from cyclebook.sources.schemas import RAW_SCHEMAS
from cyclebook.sources.store import VersionedTable


# Versions of a result that stay for those who still read them while the stream goes on.
KEPT_VERSIONS = 3


def _source(spark: SparkSession, name: str, path: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _sink(totals: DataFrame, output_path: str, checkpoint_path: str, name: str,
          finish: Callable[[DataFrame], DataFrame] = lambda totals: totals) -> StreamingQuery:
    table = VersionedTable(totals.sparkSession, output_path, keep=KEPT_VERSIONS)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        table.commit(finish(batch))

    return (totals.writeStream.outputMode("complete").queryName(name)
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(write_totals)
            .trigger(availableNow=True)
            .start())


def usage_cycle_totals_stream(spark: SparkSession, usage_path: str, stg_subscription: DataFrame,
                              output_path: str, checkpoint_path: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Units per known item and billing cycle (``M/YYYY``) as usage files arrive. The stream
    keeps totals per item and day, so events of a busy item are added up before they meet
    the item table."""
    events = stg_usage(_source(spark, "usage_records", usage_path, files_per_batch))
    return _sink(usage_day_totals(events), output_path, checkpoint_path, "usage_cycle_totals",
                 lambda days: fct_usage_monthly(attach_items(days, stg_subscription)))


def usage_daily_totals_stream(spark: SparkSession, usage_path: str, output_path: str, checkpoint_path: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Units and event counts per raw item id and day as usage files arrive; unknown
    items are kept."""
    events = _source(spark, "usage_records", usage_path, files_per_batch)
    totals = (events.groupBy("subscription_item_id", F.to_date("timestamp").alias("usage_date"))
              .agg(F.sum("quantity").cast("long").alias("quantity"),
                   F.count(F.lit(1)).cast("long").alias("event_count")))
    return _sink(totals, output_path, checkpoint_path, "usage_daily_totals")


def payment_paid_totals_stream(spark: SparkSession, payments_path: str, output_path: str, checkpoint_path: str,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Per paying account (raw id): payments, total paid in dollars and latest date."""
    pays = _source(spark, "payments", payments_path, files_per_batch)
    totals = pays.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("payment_count"),
        F.sum(cents_to_dollars("amount")).cast(MONEY_SUM).alias("total_paid"),
        F.max("date").alias("last_payment_date"))
    return _sink(totals, output_path, checkpoint_path, "payment_paid_totals")


def allowance_alert_stream(spark: SparkSession, usage_path: str, stg_subscription: DataFrame, dim_product: DataFrame,
                           output_path: str, checkpoint_path: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Billing cycles in which an item's usage reaches its free allowance, as usage files arrive.

    Each batch brings the new totals of the item-days that its events fall on. The alerts of their
    items are worked out again from all their days, so an alert moves when late events come in
    before it, and goes when corrections take the units away. Other items' alerts are left alone.
    Totals are complete for their day, so a batch that is repeated changes nothing.
    """
    def alerts(days: DataFrame, rows: int) -> DataFrame:
        return allowance_alerts(usage_day_metrics(attach_items(days, stg_subscription), dim_product, year_aware=True))

    results = ItemResults(VersionedTable(spark, output_path, keep=KEPT_VERSIONS), alerts)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        results.merge(batch, lambda stored, days: upsert_by_key(stored, days, [ITEM, DAY]))
        batch.unpersist()

    events = stg_usage(_source(spark, "usage_records", usage_path, files_per_batch))
    return (usage_day_totals(events).writeStream.outputMode("update").queryName("allowance_alerts")
            .option("checkpointLocation", checkpoint_path).foreachBatch(update).trigger(availableNow=True).start())


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until the stream has processed every file available at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
