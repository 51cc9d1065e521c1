"""Loading the raw exports as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """The seven raw exports, one DataFrame each, with the declared column types."""

    customer_accounts: DataFrame
    subscriptions: DataFrame
    subscription_items: DataFrame
    products: DataFrame
    price_tiers: DataFrame
    usage_records: DataFrame
    payments: DataFrame

    def replace(self, **changes: DataFrame) -> "RawTables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return RawTables(**values)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to declared types."""
    schema = RAW_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export stored as Parquet (``<folder>/<name>.parquet``) with its declared
    schema, so no file footer is opened while the plan is built."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read all seven exports from a folder of Parquet files."""
    return RawTables(**{name: read_table(spark, folder, name) for name in RAW_SCHEMAS})
