"""CSV exchange of the raw exports: comma-separated UTF-8 text with a header row,
RFC 4180 quoting (a value holding a comma, quote or line break is quoted, quotes are
doubled), NULL as an empty unquoted field. Reading uses the declared schemas, never
inference, and fails on a row that does not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.sources.schemas import RAW_SCHEMAS
from cyclebook.sources.tables import RawTables

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


# Stands for a quoted empty field while a file is read, which tells it from a missing one.
EMPTY = "\u0000empty\u0000"
# Only names are free text that may hold line breaks; files of the other tables can be split.
FREE_TEXT_TABLES = {"customer_accounts"}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one export as CSV files under ``path``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one export written as CSV, with the declared schema of table ``name``."""
    rows = (spark.read.schema(RAW_SCHEMAS[name]).options(**CSV_OPTIONS, emptyValue=EMPTY)
            .option("mode", "FAILFAST").option("multiLine", str(name in FREE_TEXT_TABLES).lower())
            .option("enforceSchema", "false").csv(path))
    return rows.select(*[F.when(F.col(c) != EMPTY, F.col(c)).when(F.col(c) == EMPTY, "").alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes])


def read_csv_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read the seven exports from ``<folder>/<table name>/`` CSV folders."""
    return RawTables(**{n: read_csv_table(spark, f"{folder.rstrip('/')}/{n}", n) for n in RAW_SCHEMAS})


def load_csv_tables(spark: SparkSession, csv_folder: str, out_folder: str) -> RawTables:
    """Load the CSV exports and store each as a typed Parquet table under its own name;
    returns the stored tables."""
    from cyclebook.sources.store import VersionedTable

    loaded = {}
    for name, df in read_csv_tables(spark, csv_folder).items():
        table = VersionedTable(spark, f"{out_folder.rstrip('/')}/{name}")
        table.commit(df)
        loaded[name] = table.read()
    return RawTables(**loaded)


def ingest_summary(tables: RawTables) -> DataFrame:
    """Per table: rows read and NULL fields over all columns."""
    parts = []
    for name, df in tables.items():
        nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in df.columns), F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                            F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_cells"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
