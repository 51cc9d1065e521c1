"""Folders of small tables that a test makes up."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def write_tables(spark: SparkSession, folder: Path, **tables: tuple[list, str]) -> str:
    """Writes each table, given as rows and their schema, and returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
