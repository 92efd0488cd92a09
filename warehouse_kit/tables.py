"""Reading the named input tables of a warehouse folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rows of table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
