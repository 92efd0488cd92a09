"""Versioned tables in the session catalog: publish, read back, register, gather statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_kit.session import new_id


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def version_table_name(version: str, name: str) -> str:
    """Name of one snapshot of a versioned table: ``<version>_<name>``."""
    return f"{version}_{name}"


def warehouse_location(spark: SparkSession, database: str, table: str) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{database}.db/{table}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    partition_col: str | None = None,
    schema=None,
) -> DataFrame:
    """Expose Parquet files at ``path`` as table ``database.table``.

    A partitioned table has its partitions recovered, so it shows rows at once.
    Passing ``schema`` keeps partition values such as ``201803`` as text.
    """
    ensure_database(spark, database)
    qualified = f"{_quote(database)}.{_quote(table)}"
    # The entry is external (its files stay when it is dropped), so re-pointing it is a drop and create.
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    location = path.replace("'", "\\'")
    if schema is not None:
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({_quote(partition_col)})" if partition_col else ""
        spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet{parts} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    if partition_col:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    analyze: bool = False,
    partition_col: str | None = None,
) -> DataFrame:
    """Replace table ``database.table`` with the rows of ``df`` and return it read back.

    Every publication is written as Parquet to a new folder under the table's folder in the
    warehouse, partitioned by ``partition_col`` if given, then the table is pointed at it.  Results read
    from an earlier publication stay readable.  With ``analyze`` table and column statistics are gathered
    afterwards, so the optimizer can size joins against the table.
    """
    ensure_database(spark, database)
    path = f"{warehouse_location(spark, database, table)}/{new_id()}"
    if partition_col:
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
        out = register_table(spark, database, table, path, partition_col, schema=df.schema).select(df.columns)
    else:
        df.write.parquet(path)
        out = register_table(spark, database, table, path)
    if analyze:
        table_stats(spark, database, table)
    return out


def publish_version(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    version: str,
    name: str,
    analyze: bool = True,
) -> DataFrame:
    """Drop and recreate one snapshot ``<version>_<name>`` of a versioned table."""
    return publish_table(spark, df, database, version_table_name(version, name), analyze=analyze)


def read_version(spark: SparkSession, database: str, version: str, name: str) -> DataFrame:
    """One snapshot of a versioned table."""
    return spark.table(f"{database}.{version_table_name(version, name)}")


def table_stats(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Gather table and column statistics (``ANALYZE TABLE ... FOR ALL COLUMNS``).

    Returns the table-level description rows; distinct counts in the catalog are
    approximate, as Spark computes them with HyperLogLog++.
    """
    qualified = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")


def column_statistics(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Catalog column statistics of a table as rows (after :func:`table_stats`).

    One row per column: ``column_name, data_type, min, max, num_nulls,
    distinct_count, avg_col_len, max_col_len`` as text, read from the catalog
    (metadata only; distinct counts there are HyperLogLog++ estimates).
    """
    qualified = f"{_quote(database)}.{_quote(table)}"
    keys = ["min", "max", "num_nulls", "distinct_count", "avg_col_len", "max_col_len"]
    rows = []
    for field in spark.table(f"{database}.{table}").schema.fields:
        info = {
            r["info_name"]: r["info_value"]
            for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified} {_quote(field.name)}").collect()
        }
        rows.append((field.name, field.dataType.simpleString(), *[info.get(k) for k in keys]))
    schema = "column_name string, data_type string, " + ", ".join(f"{k} string" for k in keys)
    return spark.createDataFrame(rows, schema)
