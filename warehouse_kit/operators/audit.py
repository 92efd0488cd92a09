"""Gap audits between a staged fact and a dimension, previews and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_kit.operators.dimension import code_counts
from warehouse_kit.sources.catalog import publish_table

log = logging.getLogger(__name__)


def fact_gaps(fact: DataFrame, dim: DataFrame, code: str = "lob_cd", file_col: str = "src_file") -> DataFrame:
    """Every fact code (NULL, empty and blank included) equal to no dimension code, with counts."""
    counts = code_counts(fact, code, file_col, usable_only=False)
    return counts.join(dim.select(code).distinct(), on=code, how="left_anti")


def dimension_gaps(
    dim: DataFrame, fact: DataFrame, code: str = "lob_cd", key: str = "leaflkp"
) -> DataFrame:
    """Distinct dimension members whose code no fact row uses."""
    members = dim.select(F.col(key).cast("bigint").alias(key), code, F.col("iscurrent").cast("int"))
    used = fact.select(code).distinct()
    return members.distinct().join(used, on=code, how="left_anti").select(key, code, "iscurrent")


def query_input(spark: SparkSession, df: DataFrame, sql: str, view: str = "inputTable", **params) -> DataFrame:
    """The caller's SQL over ``df`` exposed as view ``inputTable``; ``params`` bind ``:name`` markers."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql, args=params or None)


def preview(df: DataFrame, order_by: list[Column], n: int = 20, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1 (a top-k, not a full sort)."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(rank_col), *df.columns)


def publish_audit(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    version: str,
    client: str,
    name: str,
    order_by: list[Column] | None = None,
    preview_rows: int = 20,
) -> DataFrame:
    """Store an audit result as table ``<version>_<client>_<name>``, replacing an earlier one.

    The first rows of the stored table are logged as a preview.  Returns the
    table read back.
    """
    table = f"{version}_{client}_{name}"
    out = publish_table(spark, df, database, table)
    if preview_rows:
        order = order_by or [F.col(c) for c in out.columns]
        rows = preview(out, order, preview_rows).collect()
        log.info("audit %s.%s, first %d rows: %s", database, table, len(rows), rows)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Overwrite a database table through JDBC (driver class given in ``properties``)."""
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties)
