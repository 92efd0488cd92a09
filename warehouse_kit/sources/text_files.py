"""Delimited text in and out: a general headed reader and a CSV writer that keeps values as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    sep: str = ",",
    header: bool = True,
    schema=None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Delimited text with the given schema (preferred at scale) or inferred types.

    Inference costs an extra pass over the data; pass ``schema`` (a
    ``StructType`` or DDL string) for large inputs.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder replacing earlier output; values written as they are (no trimming).

    Quotes inside values are doubled; read them back with ``escape='"'``.  An empty
    string is written as ``""`` and NULL as nothing.  Spark's own reader gives NULL for both.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
