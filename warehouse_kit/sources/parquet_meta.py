"""Parquet metadata as tables: files, sizes, row counts and schemas, read from footers only.

The file listing comes from Spark's ``binaryFile`` source without its content
column, so no data bytes are read; footers are decoded on executors, one task
covering many files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.session import local_path, ship_package

FOOTER_SCHEMA = (
    "dataset string, file string, n_bytes bigint, n_rows bigint, "
    "fields array<struct<ordinal:int, name:string, type:string, nullable:boolean>>"
)


def list_files(spark: SparkSession, datasets: Mapping[str, str], suffix: str | None = ".parquet") -> DataFrame:
    """``(dataset, file, n_bytes)`` for every file of each dataset (file or folder, recursive).

    A missing path raises, as Spark's reader does.
    """
    frames = []
    for name, path in datasets.items():
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        if suffix:
            reader = reader.option("pathGlobFilter", f"*{suffix}")
        frames.append(
            reader.load(path).select(
                F.lit(name).alias("dataset"), F.col("path").alias("file"), F.col("length").alias("n_bytes")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _open_footer(uri: str):
    import pyarrow.parquet as pq
    from pyarrow import fs

    if uri.startswith("file:"):
        return pq.ParquetFile(local_path(uri))
    filesystem, path = fs.FileSystem.from_uri(uri)
    return pq.ParquetFile(filesystem.open_input_file(path))


def _spark_type_name(arrow_type) -> str:
    from pyspark.sql.pandas.types import from_arrow_type

    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for ds, uri, n_bytes in zip(batch["dataset"], batch["file"], batch["n_bytes"]):
            pf = _open_footer(uri)
            schema = pf.schema_arrow
            fields = [
                {"ordinal": i, "name": f.name, "type": _spark_type_name(f.type), "nullable": bool(f.nullable)}
                for i, f in enumerate(schema)
            ]
            rows.append(
                {"dataset": ds, "file": uri, "n_bytes": int(n_bytes), "n_rows": int(pf.metadata.num_rows), "fields": fields}
            )
        yield pd.DataFrame(rows, columns=["dataset", "file", "n_bytes", "n_rows", "fields"])


def footers(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """One row per Parquet file: dataset, file, stored bytes, rows and schema fields."""
    ship_package(spark)
    return list_files(spark, datasets).mapInPandas(_read_footers, FOOTER_SCHEMA)


def schema_table(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """``(dataset, file, ordinal, name, type, nullable)`` for every column of every file.

    ``type`` is Spark's simple type name of the stored column, nested types in
    full; ``nullable`` is as Spark's reader reports it, which makes every Parquet
    column nullable.
    """
    return footers(spark, datasets).select(
        "dataset", "file", F.inline("fields")
    ).withColumn("nullable", F.lit(True))


def dataset_sizes(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """Files, stored bytes and rows per dataset, from the listing and the footers."""
    return footers(spark, datasets).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )
