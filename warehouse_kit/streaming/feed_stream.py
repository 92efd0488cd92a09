"""Incremental feed ingest: new files of a landing folder processed once each, across restarts.

The landing folder is read as a stream of files (names and sizes only); each
micro-batch runs the batch ingest on its files and writes them under
``date_pull=<month>/ingest_batch=<id>`` with dynamic partition overwrite, so a
micro-batch replayed after a failure replaces exactly its own output.  Spark's file
stream does not see files whose names start with ``_`` or ``.``; the batch ingest does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from warehouse_kit.operators.feeds import FEED_PATTERN
from warehouse_kit.session import stored_once
from warehouse_kit.sources import feeds as feed_src

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_COL = "ingest_batch"
#: Bytes of new files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def start_feed_stream(
    spark: SparkSession,
    source: str,
    dest: str,
    checkpoint: str,
    sep: str = "|",
    date_proxy: str = "As Of Date",
    pattern: str = FEED_PATTERN,
    numeric_columns: Sequence[str] = ("balance____",),
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental ingest of ``source`` into ``dest`` (quarantine in ``<dest>_quarantine``).

    A micro-batch takes new files up to ``BATCH_BYTES``, or ``max_files`` of them if given.  Each has its fixed
    cost, so a landing folder of many small files should be limited by bytes.
    """
    reader = spark.readStream.schema(FILE_SCHEMA).format("binaryFile").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    files = reader.load(source).select("path", F.col("length").alias("n_bytes"))
    quarantine = f"{dest.rstrip('/')}_quarantine"
    # A new checkpoint starts with all files again, so its first output replaces what an earlier one left.
    replace = False

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal replace
        replace = replace or batch_id == 0
        matching = batch.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(pattern))
        read = feed_src.read_feed(spark, stored_once(feed_src.sniff_headers(matching), "feed-headers"), sep, numeric_columns)
        if not read.columns:
            return
        overwrite = "static" if replace else "dynamic"
        rows = feed_src.stamp_month(read.rows.drop("_file"), date_proxy).withColumn(BATCH_COL, F.lit(batch_id))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy("date_pull", BATCH_COL)
            .parquet(dest)
        )
        (
            read.quarantine.withColumn(BATCH_COL, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(BATCH_COL)
            .parquet(quarantine)
        )
        replace = False

    writer = files.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, dest: str, columns: Sequence[str]) -> DataFrame:
    """Rows ingested so far, with the month key kept as text."""
    inferred = spark.read.parquet(dest).schema
    fields = [f for f in inferred.fields if f.name not in ("date_pull", BATCH_COL)]
    schema = T.StructType(fields + [T.StructField("date_pull", T.StringType()), T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(schema).parquet(dest).select(*[F.col("`" + c.replace("`", "``") + "`") for c in columns])
