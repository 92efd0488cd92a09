"""Running aggregates over the staged fact as its rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warehouse_kit.functions.text import month_key, usable_code
from warehouse_kit.operators.profile import exact_money
from warehouse_kit.session import run_dir
from warehouse_kit.tables import read_table, table_path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """Stream path of table ``name``: a glob matching exactly ``<name>.parquet``.

    A file stream needs a folder or a glob; the glob matches the table whether
    it is one file or a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _publish_complete(output: str):
    """foreachBatch sink writing the whole (small) aggregate table each micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return publish


def unmapped_code_counts(stream: DataFrame, dim: DataFrame, code: str = "lob_cd") -> DataFrame:
    """Running row counts of usable codes equal to no dimension code (stream-static anti join)."""
    usable = stream.where(usable_code(F.col(code)))
    return usable.join(dim.select(code).distinct(), code, "left_anti").groupBy(code).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def balance_by_month(stream: DataFrame) -> DataFrame:
    """Running rows and exact balance totals per month key; late rows update their month.

    There is no watermark: a month's state is kept for as long as rows for it
    may come, and the state is one row per month.
    """
    return stream.withColumn("date_pull", month_key(F.col("as_of_date"))).groupBy("date_pull").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(exact_money(F.col("balance"))).cast("decimal(38,2)").alias("total_balance"),
    )


def run_complete(agg: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start an aggregate in complete mode, publishing the full table to ``output`` per micro-batch."""
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_publish_complete(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_unmapped_code_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Unknown-code counts over the staged fact read as a stream; the published table once caught up."""
    work = run_dir(spark, "stream-unmapped")
    output = output or f"{work}/counts"
    schema = read_table(spark, tables_dir, "pas_fact").schema
    stream = read_stream(spark, table_stream_path(tables_dir, "pas_fact"), schema)
    dim = spark.read.parquet(table_path(tables_dir, "lob_dim"))
    run_complete(unmapped_code_counts(stream, dim), output, checkpoint or f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(output)


def stream_balance_by_month(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Month totals over the staged fact read as a stream; the published table once caught up."""
    work = run_dir(spark, "stream-balance")
    output = output or f"{work}/totals"
    schema = read_table(spark, tables_dir, "pas_fact").schema
    stream = read_stream(spark, table_stream_path(tables_dir, "pas_fact"), schema)
    run_complete(balance_by_month(stream), output, checkpoint or f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(output)


STREAM_UNMAPPED_CODE_COUNTS_SQL = """
SELECT lob_cd, count(*) AS n_rows FROM pas_fact
WHERE lob_cd IS NOT NULL AND trim(lob_cd, ' ') <> '' AND lob_cd NOT IN (SELECT lob_cd FROM lob_dim)
GROUP BY lob_cd
"""

STREAM_BALANCE_BY_MONTH_SQL = """
SELECT substr(as_of_date, 1, 4) || substr(as_of_date, 6, 2) AS date_pull, count(*) AS n_rows,
       CAST(sum(CASE WHEN balance IS NOT NULL AND NOT isnan(balance)
                     THEN CAST(balance AS DECIMAL(18, 2)) END) AS DECIMAL(38, 2)) AS total_balance
FROM pas_fact GROUP BY 1
"""
