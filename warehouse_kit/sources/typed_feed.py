"""Feeds of files and folders read into declared column types, with unreadable lines kept aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warehouse_kit.operators.feeds import entry_name
from warehouse_kit.session import local_path, run_dir, stored_once
from warehouse_kit.sources.feeds import field_of, has_all_fields, header_columns, list_feed_files, read_fields, sniff_headers


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """``text`` as ``data_type``; NULL when it is not written plainly in that type or does not fit.

    Numbers have digits with an optional minus sign and at most the type's decimals; dates are ``yyyy-MM-dd``.
    """
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DecimalType):
        fraction = rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        form = rf"^-?\d+{fraction}\z"
    elif isinstance(data_type, T.DateType):
        form = r"^\d{4}-\d{2}-\d{2}\z"
    elif isinstance(data_type, T.IntegralType):
        form = r"^-?\d+\z"
    else:
        raise ValueError(f"no reading rule for type {data_type.simpleString()}")
    return F.when(text.rlike(form), text.try_cast(data_type))


def stage_typed_feed(
    spark: SparkSession, folder: str, pattern: str, columns: Mapping[str, str], sep: str = "|"
) -> DataFrame:
    """Every line after a header as ``outcome, path, line, row``, stored.

    ``outcome`` is ``loaded`` (its values are in ``row``), ``quarantined`` (its text is in ``line``) or ``empty``.
    Every entry of ``folder`` whose name matches ``pattern`` is read, a folder with all its files.
    Columns go by name; missing columns and empty fields are NULL.  Non-empty lines with a wrong field
    count or a value that is not readable in its column's type are quarantined.  The text is scanned once.
    """
    files = list_feed_files(spark, folder).where(entry_name(F.col("path"), local_path(folder)).rlike(pattern))
    lines, known = read_fields(stored_once(sniff_headers(files), "feed-headers"), sep, keep_empty=True)
    layouts = [header_columns(header, sep) for header in known]
    if not layouts:
        fields = ", ".join(f"`{name}`: {kind}" for name, kind in columns.items())
        return spark.createDataFrame([], f"outcome string, path string, line string, row struct<{fields}>")
    types = {name: T._parse_datatype_string(kind) for name, kind in columns.items()}
    raw = lines.select("path", "line", has_all_fields(layouts).alias("whole"), F.struct(
        *[field_of(name, layouts).alias(name) for name in columns]
    ).alias("raw"))
    typed = raw.withColumn("row", F.struct(*[typed_value(F.col("raw")[n], t).alias(n) for n, t in types.items()]))
    readable = F.col("whole")
    for name in columns:
        readable &= F.col("raw")[name].isNull() | F.col("row")[name].isNotNull()
    outcome = F.when(F.col("line") == "", "empty").when(readable, "loaded").otherwise("quarantined")
    staged = typed.withColumn("outcome", outcome).select(
        "outcome", "path", F.when(F.col("outcome") == "quarantined", F.col("line")).alias("line"),
        F.when(F.col("outcome") == "loaded", F.col("row")).alias("row"),
    )
    path = run_dir(spark, "feed-lines")
    staged.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def typed_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded rows of a staged feed, and its quarantined lines ``path, line``."""
    return staged.where("outcome = 'loaded'").select("row.*"), staged.where("outcome = 'quarantined'").select("path", "line")


def read_typed_feed(
    spark: SparkSession, folder: str, pattern: str, columns: Mapping[str, str], sep: str = "|"
) -> tuple[DataFrame, DataFrame]:
    """Rows with the declared ``columns`` (normalized name to type), and quarantined lines ``path, line``."""
    return typed_rows(stage_typed_feed(spark, folder, pattern, columns, sep))
