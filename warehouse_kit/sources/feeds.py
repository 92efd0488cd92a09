"""Landing folders of delimited feed files: listing, header sniffing and reading into one table.

All files are read in one scan, whatever their headers: each distinct header is a layout that says at which
position a column stands, so files whose columns come in another order are combined by name.  Lines whose
field count differs from their header's are kept aside (quarantined).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions.text import month_key, normalize_name
from warehouse_kit.operators.feeds import split_fields, strip_cr
from warehouse_kit.session import local_path, run_dir, ship_package, stored_once
from warehouse_kit.sources.landing import deal_names, list_files, read_lines

log = logging.getLogger(__name__)


def _col(name: str) -> Column:
    """A column by its exact name (names may contain dots)."""
    return F.col("`" + name.replace("`", "``") + "`")


def list_feed_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Files of a landing folder (recursively): ``path, file_name, matches, n_bytes``.

    ``matches`` is true when the file name contains a match of ``pattern``
    (case-sensitive); without a pattern every file matches.  Empty files and
    names starting with ``_`` or ``.`` count like any other.  File contents are not read.
    """
    name = F.regexp_extract(F.col("path"), r"[^/]*$", 0)
    matches = name.rlike(pattern) if pattern else F.lit(True)
    return list_files(spark, folder).select("path", name.alias("file_name"), matches.alias("matches"), "n_bytes")


def count_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Lines per file (``\\n``-separated, empty lines included, so an empty file has one): ``path, n_lines``."""
    lines = read_lines(files.select("path", "n_bytes", F.lit(0).alias("layout")))
    return lines.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("n_lines"))


def _first_line(uri: str) -> str:
    if uri.startswith("file:") or "://" not in uri:
        with open(local_path(uri), "rb") as fh:
            raw = fh.readline()
    else:
        from pyarrow import fs

        filesystem, p = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(p) as fh:
            raw = b""
            while b"\n" not in raw and (more := fh.read(1 << 20)):
                raw += more
            raw = raw.split(b"\n", 1)[0]
    return raw.decode("utf-8").removesuffix("\n").removesuffix("\r")


def sniff_headers(files: DataFrame) -> DataFrame:
    """``files`` (``path, n_bytes``) with the ``header`` of each, read on executors (only the first line is read)."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(header=[_first_line(p) for p in batch["path"]])

    return deal_names(files.select("path", "n_bytes")).mapInPandas(read, "path string, n_bytes long, header string")


def normalize_columns(df: DataFrame) -> DataFrame:
    """``df`` with every column name normalized (one rename); raises when two names collide."""
    names = _unique_names([normalize_name(c) for c in df.columns], ",".join(df.columns))
    return df.toDF(*names)


def header_columns(header: str, sep: str) -> list[str]:
    """Normalized column names of a header; raises when two names normalize alike."""
    return _unique_names([normalize_name(n) for n in header.split(sep)], header)


def _unique_names(names: list[str], header: str) -> list[str]:
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"header {header!r} has names that normalize to the same column: {clashes}")
    return names


@dataclass
class FeedRead:
    """Rows of a feed read: loaded rows by normalized name, quarantined lines, column order."""

    rows: DataFrame
    quarantine: DataFrame
    columns: list[str]


def read_fields(headers: DataFrame, sep: str = "|", keep_empty: bool = False) -> tuple[DataFrame, list[str]]:
    """Data lines of files with a header (``path, n_bytes, header``), and the distinct headers by first path.

    Lines come as ``path, layout, line, fields``: ``layout`` is the place of the file's header in the list.
    Empty lines (left out unless ``keep_empty``) and files without a header have no data.  A carriage return before a newline is no part of a line.
    """
    variants = headers.where("header <> ''").groupBy("header").agg(F.min("path").alias("first")).orderBy("first")
    known = [r["header"] for r in variants.collect()]
    layouts = headers.sparkSession.createDataFrame(list(enumerate(known)), "layout int, header string")
    lines = read_lines(headers.join(layouts, "header")).where("at > 0").select("path", "layout", strip_cr(F.col("line")).alias("line"))
    return (lines if keep_empty else lines.where("line <> ''")).withColumn("fields", split_fields(F.col("line"), sep)), known


def _of_layout(numbers: Iterable[int]) -> Column:
    """The number that stands at a line's layout.

    They are one literal, as a feed of many senders has thousands of layouts.
    """
    return F.get(F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>"), F.col("layout"))


def field_of(column: str, layouts: Sequence[Sequence[str]]) -> Column:
    """A line's text for ``column``, found by the line's layout; NULL if the layout lacks it or the field is empty."""
    # Nothing stands at place -1.
    place = _of_layout(names.index(column) if column in names else -1 for names in layouts)
    return F.nullif(F.get("fields", place), F.lit(""))


def has_all_fields(layouts: Sequence[Sequence[str]]) -> Column:
    """Whether a line has as many fields as its header."""
    return F.size("fields") == _of_layout(map(len, layouts))


def read_feed(
    spark: SparkSession,
    headers: DataFrame,
    sep: str = "|",
    numeric_columns: Sequence[str] = (),
    by_name: bool = True,
) -> FeedRead:
    """Read headed delimited files, given as ``path, n_bytes, header``, into one table.

    Values stay text as written (empty fields are NULL) except
    ``numeric_columns``, cast to double.  Column order follows the first
    file's header (path order), later columns appended.  With
    ``by_name=False`` files combine by position under the first header instead,
    and a header that merely reorders the first one raises (its values would
    land in the wrong columns).  ``rows`` carries the source file in ``_file``;
    ``quarantine`` holds ``(path, line)`` of lines with the wrong field count.
    The text is scanned once and stored.
    """
    lines, known = read_fields(headers, sep)
    layouts = [header_columns(header, sep) for header in known]
    if not layouts:
        return FeedRead(spark.createDataFrame([], "_file string"), spark.createDataFrame([], "path string, line string"), [])
    first = layouts[0]
    if not by_name:
        for header, names in zip(known, layouts):
            if names != first and sorted(names) == sorted(first):
                raise ValueError(f"header {header!r} reorders the first header; combine by name instead")
            if len(names) != len(first):
                raise ValueError(f"header {header!r} has {len(names)} fields, the first header {len(first)}")
        layouts = [first] * len(layouts)
    order = list(dict.fromkeys(name for names in layouts for name in names))
    values = [field_of(name, layouts).alias(name) for name in order]
    whole = has_all_fields(layouts)
    staged = lines.select("path", whole.alias("whole"), F.when(~whole, F.col("line")).alias("line"), F.when(whole, F.struct(*values)).alias("row"))
    path = run_dir(spark, "feed-lines")
    staged.write.partitionBy("whole").parquet(path)
    staged = spark.read.schema(staged.schema).parquet(path)
    rows = staged.where("whole").select("row.*", F.col("path").alias("_file"))
    rows = rows.withColumns({c: _col(c).try_cast("double") for c in numeric_columns if c in order})
    return FeedRead(rows, staged.where("not whole").select("path", "line"), order)


def landing_headers(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``path, n_bytes, header`` of every matching file of a landing folder, stored."""
    return stored_once(sniff_headers(list_feed_files(spark, folder, pattern).where("matches")), "feed-headers")


def stamp_month(rows: DataFrame, date_proxy: str, partition_col: str = "date_pull") -> DataFrame:
    """Adds the ``yyyyMM`` month key sliced from the date proxy column (normalized name)."""
    return rows.withColumn(partition_col, month_key(_col(normalize_name(date_proxy))))


def write_partitioned(df: DataFrame, dest: str, partition_col: str | None, mode: str = "overwrite") -> None:
    """Parquet at ``dest``, partitioned when a column is given; files balanced across tasks."""
    writer_df = df.hint("rebalance", partition_col) if partition_col else df
    writer = writer_df.write.mode(mode)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(dest)


def report_schema(df: DataFrame) -> str:
    """Log and return the schema of an ingested table."""
    text = df.schema.simpleString()
    log.info("feed output schema: %s", text)
    return text
