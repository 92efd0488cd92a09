"""Landed feed lines as a table ``(path, line_no, line)``: headers, name mapping, bad lines, summaries.

These checks run over the raw line table of a landing area, before or beside
the Parquet ingest.  Each file's header (line 1) is joined back to its lines by
path, so no file is ever gathered into a single task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.functions.text import normalize_name_col

# File-name pattern of the policy feed (the rest of a landing folder is ignored).
FEED_PATTERN = r"PAS_\d{6}\.txt$"


def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column, sep: str) -> Column:
    return F.split(line, re.escape(sep), -1)


def feed_lines_of(lines: DataFrame, pattern: str = FEED_PATTERN) -> DataFrame:
    """Lines of the files whose name contains a match of ``pattern``."""
    return lines.where(file_name(F.col("path")).rlike(pattern))


def headers(lines: DataFrame, pattern: str = FEED_PATTERN, sep: str = "|") -> DataFrame:
    """Per matching file: its header text (line 1 without a trailing CR) and field count."""
    first = feed_lines_of(lines, pattern).where(F.col("line_no") == 1)
    return first.select(
        "path",
        strip_cr(F.col("line")).alias("header"),
        F.size(split_fields(strip_cr(F.col("line")), sep)).alias("n_expected"),
    )


def header_names(lines: DataFrame, pattern: str = FEED_PATTERN, sep: str = "|") -> DataFrame:
    """Each raw header name with its normalized column name and whether it collides in its header."""
    distinct = headers(lines, pattern, sep).select("header").distinct()
    names = distinct.select("header", F.posexplode(split_fields(F.col("header"), sep)).alias("ordinal", "raw_name"))
    names = names.withColumn("column_name", normalize_name_col(F.col("raw_name")))
    same = Window.partitionBy("header", "column_name")
    return names.select(
        "header",
        F.col("ordinal").cast("int"),
        "raw_name",
        "column_name",
        (F.count(F.lit(1)).over(same) > 1).alias("collides"),
    )


def _classified(lines: DataFrame, pattern: str, sep: str) -> DataFrame:
    heads = headers(lines, pattern, sep).select("path", "n_expected")
    data = feed_lines_of(lines, pattern).where(F.col("line_no") > 1).join(heads, "path")
    text = strip_cr(F.col("line"))
    return data.withColumns(
        {
            "_empty": text == "",
            "n_fields": F.size(split_fields(text, sep)).cast("int"),
        }
    )


def bad_lines(lines: DataFrame, pattern: str = FEED_PATTERN, sep: str = "|") -> DataFrame:
    """Non-empty data lines whose field count differs from their file's header."""
    c = _classified(lines, pattern, sep)
    return c.where(~F.col("_empty") & (F.col("n_fields") != F.col("n_expected"))).select(
        "path", "line_no", "n_fields", F.col("n_expected").cast("int"), "line"
    )


def file_summary(lines: DataFrame, pattern: str = FEED_PATTERN, sep: str = "|") -> DataFrame:
    """Per matching file: normalized header, loaded, quarantined and empty lines, CRLF endings."""
    heads = headers(lines, pattern, sep).select(
        "path",
        F.array_join(F.transform(split_fields(F.col("header"), sep), normalize_name_col), ",").alias("columns"),
    )
    c = _classified(lines, pattern, sep)
    counts = c.groupBy("path").agg(
        F.count_if(~F.col("_empty") & (F.col("n_fields") == F.col("n_expected"))).alias("n_data_rows"),
        F.count_if(~F.col("_empty") & (F.col("n_fields") != F.col("n_expected"))).alias("n_bad_lines"),
        F.count_if(F.col("_empty")).alias("n_empty_lines"),
    )
    crlf = feed_lines_of(lines, pattern).groupBy("path").agg(F.bool_or(F.col("line").endswith("\r")).alias("has_crlf"))
    zero = F.lit(0).cast("bigint")
    return (
        heads.join(counts, "path", "left")
        .join(crlf, "path", "left")
        .select(
            "path",
            "columns",
            F.coalesce("n_data_rows", zero).alias("n_data_rows"),
            F.coalesce("n_bad_lines", zero).alias("n_bad_lines"),
            F.coalesce("n_empty_lines", zero).alias("n_empty_lines"),
            "has_crlf",
        )
    )


def entry_name(path: Column, folder: str) -> Column:
    """Name of the file or folder directly under ``folder`` that a path belongs to; empty for other paths."""
    return F.regexp_extract(path, f"(?:^|/){re.escape(folder.strip('/'))}/([^/]+)", 1)


def schema_drift(lines: DataFrame, folder: str, pattern: str, sep: str = "|") -> DataFrame:
    """Columns that each monthly delivery of a sender adds or drops against that sender's previous one.

    A delivery is an entry of ``folder``, a file or a folder of part files, named by sender and month
    (``...yyyymm.txt``).  Names are compared as the ingest normalizes them.
    """
    heads = lines.where("line_no = 1").withColumn("entry", entry_name(F.col("path"), folder))
    names = F.transform(split_fields(strip_cr(F.col("line")), sep), normalize_name_col)
    # Few distinct names per entry, however many part files it has.
    entries = (
        heads.where(F.col("entry").rlike(pattern))
        .select("entry", F.explode(names).alias("name"))
        .groupBy("entry").agg(F.collect_set("name").alias("names"))
        .withColumn("feed_month", F.regexp_extract("entry", r"(\d{6})\.txt$", 1))
        .withColumn("sender", F.regexp_replace("entry", r"\d{6}\.txt$", ""))
    )
    before = F.lag(F.struct("entry", "names")).over(Window.partitionBy("sender").orderBy("feed_month"))
    compared = entries.withColumn("before", before).where("before is not null")
    labelled = lambda names, change: F.transform(names, lambda name: F.struct(name.alias("name"), F.lit(change).alias("change")))
    changes = F.concat(
        labelled(F.array_except("names", "before.names"), "added"),
        labelled(F.array_except("before.names", "names"), "dropped"),
    )
    return compared.select("entry", "feed_month", F.col("before.entry").alias("previous_entry"), F.inline(changes)).select(
        "entry", "feed_month", "previous_entry", F.col("name").alias("column_name"), "change"
    )
