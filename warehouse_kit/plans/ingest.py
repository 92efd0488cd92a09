"""Feed ingestion: landing folder to a month-partitioned, registered Parquet table, and line checks.

:func:`ingest_feed` is the batch ingest of one feed.  The line-table jobs
(:func:`normalize_feed_headers`, :func:`feed_bad_lines`,
:func:`feed_file_summary`, :func:`infer_feed_schema`) check the raw landed
lines (``feed_lines``) of the same feeds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions.text import month_key
from warehouse_kit.operators import feeds as line_ops
from warehouse_kit.operators.feeds import entry_name
from warehouse_kit.operators.infer import infer_types, widest_type
from warehouse_kit.session import local_path, stored_once
from warehouse_kit.sources import feeds as feed_src
from warehouse_kit.sources.catalog import publish_table, register_table
from warehouse_kit.sources.landing import list_files
from warehouse_kit.sources.typed_feed import stage_typed_feed, typed_rows
from warehouse_kit.tables import read_table

FEED_PATTERN = line_ops.FEED_PATTERN
DATE_PROXY = "As Of Date"
PARTITION_COL = "date_pull"
NUMERIC_COLUMNS = ("balance____",)

# The premium feed: name of its entries, and its columns by normalized header name.
PREMIUM_FOLDER = "landing/prem"
PREMIUM_PATTERN = r"PREM_\d{6}\.txt$"
PREMIUM_COLUMNS = {
    "policy_no": "string",
    "premium____": "decimal(12,2)",
    "eff_date": "date",
    "term__months_": "int",
    "agent_code": "string",
    "commission____": "decimal(12,2)",
    "region": "string",
}
# The policy feed's columns, where it is landed with declared types.
POLICY_COLUMNS = {
    "acct_id": "string",
    "lob_cd": "string",
    "balance____": "decimal(12,2)",
    "as_of_date": "string",
    "branch__code_": "string",
    "status": "string",
}


def ingest_feed(
    spark: SparkSession,
    source: str,
    dest: str,
    sep: str = "|",
    date_proxy: str = DATE_PROXY,
    partition_col: str | None = PARTITION_COL,
    pattern: str | None = FEED_PATTERN,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    database: str | None = None,
    table: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Land the matching files of ``source`` as Parquet at ``dest``, replacing earlier output.

    Header names are normalized (a collision raises), files are combined by
    name, the month key is sliced from the date proxy, lines with the wrong
    field count go to ``quarantine`` (default ``<dest>_quarantine``), and the
    output is partitioned by ``partition_col`` and optionally registered as
    ``database.table``.  Returns the stored rows.
    """
    headers = feed_src.landing_headers(spark, source, pattern)
    read = feed_src.read_feed(spark, headers, sep, numeric_columns)
    rows = read.rows.drop("_file")
    if partition_col:
        rows = feed_src.stamp_month(rows, date_proxy, partition_col)
    feed_src.write_partitioned(rows, dest, partition_col)
    read.quarantine.write.mode("overwrite").parquet(quarantine or f"{dest.rstrip('/')}_quarantine")
    schema = rows.schema
    stored = spark.read.schema(schema).parquet(dest)
    if table:
        stored = register_table(spark, database or "default", table, dest, partition_col, schema=schema)
    feed_src.report_schema(stored)
    return stored.select(*[F.col("`" + f.name.replace("`", "``") + "`") for f in schema.fields])


@dataclass(frozen=True)
class Feed:
    """A configured feed: its landing folder, the names of its entries, its columns with types, its table.

    ``date_column`` gives each row's month key.
    """

    name: str
    folder: str
    pattern: str
    columns: Mapping[str, str]
    date_column: str
    table: str


PREMIUM_FEED = Feed("prem", PREMIUM_FOLDER, PREMIUM_PATTERN, PREMIUM_COLUMNS, "eff_date", "premium_feed")
POLICY_FEED = Feed("pas", "landing/pas", FEED_PATTERN, POLICY_COLUMNS, "as_of_date", "policy_feed")


def _publish_feed(spark: SparkSession, staged: DataFrame, feed: Feed, database: str) -> DataFrame:
    rows, bad = typed_rows(staged)
    publish_table(spark, bad, database, f"{feed.table}_quarantine")
    date = F.col(feed.date_column)
    month = F.date_format(date, "yyyyMM") if feed.columns[feed.date_column] == "date" else month_key(date)
    stored = publish_table(spark, rows.withColumn(PARTITION_COL, month), database, feed.table, partition_col=PARTITION_COL)
    feed_src.report_schema(stored)
    return stored


def ingest_premium_feed(spark: SparkSession, source: str, database: str = "warehouse") -> DataFrame:
    """Land the premium feed's files and folders as a table with declared types, partitioned by month.

    Lines that cannot be read are published as ``premium_feed_quarantine``.  Both replace earlier output.
    """
    staged = stage_typed_feed(spark, source, PREMIUM_PATTERN, PREMIUM_COLUMNS)
    return _publish_feed(spark, staged, PREMIUM_FEED, database)


def land_feeds(
    spark: SparkSession, root: str, feeds: Sequence[Feed] = (POLICY_FEED, PREMIUM_FEED), database: str = "warehouse"
) -> DataFrame:
    """Land every feed below ``root`` as its own table and return a log of all landing entries.

    The log has one row per file or folder directly in a feed's folder, hidden and empty ones included, with
    its files and its loaded, quarantined and empty lines; these are NULL for names that are not the feed's.
    """
    logs = []
    for feed in feeds:
        folder = f"{root}/{feed.folder}"
        entry = entry_name(F.col("path"), local_path(folder)).alias("entry")
        staged = stage_typed_feed(spark, folder, feed.pattern, feed.columns)
        _publish_feed(spark, staged, feed, database)
        outcomes = {"n_loaded": "loaded", "n_quarantined": "quarantined", "n_empty": "empty"}
        counts = staged.groupBy(entry).agg(*[F.count_if(F.col("outcome") == o).alias(c) for c, o in outcomes.items()])
        entries = list_files(spark, folder, folders=True).groupBy(entry).agg(F.count("n_bytes").alias("n_files"))
        matches = F.col("entry").rlike(feed.pattern)
        logs.append(entries.join(counts, "entry", "left").select(
            F.lit(feed.name).alias("feed"), "entry", matches.alias("matches"), "n_files",
            *[F.when(matches, F.coalesce(c, F.lit(0))).alias(c) for c in outcomes],
        ))
    return stored_once(reduce(DataFrame.union, logs), "landing-log")


def ingest_feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that each premium delivery adds or drops against the same sender's previous one."""
    return line_ops.schema_drift(read_table(spark, tables_dir, "prem_lines"), PREMIUM_FOLDER, PREMIUM_PATTERN)


INGEST_FEED_SCHEMA_DRIFT_SQL = r"""
WITH heads AS (
  SELECT regexp_extract(path, 'landing/prem/([^/]+)', 1) AS entry,
         unnest(string_split(regexp_replace(line, '\r$', ''), '|')) AS name FROM prem_lines WHERE line_no = 1),
cols AS (SELECT DISTINCT entry, translate(lower(trim(name, ' ')), '$~ ,;{}()=-', '___________') AS column_name
         FROM heads WHERE regexp_matches(entry, 'PREM_\d{6}\.txt$')),
entries AS (SELECT entry, left(right(entry, 10), 6) AS feed_month, left(entry, -10) AS sender
            FROM (SELECT DISTINCT entry FROM cols)),
pairs AS (SELECT *, lag(entry) OVER (PARTITION BY sender ORDER BY feed_month) AS previous_entry FROM entries)
SELECT p.entry, feed_month, previous_entry, column_name, 'added' AS change
FROM pairs p JOIN cols c ON c.entry = p.entry
WHERE previous_entry IS NOT NULL AND (previous_entry, column_name) NOT IN (SELECT (entry, column_name) FROM cols)
UNION ALL
SELECT p.entry, feed_month, previous_entry, column_name, 'dropped'
FROM pairs p JOIN cols c ON c.entry = p.previous_entry
WHERE (p.entry, column_name) NOT IN (SELECT (entry, column_name) FROM cols)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def normalize_feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw header name of the matching feed files with its normalized name and collisions."""
    return line_ops.header_names(_lines(spark, tables_dir), FEED_PATTERN)


_MATCHING_SQL = "regexp_matches(regexp_extract(path, '[^/]*$', 0), 'PAS_\\d{6}\\.txt$')"
_NORMALIZE_SQL = "translate(lower(trim({0}, ' ')), '$~ ,;{{}}()=-', '___________')"

NORMALIZE_FEED_HEADERS_SQL = f"""
WITH heads AS (SELECT DISTINCT regexp_replace(line, '\\r$', '') AS header FROM feed_lines
               WHERE line_no = 1 AND {_MATCHING_SQL}),
names AS (SELECT header, CAST(generate_subscripts(string_split(header, '|'), 1) - 1 AS INTEGER) AS ordinal,
                 unnest(string_split(header, '|')) AS raw_name FROM heads),
normalized AS (SELECT *, {_NORMALIZE_SQL.format('raw_name')} AS column_name FROM names)
SELECT header, ordinal, raw_name, column_name,
       count(*) OVER (PARTITION BY header, column_name) > 1 AS collides
FROM normalized
"""


def feed_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of matching feed files whose field count differs from their header's."""
    return line_ops.bad_lines(_lines(spark, tables_dir), FEED_PATTERN)


_CLASSIFIED_SQL = f"""
heads AS (SELECT path, len(string_split(regexp_replace(line, '\\r$', ''), '|')) AS n_expected,
                 regexp_replace(line, '\\r$', '') AS header
          FROM feed_lines WHERE line_no = 1 AND {_MATCHING_SQL}),
data AS (SELECT l.path, l.line_no, l.line, h.n_expected, regexp_replace(l.line, '\\r$', '') = '' AS empty,
                CAST(len(string_split(regexp_replace(l.line, '\\r$', ''), '|')) AS INTEGER) AS n_fields
         FROM feed_lines l JOIN heads h ON h.path = l.path WHERE l.line_no > 1)
"""

FEED_BAD_LINES_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT path, line_no, n_fields, CAST(n_expected AS INTEGER) AS n_expected, line FROM data
WHERE NOT empty AND n_fields <> n_expected
"""


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matching feed file: normalized header and loaded, quarantined and empty line counts."""
    return line_ops.file_summary(_lines(spark, tables_dir), FEED_PATTERN)


FEED_FILE_SUMMARY_SQL = f"""
WITH {_CLASSIFIED_SQL},
cols AS (SELECT path, array_to_string(list_transform(string_split(header, '|'),
                 lambda n: {_NORMALIZE_SQL.format('n')}), ',') AS columns FROM heads),
counts AS (SELECT path, count(*) FILTER (WHERE NOT empty AND n_fields = n_expected) AS n_data_rows,
                  count(*) FILTER (WHERE NOT empty AND n_fields <> n_expected) AS n_bad_lines,
                  count(*) FILTER (WHERE empty) AS n_empty_lines FROM data GROUP BY path),
crlf AS (SELECT path, bool_or(suffix(line, chr(13))) AS has_crlf FROM feed_lines WHERE {_MATCHING_SQL} GROUP BY path)
SELECT c.path, c.columns, coalesce(n_data_rows, 0) AS n_data_rows, coalesce(n_bad_lines, 0) AS n_bad_lines,
       coalesce(n_empty_lines, 0) AS n_empty_lines, x.has_crlf
FROM cols c LEFT JOIN counts USING (path) LEFT JOIN crlf x USING (path)
"""


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every column of each matching feed file, and the common type across files.

    Values are taken as the ingest tokenizes them: data lines with their
    header's field count, split on the delimiter, empty fields as NULL.
    """
    lines = _lines(spark, tables_dir)
    names = line_ops.header_names(lines, FEED_PATTERN).select("header", "ordinal", "column_name")
    heads = line_ops.headers(lines, FEED_PATTERN).select("path", "header", "n_expected")
    data = line_ops.feed_lines_of(lines, FEED_PATTERN).where(F.col("line_no") > 1).join(heads, "path")
    text = line_ops.strip_cr(F.col("line"))
    fields = line_ops.split_fields(text, "|")
    valid = data.where((text != "") & (F.size(fields) == F.col("n_expected")))
    values = valid.select("path", "header", F.posexplode(fields).alias("ordinal", "value")).withColumn(
        "value", F.nullif(F.col("value"), F.lit(""))
    )
    per_file = infer_types(values.join(names, ["header", "ordinal"]), ["path", "ordinal", "column_name"])
    # Few types differ per column, however many files there are.
    common = per_file.groupBy("column_name").agg(widest_type(F.collect_set("data_type")).alias("common_type"))
    return per_file.join(common, "column_name").select(
        "path",
        F.col("ordinal").cast("int"),
        "column_name",
        "data_type",
        "common_type",
    )
