"""Reconciling two account snapshots: schemas from footers, sizes, and values by key or position."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.operators import reconcile as ops
from warehouse_kit.operators.checksums import Differences, differing_rows
from warehouse_kit.sources import parquet_meta
from warehouse_kit.tables import read_table, table_path

LEFT, RIGHT = "acct_snapshot_prev", "acct_snapshot_curr"
KEY = "acct_key"


def _datasets(tables_dir: str) -> dict[str, str]:
    return {"prev": table_path(tables_dir, LEFT), "curr": table_path(tables_dir, RIGHT)}


def snapshot_schema_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of both snapshots as stored in their Parquet footers."""
    table = parquet_meta.schema_table(spark, _datasets(tables_dir))
    return table.select("dataset", "ordinal", "name", "type", "nullable").distinct()


_TYPE_NAME = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
  WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END"""

_SCHEMAS_SQL = f"""
schemas AS (
  SELECT CASE table_name WHEN 'acct_snapshot_prev' THEN 'prev' ELSE 'curr' END AS dataset,
         CAST(column_index - 1 AS INTEGER) AS ordinal, column_name AS name, {_TYPE_NAME} AS type, true AS nullable
  FROM duckdb_columns() WHERE table_name IN ('acct_snapshot_prev', 'acct_snapshot_curr'))
"""

SNAPSHOT_SCHEMA_TABLE_SQL = f"WITH {_SCHEMAS_SQL} SELECT dataset, ordinal, name, type, nullable FROM schemas"


def _schema_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    table = snapshot_schema_table(spark, tables_dir)
    return table.where(F.col("dataset") == "prev"), table.where(F.col("dataset") == "curr")


def compare_snapshot_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields (name and full type) present on one side only; no rows means same schema."""
    left, right = _schema_sides(spark, tables_dir)
    return ops.diff_columns(left, right, by="fields")


COMPARE_SNAPSHOT_SCHEMAS_SQL = f"""
WITH {_SCHEMAS_SQL},
l AS (SELECT * FROM schemas WHERE dataset = 'prev'), r AS (SELECT * FROM schemas WHERE dataset = 'curr')
SELECT 'left_only' AS side, ordinal, name, type FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.name = l.name AND r.type = l.type)
UNION ALL
SELECT 'right_only' AS side, ordinal, name, type FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.name = l.name AND r.type = l.type)
"""


def compare_snapshot_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names present on one side only (types ignored)."""
    left, right = _schema_sides(spark, tables_dir)
    return ops.diff_columns(left, right, by="names")


COMPARE_SNAPSHOT_COLUMN_NAMES_SQL = f"""
WITH {_SCHEMAS_SQL},
l AS (SELECT * FROM schemas WHERE dataset = 'prev'), r AS (SELECT * FROM schemas WHERE dataset = 'curr')
SELECT 'left_only' AS side, ordinal, name FROM l WHERE name NOT IN (SELECT name FROM r)
UNION ALL
SELECT 'right_only' AS side, ordinal, name FROM r WHERE name NOT IN (SELECT name FROM l)
"""


def snapshot_dataset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, stored bytes and rows of each compared dataset."""
    return parquet_meta.dataset_sizes(spark, _datasets(tables_dir))


def _aligned(spark: SparkSession, tables_dir: str, abs_tol: float = 0.0, rel_tol: float = 0.0) -> DataFrame:
    left = read_table(spark, tables_dir, LEFT)
    right = read_table(spark, tables_dir, RIGHT)
    return ops.align_rows(left, right, keys=[KEY], abs_tol=abs_tol, rel_tol=rel_tol)


def _differences(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Differences]:
    """Aligned rows of the parts in which the snapshots differ."""
    found = differing_rows(read_table(spark, tables_dir, LEFT), read_table(spark, tables_dir, RIGHT), [KEY])
    return ops.align_rows(found.left, found.right, keys=[KEY]), found


def align_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows paired by account key and occurrence, with an equality flag per shared column."""
    aligned = _aligned(spark, tables_dir)
    return aligned.select(KEY, "occurrence", "status", "amount_eq", "qty_eq", "opened_eq", "region_eq")


def _side_sql(table: str) -> str:
    return f"""(
  SELECT *, row_number() OVER (PARTITION BY acct_key
           ORDER BY amount ASC NULLS FIRST, qty ASC NULLS FIRST, opened ASC NULLS FIRST, region ASC NULLS FIRST) AS occurrence
  FROM (SELECT acct_key, CASE WHEN NOT isnan(amount) THEN amount END AS amount, qty, opened, region FROM {table}))"""


def _aligned_sql(amount_eq: str = "l.amount IS NOT DISTINCT FROM r.amount",
                 qty_eq: str = "l.qty IS NOT DISTINCT FROM r.qty") -> str:
    return f"""
aligned AS (
  SELECT coalesce(l.acct_key, r.acct_key) AS acct_key, CAST(coalesce(l.occurrence, r.occurrence) AS INTEGER) AS occurrence,
         CASE WHEN l.acct_key IS NOT NULL AND r.acct_key IS NOT NULL THEN 'both'
              WHEN l.acct_key IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
         l.amount AS amount_l, r.amount AS amount_r, l.qty AS qty_l, r.qty AS qty_r,
         l.opened AS opened_l, r.opened AS opened_r, l.region AS region_l, r.region AS region_r,
         CASE WHEN l.acct_key IS NOT NULL AND r.acct_key IS NOT NULL THEN {amount_eq} END AS amount_eq,
         CASE WHEN l.acct_key IS NOT NULL AND r.acct_key IS NOT NULL THEN {qty_eq} END AS qty_eq,
         CASE WHEN l.acct_key IS NOT NULL AND r.acct_key IS NOT NULL THEN l.opened IS NOT DISTINCT FROM r.opened END AS opened_eq,
         CASE WHEN l.acct_key IS NOT NULL AND r.acct_key IS NOT NULL THEN l.region IS NOT DISTINCT FROM r.region END AS region_eq
  FROM {_side_sql('acct_snapshot_prev')} l
  FULL OUTER JOIN {_side_sql('acct_snapshot_curr')} r ON l.acct_key = r.acct_key AND l.occurrence = r.occurrence)
"""


ALIGN_SNAPSHOT_ROWS_SQL = f"""
WITH {_aligned_sql()}
SELECT acct_key, occurrence, status, amount_eq, qty_eq, opened_eq, region_eq FROM aligned
"""


def _columns_equal(spark: SparkSession, tables_dir: str) -> bool:
    left = read_table(spark, tables_dir, LEFT)
    right = read_table(spark, tables_dir, RIGHT)
    return set(left.columns) == set(right.columns)


def reconcile_snapshots_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed reconciliation counts and the match verdict."""
    aligned, found = _differences(spark, tables_dir)
    return ops.summary(aligned, _columns_equal(spark, tables_dir), found.n_equal)


_COLUMNS_EQUAL_SQL = """(
  (SELECT count(*) FROM (SELECT column_name FROM duckdb_columns() WHERE table_name = 'acct_snapshot_prev'
                         EXCEPT SELECT column_name FROM duckdb_columns() WHERE table_name = 'acct_snapshot_curr')) = 0
  AND (SELECT count(*) FROM (SELECT column_name FROM duckdb_columns() WHERE table_name = 'acct_snapshot_curr'
                         EXCEPT SELECT column_name FROM duckdb_columns() WHERE table_name = 'acct_snapshot_prev')) = 0)"""

_SUMMARY_SELECT = f"""
SELECT count(*) FILTER (WHERE status <> 'right_only') AS n_left,
       count(*) FILTER (WHERE status <> 'left_only') AS n_right,
       count(*) FILTER (WHERE status = 'both') AS n_both,
       count(*) FILTER (WHERE status = 'left_only') AS n_left_only,
       count(*) FILTER (WHERE status = 'right_only') AS n_right_only,
       count(*) FILTER (WHERE status = 'both' AND NOT (amount_eq AND qty_eq AND opened_eq AND region_eq)) AS n_unequal,
       {_COLUMNS_EQUAL_SQL} AS columns_equal,
       {_COLUMNS_EQUAL_SQL} AND count(*) FILTER (WHERE status <> 'both') = 0
         AND count(*) FILTER (WHERE status = 'both' AND NOT (amount_eq AND qty_eq AND opened_eq AND region_eq)) = 0 AS matches
FROM aligned
"""

RECONCILE_SNAPSHOTS_SUMMARY_SQL = f"WITH {_aligned_sql()} {_SUMMARY_SELECT}"


def reconcile_snapshots_tolerant(
    spark: SparkSession, tables_dir: str, abs_tol: float = 0.005, rel_tol: float = 0.0
) -> DataFrame:
    """Keyed reconciliation treating numeric differences within the tolerance as equal."""
    return ops.summary(_aligned(spark, tables_dir, abs_tol, rel_tol), _columns_equal(spark, tables_dir))


def _tolerant(c: str) -> str:
    return (f"CASE WHEN l.{c} IS NULL AND r.{c} IS NULL THEN true WHEN l.{c} IS NULL OR r.{c} IS NULL THEN false "
            f"ELSE abs(l.{c} - r.{c}) <= 0.005 + 0.0 * abs(r.{c}) END")


RECONCILE_SNAPSHOTS_TOLERANT_SQL = f"WITH {_aligned_sql(_tolerant('amount'), _tolerant('qty'))} {_SUMMARY_SELECT}"


def reconcile_snapshots_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared column: types on each side, unequal pairs, largest difference, one-sided NULLs."""
    aligned, found = _differences(spark, tables_dir)
    return ops.column_report(aligned, found.left, found.right, found.numbers)


RECONCILE_SNAPSHOTS_COLUMNS_SQL = f"""
WITH {_aligned_sql()}
SELECT 'acct_key' AS column_name, 'bigint' AS left_type, 'bigint' AS right_type, CAST(0 AS BIGINT) AS n_unequal,
       CASE WHEN count(*) FILTER (WHERE status = 'both') > 0 THEN 0.0 END AS max_abs_diff, CAST(0 AS BIGINT) AS n_null_diff
FROM aligned
UNION ALL
SELECT 'amount', 'double', 'double', count(*) FILTER (WHERE status = 'both' AND NOT amount_eq),
       max(abs(amount_l - amount_r)) FILTER (WHERE status = 'both'),
       count(*) FILTER (WHERE status = 'both' AND (amount_l IS NULL) <> (amount_r IS NULL)) FROM aligned
UNION ALL
SELECT 'qty', 'int', 'bigint', count(*) FILTER (WHERE status = 'both' AND NOT qty_eq),
       CAST(max(abs(qty_l - qty_r)) FILTER (WHERE status = 'both') AS DOUBLE),
       count(*) FILTER (WHERE status = 'both' AND (qty_l IS NULL) <> (qty_r IS NULL)) FROM aligned
UNION ALL
SELECT 'opened', 'date', 'date', count(*) FILTER (WHERE status = 'both' AND NOT opened_eq), NULL,
       count(*) FILTER (WHERE status = 'both' AND (opened_l IS NULL) <> (opened_r IS NULL)) FROM aligned
UNION ALL
SELECT 'region', 'string', 'string', count(*) FILTER (WHERE status = 'both' AND NOT region_eq), NULL,
       count(*) FILTER (WHERE status = 'both' AND (region_l IS NULL) <> (region_r IS NULL)) FROM aligned
"""


def reconcile_snapshots_samples(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A few example differences per column and example one-sided rows."""
    return ops.samples(_differences(spark, tables_dir)[0], [KEY], n)


RECONCILE_SNAPSHOTS_SAMPLES_SQL = f"""
WITH {_aligned_sql()}, kinds AS (
  SELECT 'amount' AS kind, acct_key, occurrence, CAST(amount_l AS VARCHAR) AS left_value, CAST(amount_r AS VARCHAR) AS right_value
  FROM aligned WHERE status = 'both' AND NOT amount_eq
  UNION ALL SELECT 'qty', acct_key, occurrence, CAST(qty_l AS VARCHAR), CAST(qty_r AS VARCHAR) FROM aligned WHERE status = 'both' AND NOT qty_eq
  UNION ALL SELECT 'opened', acct_key, occurrence, CAST(opened_l AS VARCHAR), CAST(opened_r AS VARCHAR) FROM aligned WHERE status = 'both' AND NOT opened_eq
  UNION ALL SELECT 'region', acct_key, occurrence, region_l, region_r FROM aligned WHERE status = 'both' AND NOT region_eq
  UNION ALL SELECT status, acct_key, occurrence, NULL, NULL FROM aligned WHERE status <> 'both')
SELECT kind, acct_key, occurrence, left_value, right_value FROM kinds
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY acct_key, occurrence) <= 10
"""


def reconcile_snapshots_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row i of one snapshot paired with row i of the other, in stored order."""
    left = ops.with_row_position(spark, table_path(tables_dir, LEFT))
    right = ops.with_row_position(spark, table_path(tables_dir, RIGHT))
    aligned = ops.align_rows(left, right, keys=None)
    return aligned.select(
        "position", "status", "acct_key_eq", "amount_eq", "qty_eq", "opened_eq", "region_eq"
    )


def snapshot_changed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts added, removed or changed between the snapshots; repeated keys marked ambiguous."""
    left = read_table(spark, tables_dir, LEFT)
    right = read_table(spark, tables_dir, RIGHT)
    return ops.changed_keys(left, right, KEY, "amount")


SNAPSHOT_CHANGED_ACCOUNTS_SQL = """
WITH lp AS (SELECT acct_key, CASE WHEN NOT isnan(amount) THEN amount END AS amount, qty, opened, region FROM acct_snapshot_prev),
rp AS (SELECT acct_key, CASE WHEN NOT isnan(amount) THEN amount END AS amount, qty, opened, region FROM acct_snapshot_curr),
lk AS (SELECT acct_key, count(*) AS n, any_value(amount) AS amount, any_value(qty) AS qty, any_value(opened) AS opened,
              any_value(region) AS region FROM lp GROUP BY acct_key),
rk AS (SELECT acct_key, count(*) AS n, any_value(amount) AS amount, any_value(qty) AS qty, any_value(opened) AS opened,
              any_value(region) AS region FROM rp GROUP BY acct_key),
j AS (
  SELECT coalesce(l.acct_key, r.acct_key) AS acct_key,
         CASE WHEN l.n IS NULL THEN 'added' WHEN r.n IS NULL THEN 'removed'
              WHEN l.n > 1 OR r.n > 1 THEN 'ambiguous'
              WHEN NOT (l.amount IS NOT DISTINCT FROM r.amount AND l.qty IS NOT DISTINCT FROM r.qty
                        AND l.opened IS NOT DISTINCT FROM r.opened AND l.region IS NOT DISTINCT FROM r.region)
                THEN 'changed' END AS change_type,
         CASE WHEN l.n = 1 THEN l.amount END AS old_amount, CASE WHEN r.n = 1 THEN r.amount END AS new_amount
  FROM lk l FULL OUTER JOIN rk r ON l.acct_key = r.acct_key)
SELECT * FROM j WHERE change_type IS NOT NULL
"""


# ---------------------------------------------------------------- any two datasets


@dataclass
class SchemaComparison:
    """Both schemas, the columns on one side only, per-dataset sizes and the verdict."""

    schemas: DataFrame
    one_sided: DataFrame
    sizes: DataFrame
    same: bool


def compare_schemas(spark: SparkSession, first: str, second: str, by: str = "fields") -> SchemaComparison:
    """Compare the schemas of two Parquet datasets (files or folders) from their footers only.

    Every footer on each side is read, so drift inside a folder shows as more
    than one schema for a side.  ``by`` is ``"fields"`` (name and full type) or
    ``"names"``.  A missing path raises.
    """
    datasets = {"left": first, "right": second}
    table = parquet_meta.schema_table(spark, datasets).select("dataset", "ordinal", "name", "type", "nullable").distinct()
    left = table.where(F.col("dataset") == "left")
    right = table.where(F.col("dataset") == "right")
    one_sided = ops.diff_columns(left, right, by=by)
    return SchemaComparison(table, one_sided, parquet_meta.dataset_sizes(spark, datasets), one_sided.isEmpty())


@dataclass
class TableComparison:
    """Value reconciliation of two datasets: aligned rows and the three reports."""

    aligned: DataFrame
    summary: DataFrame
    columns: DataFrame
    samples: DataFrame


def compare_tables(
    spark: SparkSession,
    first: str,
    second: str,
    keys: list[str] | None = None,
    abs_tol: float = 0.0,
    rel_tol: float = 0.0,
    samples: int = 10,
) -> TableComparison:
    """Reconcile two Parquet datasets by key, or by stored row position when no key is given.

    Position only means something when both datasets were written in the same
    order; prefer keys for anything that went through a shuffle.  Without a tolerance the
    reports align only rows of slices whose checksums differ.
    """
    if keys:
        left, right = spark.read.parquet(first), spark.read.parquet(second)
        pair_cols = list(keys)
    else:
        left, right = ops.with_row_position(spark, first), ops.with_row_position(spark, second)
        pair_cols = ["position"]
    aligned = ops.align_rows(left, right, keys=keys, abs_tol=abs_tol, rel_tol=rel_tol)
    columns_equal = set(spark.read.parquet(first).columns) == set(spark.read.parquet(second).columns)
    found, reported = Differences(left, right), aligned
    if not abs_tol and not rel_tol:
        found = differing_rows(left, right, pair_cols)
        reported = ops.align_rows(found.left, found.right, keys=keys)
    if not keys:
        aligned, reported = (df.withColumn("occurrence", F.lit(1)) for df in (aligned, reported))
    return TableComparison(
        aligned,
        ops.summary(reported, columns_equal, found.n_equal),
        ops.column_report(reported, left, right, found.numbers),
        ops.samples(reported, pair_cols, samples),
    )
