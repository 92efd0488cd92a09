"""Audit jobs: fact gaps and dimension gaps, published as versioned tables, and their preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warehouse_kit.operators import audit as audit_ops
from warehouse_kit.tables import read_table

DEFAULT_DATABASE = "warehouse"
VERSION = "v201812"
CLIENT = "pas"

def fact_gap_order():
    """Rows descending, then code ascending with NULL first."""
    return [F.col("n_rows").desc(), F.col("lob_cd").asc_nulls_first()]


def publish_fact_gap_audit(
    spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, version: str = VERSION
) -> DataFrame:
    """Fact codes with no dimension member, stored as ``<version>_pas_fact_gaps``."""
    fact = read_table(spark, tables_dir, "pas_fact")
    dim = read_table(spark, tables_dir, "lob_dim")
    gaps = audit_ops.fact_gaps(fact, dim)
    return audit_ops.publish_audit(spark, gaps, database, version, CLIENT, "fact_gaps", fact_gap_order())


PUBLISH_FACT_GAP_AUDIT_SQL = """
SELECT lob_cd, count(*) AS n_rows, count(DISTINCT src_file) AS n_files
FROM pas_fact
WHERE lob_cd IS NULL OR lob_cd NOT IN (SELECT lob_cd FROM lob_dim)
GROUP BY lob_cd
"""


def publish_dim_gap_audit(
    spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, version: str = VERSION
) -> DataFrame:
    """Dimension members no fact row uses, stored as ``<version>_pas_dim_gaps``."""
    fact = read_table(spark, tables_dir, "pas_fact")
    dim = read_table(spark, tables_dir, "lob_dim")
    gaps = audit_ops.dimension_gaps(dim, fact)
    return audit_ops.publish_audit(
        spark, gaps, database, version, CLIENT, "dim_gaps", [F.col("leaflkp"), F.col("lob_cd")]
    )


PUBLISH_DIM_GAP_AUDIT_SQL = """
SELECT DISTINCT leaflkp, lob_cd, iscurrent
FROM lob_dim d
WHERE NOT EXISTS (SELECT 1 FROM pas_fact f WHERE f.lob_cd = d.lob_cd)
"""


def audit_preview(
    spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, version: str = VERSION
) -> DataFrame:
    """The first twenty fact-gap rows by rows descending, then code (NULL first)."""
    gaps = publish_fact_gap_audit(spark, tables_dir, database, version)
    return audit_ops.preview(gaps, fact_gap_order(), 20)


AUDIT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, lob_cd ASC NULLS FIRST) AS INTEGER) AS rank,
       lob_cd, n_rows, n_files
FROM ({PUBLISH_FACT_GAP_AUDIT_SQL})
ORDER BY n_rows DESC, lob_cd ASC NULLS FIRST
LIMIT 20
"""


def audit_sheet_cells(df: DataFrame, workbook: str, sheet: str, sheet_idx: int, order_by) -> DataFrame:
    """An audit result as worksheet cells: column names in row 0, one audit row per row from row 1.

    Numbers become numeric cells, strings text cells (empty and blank kept as
    written); NULLs are absent cells.  Rows are numbered by ``order_by``.
    """
    numbered = df.withColumn("_row", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    header = [
        F.struct(F.lit(0).alias("row_idx"), F.lit(j).alias("col_idx"), F.lit(None).cast("double").alias("num"), F.lit(name).alias("text"))
        for j, name in enumerate(df.columns)
    ]
    header_rows = df.sparkSession.range(1).select(F.explode(F.array(*header)).alias("c")).select("c.*")
    cells = []
    for j, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, T.NumericType)
        cells.append(
            F.when(col.isNotNull(), F.struct(
                F.col("_row").alias("row_idx"), F.lit(j).alias("col_idx"),
                (col.cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
                (F.lit(None).cast("string") if numeric else col.cast("string")).alias("text"),
            ))
        )
    body = numbered.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("c")).select("c.*")
    return header_rows.unionByName(body).select(
        F.lit(workbook).alias("book"), F.lit(sheet_idx).alias("sheet_idx"), F.lit(sheet).alias("sheet"),
        "row_idx", "col_idx", "num", "text", F.lit(False).alias("date1904"),
    )


def export_audit_sheet_name(name: str) -> str:
    """Sheet name of an audit: ``cur_`` prefixed when the audit name contains ``dim_``."""
    return f"cur_{name}" if "dim_" in name else name


def write_audit_workbook(spark: SparkSession, sheets, workbook: str, out_dir: str) -> list:
    """Write ``(sheet name, DataFrame, row order)`` triples as one workbook, replacing an older file."""
    from warehouse_kit.sources.workbook import write_workbooks

    cells = None
    for idx, (sheet, df, order) in enumerate(sheets):
        part = audit_sheet_cells(df, workbook, sheet, idx, order)
        cells = part if cells is None else cells.unionByName(part)
    return write_workbooks(cells, out_dir).collect()


def export_audits(
    spark: SparkSession,
    database: str,
    version: str,
    names,
    kind: str,
    out_dir: str,
    suffix: str = "_audit",
) -> DataFrame:
    """One sheet per listed audit table in workbook ``<version><suffix>.xlsx``.

    ``kind="fact"`` reads ``<version>_audit_00_fact_<name>`` into sheet ``<name>``;
    ``kind="dim"`` reads ``<version>_audit_<name>`` into sheet ``<name>``, prefixed
    with ``cur_`` when the name contains ``dim_``.  Rows are ordered by all columns.
    Returns what was written.
    """
    from warehouse_kit.sources.catalog import read_version

    sheets = []
    for name in names:
        if kind == "fact":
            df, sheet = read_version(spark, database, version, f"audit_00_fact_{name}"), name
        else:
            df, sheet = read_version(spark, database, version, f"audit_{name}"), export_audit_sheet_name(name)
        sheets.append((sheet, df, [F.col(c).asc_nulls_first() for c in df.columns]))
    workbook = f"{version}{suffix}.xlsx"
    written = write_audit_workbook(spark, sheets, workbook, out_dir)
    return spark.createDataFrame(written, "book string, path string, n_sheets int, n_cells bigint")


def publish_sql_audit(
    spark: SparkSession,
    path: str,
    sql: str,
    version: str,
    client: str,
    name: str,
    database: str = DEFAULT_DATABASE,
    params: dict | None = None,
    jdbc: tuple[str, dict] | None = None,
    preview_rows: int = 20,
) -> DataFrame:
    """Run ``sql`` over the Parquet data at ``path`` (view ``inputTable``) and store the result.

    The table is ``<version>_<client>_<name>`` in ``database``, replaced when it
    exists; with ``jdbc=(url, properties)`` the result also replaces the same
    table in that database.  ``params`` bind ``:name`` markers in the SQL.
    """
    result = audit_ops.query_input(spark, spark.read.parquet(path), sql, **(params or {}))
    stored = audit_ops.publish_audit(spark, result, database, version, client, name, preview_rows=preview_rows)
    if jdbc:
        audit_ops.write_jdbc(stored, jdbc[0], f"{version}_{client}_{name}", jdbc[1])
    return stored


def export_audit_workbook(
    spark: SparkSession,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    version: str = VERSION,
    out_dir: str | None = None,
) -> DataFrame:
    """The version's audits in one workbook ``<version>_audit.xlsx``, one sheet each, read back as cells."""
    from warehouse_kit.session import run_dir
    from warehouse_kit.sources.workbook import read_workbook_cells

    workbook = f"{version}_audit.xlsx"
    fact_gaps = publish_fact_gap_audit(spark, tables_dir, database, version)
    dim_gaps = publish_dim_gap_audit(spark, tables_dir, database, version)
    out_dir = out_dir or run_dir(spark, "audit-workbooks")
    write_audit_workbook(
        spark,
        [
            (export_audit_sheet_name("fact_gaps"), fact_gaps, [F.col("lob_cd").asc_nulls_first()]),
            (export_audit_sheet_name("dim_gaps"), dim_gaps, [F.col("leaflkp"), F.col("lob_cd")]),
        ],
        workbook,
        out_dir,
    )
    back = read_workbook_cells(spark, out_dir, pattern=workbook)
    return back.select(F.col("book").alias("workbook"), "sheet", "row_idx", "col_idx", "num", "text")


EXPORT_AUDIT_WORKBOOK_SQL = f"""
WITH fg AS (SELECT CAST(row_number() OVER (ORDER BY lob_cd ASC NULLS FIRST) AS INTEGER) AS r, * FROM ({PUBLISH_FACT_GAP_AUDIT_SQL})),
dg AS (SELECT CAST(row_number() OVER (ORDER BY leaflkp, lob_cd) AS INTEGER) AS r, * FROM ({PUBLISH_DIM_GAP_AUDIT_SQL}))
SELECT 'v201812_audit.xlsx' AS workbook, 'fact_gaps' AS sheet, 0 AS row_idx, c AS col_idx, NULL::DOUBLE AS num, n AS text
FROM (VALUES (0, 'lob_cd'), (1, 'n_rows'), (2, 'n_files')) t(c, n)
UNION ALL SELECT 'v201812_audit.xlsx', 'fact_gaps', r, 0, NULL, lob_cd FROM fg WHERE lob_cd IS NOT NULL
UNION ALL SELECT 'v201812_audit.xlsx', 'fact_gaps', r, 1, n_rows, NULL FROM fg
UNION ALL SELECT 'v201812_audit.xlsx', 'fact_gaps', r, 2, n_files, NULL FROM fg
UNION ALL SELECT 'v201812_audit.xlsx', 'cur_dim_gaps', 0, c, NULL, n
FROM (VALUES (0, 'leaflkp'), (1, 'lob_cd'), (2, 'iscurrent')) t(c, n)
UNION ALL SELECT 'v201812_audit.xlsx', 'cur_dim_gaps', r, 0, leaflkp, NULL FROM dg
UNION ALL SELECT 'v201812_audit.xlsx', 'cur_dim_gaps', r, 1, NULL, lob_cd FROM dg WHERE lob_cd IS NOT NULL
UNION ALL SELECT 'v201812_audit.xlsx', 'cur_dim_gaps', r, 2, iscurrent, NULL FROM dg
"""
