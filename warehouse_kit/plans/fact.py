"""Jobs over the staged policy fact: balances, repeated loads, late rows, profiles, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions.text import month_key, row_month
from warehouse_kit.operators.profile import (
    column_stats,
    drop_landed_twice,
    exact_money,
    quality_profile,
)
from warehouse_kit.tables import read_table

FACT_COLUMNS = [
    "src_file", "line_no", "acct_id", "lob_cd", "status_cd", "balance",
    "as_of_date", "branch", "holder_name", "remarks", "loaded_at",
]


def fact_balance_by_lob_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact balance totals per month key and code, lines landed twice counted once."""
    fact = read_table(spark, tables_dir, "pas_fact").select(
        "src_file", "line_no", "lob_cd", "balance", "as_of_date"
    )
    once = drop_landed_twice(fact)
    bal = F.col("balance")
    return (
        once.withColumn("date_pull", month_key(F.col("as_of_date")))
        .groupBy("date_pull", "lob_cd")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(exact_money(bal)).cast("decimal(38,2)").alias("total_balance"),
            F.count_if(bal.isNull() | F.isnan(bal)).alias("n_no_balance"),
        )
    )


FACT_BALANCE_BY_LOB_MONTH_SQL = """
WITH once AS (SELECT DISTINCT ON (src_file, line_no) * FROM pas_fact)
SELECT substr(as_of_date, 1, 4) || substr(as_of_date, 6, 2) AS date_pull, lob_cd,
       count(*) AS n_rows,
       CAST(sum(CASE WHEN balance IS NOT NULL AND NOT isnan(balance)
                     THEN CAST(balance AS DECIMAL(18, 2)) END) AS DECIMAL(38, 2)) AS total_balance,
       count(*) FILTER (WHERE balance IS NULL OR isnan(balance)) AS n_no_balance
FROM once
GROUP BY ALL
"""


def duplicate_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than once, with their distinct lines, rows and extra rows."""
    fact = read_table(spark, tables_dir, "pas_fact").select("src_file", "line_no")
    per_line = fact.groupBy("src_file", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_line.groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.max("_n").alias("_most"),
        )
        .where(F.col("_most") > 1)
        .select("src_file", "n_lines", "n_rows", (F.col("n_rows") - F.col("n_lines")).alias("n_extra"))
    )


DUPLICATE_FILE_LOADS_SQL = """
SELECT src_file, count(DISTINCT line_no) AS n_lines, count(*) AS n_rows,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM pas_fact
GROUP BY src_file
HAVING count(*) > count(DISTINCT line_no)
"""


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows whose as-of month precedes the file's own month (``PAS_yyyymm``)."""
    fact = read_table(spark, tables_dir, "pas_fact").select("src_file", "line_no", "as_of_date")
    once = drop_landed_twice(fact)
    marked = once.select(
        "src_file",
        F.nullif(F.regexp_extract("src_file", r"PAS_(\d{6})", 1), F.lit("")).alias("file_month"),
        row_month(F.col("as_of_date")).alias("row_month"),
    ).where(F.col("row_month") < F.col("file_month"))
    return marked.groupBy("src_file", "file_month").agg(
        F.count(F.lit(1)).alias("n_late"), F.min("row_month").alias("earliest_month")
    )


LATE_ROWS_REPORT_SQL = r"""
WITH once AS (SELECT DISTINCT ON (src_file, line_no) src_file, as_of_date FROM pas_fact),
marked AS (
  SELECT src_file, nullif(regexp_extract(src_file, 'PAS_(\d{6})', 1), '') AS file_month,
         CASE WHEN regexp_matches(as_of_date, '^\d{4}-\d{2}-\d{2}( .*)?$')
                THEN substr(as_of_date, 1, 4) || substr(as_of_date, 6, 2)
              WHEN regexp_matches(as_of_date, '^\d{8}$') THEN substr(as_of_date, 1, 6) END AS row_month
  FROM once)
SELECT src_file, file_month, count(*) AS n_late, min(row_month) AS earliest_month
FROM marked WHERE row_month < file_month
GROUP BY src_file, file_month
"""


def fact_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and NaN counts of every staged fact column."""
    return quality_profile(read_table(spark, tables_dir, "pas_fact"))


def _profile_branch(i: int, name: str, kind: str) -> str:
    blank = (
        f"count(*) FILTER (WHERE regexp_full_match({name}, '[ \\t\\r\\n]*'))" if kind == "string" else "0"
    )
    nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
    return (
        f"SELECT {i} AS ordinal, '{name}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, CAST({blank} AS BIGINT) AS n_blank, "
        f"CAST({nan} AS BIGINT) AS n_nan FROM pas_fact"
    )


_FACT_KINDS = {"line_no": "int", "balance": "double", "loaded_at": "timestamp"}

FACT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_branch(i, name, _FACT_KINDS.get(name, "string")) for i, name in enumerate(FACT_COLUMNS)
)


def fact_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table and column statistics of the staged fact, distinct counts estimated."""
    return column_stats(read_table(spark, tables_dir, "pas_fact"), rsd=0.01)


def stage_fact_month_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month key of each distinct as-of date text, with its row count."""
    fact = read_table(spark, tables_dir, "pas_fact").select("as_of_date")
    return (
        fact.groupBy("as_of_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("as_of_date", month_key(F.col("as_of_date")).alias("date_pull"), "n_rows")
    )


STAGE_FACT_MONTH_KEYS_SQL = """
SELECT as_of_date, substr(as_of_date, 1, 4) || substr(as_of_date, 6, 2) AS date_pull, count(*) AS n_rows
FROM pas_fact GROUP BY as_of_date
"""


def account_key(c) -> F.Column:
    """Account number with surrounding spaces and leading zeros removed."""
    return F.regexp_replace(F.trim(c), r"^0+", "")


def fact_distinct_accounts_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per line-of-business code (HyperLogLog++, mergeable per task)."""
    fact = read_table(spark, tables_dir, "pas_fact").select("lob_cd", "acct_id")
    return fact.groupBy("lob_cd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(account_key(F.col("acct_id")), rsd).cast("bigint").alias("approx_accounts"),
    )


def fact_balance_quantiles_approx(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Estimated median and 95th percentile of balances per code (mergeable quantile sketches)."""
    fact = read_table(spark, tables_dir, "pas_fact").select("lob_cd", "balance")
    bal = F.when(F.col("balance").isNotNull() & ~F.isnan("balance"), F.col("balance"))
    q = F.percentile_approx(bal, [0.5, 0.95], accuracy)
    return (
        fact.groupBy("lob_cd")
        .agg(F.count(bal).alias("n_balances"), q.alias("_q"))
        .select(
            "lob_cd",
            "n_balances",
            F.col("_q").getItem(0).alias("p50"),
            F.col("_q").getItem(1).alias("p95"),
        )
    )
