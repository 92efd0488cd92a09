"""Rate workbook jobs: long rate tables, sheet inventory, serial dates, coverage and monthly figures.

Input is the cell table of the workbooks (``rate_cells``); workbook files
decode to the same table with
:func:`warehouse_kit.sources.workbook.read_workbook_cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_kit.operators import rates as ops
from warehouse_kit.session import run_dir, stored_once
from warehouse_kit.sources.catalog import publish_table
from warehouse_kit.sources.text_files import write_csv
from warehouse_kit.sources.workbook import read_workbook_cells
from warehouse_kit.tables import read_table

DATABASE = "warehouse"
AS_OF = "2018-12-05"
# Sheet left out of the conversion, matched exactly (the trailing space matters).
EXCLUDED_SHEETS = ("Internet ",)


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_cells")


def workbooks_to_rates(
    spark: SparkSession, path: str, as_of: str, exclude=EXCLUDED_SHEETS, keep_empty: bool = False
) -> DataFrame:
    """Long rate table straight from a folder of ``.xlsx`` workbooks."""
    return ops.grid_to_long(read_workbook_cells(spark, path), as_of, exclude, keep_empty)


def rate_workbooks_to_long(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every kept rate sheet as long rows of product, date, region and value, stamped with the run month.

    The table is also written as headed CSV to ``output``, replacing earlier output.
    """
    long = stored_once(ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS, keep_empty=False), "rates")
    write_csv(long, output or run_dir(spark, "rates-long"))
    return long


_RATE_CTES = """
sheets AS (
  SELECT book, sheet_idx, any_value(sheet) AS sheet,
         max(CASE WHEN row_idx = 0 AND col_idx = 1 THEN text END) AS product,
         max(row_idx) >= 2 AND any_value(sheet) <> 'Internet ' AS kept
  FROM rate_cells GROUP BY book, sheet_idx),
dates AS (
  SELECT book, sheet_idx, row_idx,
         CASE WHEN date1904 THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END + CAST(floor(num) AS INTEGER) AS rate_date
  FROM rate_cells WHERE col_idx = 0 AND row_idx >= 2 AND num IS NOT NULL),
regions AS (SELECT book, sheet_idx, col_idx, text AS region FROM rate_cells
            WHERE row_idx = 1 AND col_idx >= 1 AND text IS NOT NULL),
body AS (SELECT book, sheet_idx, row_idx, col_idx, num AS value,
                CASE WHEN num IS NULL AND text <> '' THEN text END AS value_text
         FROM rate_cells WHERE row_idx >= 2 AND col_idx >= 1),
long AS (
  SELECT b.book, s.product, d.rate_date, g.region, g.region AS region_search_phrase, b.value, b.value_text,
         '201812' AS date_pull, DATE '2018-12-31' AS month_end
  FROM body b JOIN sheets s USING (book, sheet_idx) JOIN dates d USING (book, sheet_idx, row_idx)
  JOIN regions g USING (book, sheet_idx, col_idx)
  WHERE s.kept AND (b.value IS NOT NULL OR b.value_text IS NOT NULL))
"""

RATE_WORKBOOKS_TO_LONG_SQL = f"WITH {_RATE_CTES} SELECT * FROM long"


def rate_workbooks_to_long_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long rate table keeping empty cells: the full date-by-region grid of every kept sheet."""
    return ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS, keep_empty=True)


RATE_WORKBOOKS_TO_LONG_KEEP_EMPTY_SQL = f"""
WITH {_RATE_CTES}
SELECT d.book, s.product, d.rate_date, g.region, g.region AS region_search_phrase, b.value, b.value_text,
       '201812' AS date_pull, DATE '2018-12-31' AS month_end
FROM dates d JOIN sheets s USING (book, sheet_idx) JOIN regions g USING (book, sheet_idx)
LEFT JOIN body b ON b.book = d.book AND b.sheet_idx = d.sheet_idx AND b.row_idx = d.row_idx AND b.col_idx = g.col_idx
WHERE s.kept
"""


def rate_sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet of every workbook with its size and whether the conversion keeps it."""
    return ops.sheet_inventory(_cells(spark, tables_dir), EXCLUDED_SHEETS)


RATE_SHEET_INVENTORY_SQL = """
SELECT book, sheet_idx, any_value(sheet) AS sheet,
       max(CASE WHEN row_idx = 0 AND col_idx = 1 THEN text END) AS product,
       count(*) FILTER (WHERE col_idx = 0 AND row_idx >= 2 AND num IS NOT NULL) AS n_dates,
       count(*) FILTER (WHERE row_idx = 1 AND col_idx >= 1 AND text IS NOT NULL) AS n_regions,
       count(*) FILTER (WHERE row_idx >= 2 AND col_idx >= 1 AND num IS NOT NULL) AS n_values,
       max(row_idx) >= 2 AND any_value(sheet) <> 'Internet ' AS kept
FROM rate_cells GROUP BY book, sheet_idx
"""


def rate_serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct serial dates of the rate sheets as calendar dates, per workbook date system."""
    return ops.serial_dates(_cells(spark, tables_dir))


RATE_SERIAL_DATES_SQL = """
SELECT DISTINCT date1904, num AS serial,
       CASE WHEN date1904 THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END + CAST(floor(num) AS INTEGER) AS rate_date
FROM rate_cells WHERE col_idx = 0 AND row_idx >= 2 AND num IS NOT NULL
"""


def rate_matrix_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and region: workbooks, date span, numeric rates and text-only cells."""
    return ops.coverage(ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS))


RATE_MATRIX_COVERAGE_SQL = f"""
WITH {_RATE_CTES}
SELECT product, region, count(DISTINCT book) AS n_books, min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(value) AS n_values, count(*) FILTER (WHERE value IS NULL AND value_text IS NOT NULL) AS n_text
FROM long GROUP BY product, region
"""


def rate_month_end_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook, product, region and month: the rate on the last date of the month that has one."""
    return ops.month_end_values(ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS))


RATE_MONTH_END_VALUES_SQL = f"""
WITH {_RATE_CTES}
SELECT book, product, region, strftime(rate_date, '%Y%m') AS month, max(rate_date) AS rate_date,
       arg_max(value, rate_date) AS value
FROM long WHERE value IS NOT NULL GROUP BY ALL
"""


def rate_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rate per product, region and month across all workbooks."""
    return ops.monthly_average(ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS))


RATE_MONTHLY_AVERAGE_SQL = f"""
WITH {_RATE_CTES}
SELECT product, region, strftime(rate_date, '%Y%m') AS month, count(*) AS n_values, avg(value) AS avg_value
FROM long WHERE value IS NOT NULL GROUP BY ALL
"""


def rate_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end rate of every workbook series with the previous month's and the change.

    A window per series (workbook, product, region) over its months; series
    are short, so no series is large.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ends = ops.month_end_values(ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS))
    series = Window.partitionBy("book", "product", "region").orderBy("month")
    return ends.select(
        "book", "product", "region", "month", "value",
        F.lag("month").over(series).alias("prev_month"),
        F.lag("value").over(series).alias("prev_value"),
    ).withColumn("change", F.col("value") - F.col("prev_value"))


RATE_MONTH_OVER_MONTH_SQL = f"""
WITH {_RATE_CTES},
ends AS (SELECT book, product, region, strftime(rate_date, '%Y%m') AS month, arg_max(value, rate_date) AS value
         FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT book, product, region, month, value,
       lag(month) OVER w AS prev_month, lag(value) OVER w AS prev_value,
       value - lag(value) OVER w AS change
FROM ends WINDOW w AS (PARTITION BY book, product, region ORDER BY month)
"""


def build_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily series per product and region from all workbooks, published as ``rate_history``."""
    long = ops.grid_to_long(_cells(spark, tables_dir), AS_OF, EXCLUDED_SHEETS)
    return publish_table(spark, ops.daily_series(long), DATABASE, "rate_history")


BUILD_RATE_HISTORY_SQL = f"""
WITH {_RATE_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY product, region, rate_date ORDER BY book DESC, value DESC) AS k
           FROM long WHERE value IS NOT NULL),
books AS (SELECT product, region, rate_date, count(DISTINCT book) AS n_books FROM ranked GROUP BY ALL),
held AS (SELECT r.product, r.region, r.rate_date, r.value, r.book, b.n_books,
                coalesce(lead(r.rate_date) OVER (PARTITION BY r.product, r.region ORDER BY r.rate_date),
                         r.rate_date + 1) AS until
         FROM ranked r JOIN books b ON b.product IS NOT DISTINCT FROM r.product AND b.region = r.region
                                   AND b.rate_date = r.rate_date WHERE k = 1)
SELECT product, region, CAST(unnest(generate_series(rate_date, until - 1, INTERVAL 1 DAY)) AS DATE) AS rate_date,
       rate_date AS source_date, value, book, n_books FROM held
"""
