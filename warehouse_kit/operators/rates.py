"""Rate sheets (product in B1, regions across row 2, serial dates down column A) to long tables.

Everything works on the cell table of the workbooks: the title, header row,
date column and body are filters of it, put back together with equi-joins on
workbook, sheet and row or column.  No sheet is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.functions.text import serial_to_date

LONG_COLUMNS = [
    "book", "product", "rate_date", "region", "region_search_phrase",
    "value", "value_text", "date_pull", "month_end",
]
SHEET = ["book", "sheet_idx"]


def _title(row: int, col: int) -> Column:
    return (F.col("row_idx") == row) & (F.col("col_idx") == col)


def sheet_inventory(
    cells: DataFrame,
    exclude: Sequence[str] = (),
    title: tuple[int, int] = (0, 1),
    header_row: int = 1,
    key_col: int = 0,
) -> DataFrame:
    """Per sheet: name, product, dates, regions, numeric body cells and whether it is kept.

    A sheet is dropped when its name is in ``exclude`` (exact match) or it has
    no cell below the header row.
    """
    r, c = F.col("row_idx"), F.col("col_idx")
    body_start = header_row + 1
    # Only fixed-width counters per sheet (a hash aggregation, no sort of the
    # cell table); the sheet name is constant within a sheet, so it is a key.
    per_sheet = cells.groupBy(*SHEET, "sheet").agg(
        F.count_if((c == key_col) & (r >= body_start) & F.col("num").isNotNull()).alias("n_dates"),
        F.count_if((r == header_row) & (c > key_col) & F.col("text").isNotNull()).alias("n_regions"),
        F.count_if((r >= body_start) & (c > key_col) & F.col("num").isNotNull()).alias("n_values"),
        F.max(r).alias("_last_row"),
    )
    titles = cells.where(_title(*title)).select(*SHEET, F.col("text").alias("product"))
    kept = (F.col("_last_row") >= body_start) & ~F.col("sheet").isin(list(exclude))
    return per_sheet.join(titles, SHEET, "left").select(
        *SHEET, "sheet", "product", "n_dates", "n_regions", "n_values", kept.alias("kept")
    )


def stamp_run(df: DataFrame, as_of: str) -> DataFrame:
    """``date_pull`` (yyyyMM) and ``month_end`` of the run date ``as_of``, not of each row."""
    run = F.lit(as_of).cast("date")
    return df.withColumns({"date_pull": F.date_format(run, "yyyyMM"), "month_end": F.last_day(run)})


def grid_to_long(
    cells: DataFrame,
    as_of: str,
    exclude: Sequence[str] = (),
    keep_empty: bool = False,
    title: tuple[int, int] = (0, 1),
    header_row: int = 1,
    key_col: int = 0,
) -> DataFrame:
    """One row per body cell (or, with ``keep_empty``, per date row and region column) of kept sheets.

    A body cell takes its region from the header row of its column and its date
    from the serial number in the key column of its row (honouring the
    workbook's 1904 flag).  A number gives ``value`` (zeros kept); text gives
    ``value_text``.  Without ``keep_empty`` absent and empty-text cells are
    dropped, and cells need both a date and a region.
    """
    r, c = F.col("row_idx"), F.col("col_idx")
    body_start = header_row + 1
    sheets = sheet_inventory(cells, exclude, title, header_row, key_col).where("kept").select(*SHEET, "product")
    dates = cells.where((c == key_col) & (r >= body_start) & F.col("num").isNotNull()).select(
        *SHEET, "row_idx", serial_to_date(F.col("num"), F.col("date1904")).alias("rate_date")
    )
    regions = cells.where((r == header_row) & (c > key_col) & F.col("text").isNotNull()).select(
        *SHEET, "col_idx", F.col("text").alias("region")
    )
    body = cells.where((r >= body_start) & (c > key_col)).select(
        *SHEET, "row_idx", "col_idx",
        F.col("num").alias("value"),
        F.when(F.col("num").isNull() & (F.col("text") != ""), F.col("text")).alias("value_text"),
    )
    # Cells repeat so much that their table is small in bytes, however many they are.  Without hints
    # they, and not the few titles and dates, would be sent whole to each task.
    if keep_empty:
        grid = dates.join(sheets, SHEET).join(regions, SHEET)
        long = grid.join(body.hint("merge"), SHEET + ["row_idx", "col_idx"], "left")
    else:
        present = body.where(F.col("value").isNotNull() | F.col("value_text").isNotNull())
        long = (
            present.join(sheets.hint("shuffle_hash"), SHEET)
            .join(dates.hint("shuffle_hash"), SHEET + ["row_idx"])
            .join(regions.hint("shuffle_hash"), SHEET + ["col_idx"])
        )
    long = long.withColumn("region_search_phrase", F.col("region"))
    return stamp_run(long, as_of).select(*LONG_COLUMNS)


def serial_dates(cells: DataFrame, header_row: int = 1, key_col: int = 0) -> DataFrame:
    """Distinct ``(date1904, serial)`` of the date column with their calendar dates."""
    r, c = F.col("row_idx"), F.col("col_idx")
    serials = cells.where((c == key_col) & (r > header_row) & F.col("num").isNotNull()).select(
        "date1904", F.col("num").alias("serial")
    ).distinct()
    return serials.withColumn("rate_date", serial_to_date(F.col("serial"), F.col("date1904")))


def coverage(long: DataFrame) -> DataFrame:
    """Per product and region: workbooks, first and last date, numeric and text-only rows."""
    return long.groupBy("product", "region").agg(
        F.count_distinct("book").alias("n_books"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count("value").alias("n_values"),
        F.count_if(F.col("value").isNull() & F.col("value_text").isNotNull()).alias("n_text"),
    )


def month_end_values(long: DataFrame) -> DataFrame:
    """Per workbook, product, region and month: the rate on the latest date with a value."""
    valued = long.where(F.col("value").isNotNull()).withColumn("month", F.date_format("rate_date", "yyyyMM"))
    return valued.groupBy("book", "product", "region", "month").agg(
        F.max("rate_date").alias("rate_date"), F.max_by("value", "rate_date").alias("value")
    )


def monthly_average(long: DataFrame) -> DataFrame:
    """Per product, region and month across workbooks: number of rates and their mean."""
    valued = long.where(F.col("value").isNotNull()).withColumn("month", F.date_format("rate_date", "yyyyMM"))
    return valued.groupBy("product", "region", "month").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("value").alias("avg_value")
    )


def daily_series(long: DataFrame) -> DataFrame:
    """One row per product, region and calendar day between their first and last rate.

    Workbooks restate each other's dates: the one with the largest name holds, with its largest value.  A day
    without a rate repeats the latest earlier one, whose day is ``source_date``; ``n_books`` counts the
    workbooks with a rate on that day.  Rates are combined before the window, so it sees one row a day.
    """
    of_book = long.where("value is not null").groupBy("product", "region", "rate_date", "book").agg(F.max("value").alias("value"))
    held = of_book.groupBy("product", "region", "rate_date").agg(
        F.max(F.struct("book", "value")).alias("last"), F.count(F.lit(1)).alias("n_books")
    )
    following = F.lead("rate_date").over(Window.partitionBy("product", "region").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("rate_date"))
    return held.withColumn("until", until).select(
        "product", "region", F.explode(F.sequence("rate_date", "until")).alias("rate_date"),
        F.col("rate_date").alias("source_date"), "last.value", "last.book", "n_books",
    )


def melt_wide(df: DataFrame, ids: Sequence[str], var_name: str = "region", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per id row and other column, missing values kept.

    The value columns must share one type (cast them first if they do not).
    """
    values = [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), values, var_name, value_name)
