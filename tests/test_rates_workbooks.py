"""Rate sheets to long tables, and workbook files: hand-written XML, round trips, the audit export."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, duck_for, rows_of_spark
from warehouse_kit.operators import rates as ops
from warehouse_kit.plans import audit, rates
from warehouse_kit.sources import workbook as wb

JOBS = [
    (rates.rate_workbooks_to_long, rates.RATE_WORKBOOKS_TO_LONG_SQL),
    (rates.rate_workbooks_to_long_keep_empty, rates.RATE_WORKBOOKS_TO_LONG_KEEP_EMPTY_SQL),
    (rates.rate_sheet_inventory, rates.RATE_SHEET_INVENTORY_SQL),
    (rates.rate_serial_dates, rates.RATE_SERIAL_DATES_SQL),
    (rates.rate_matrix_coverage, rates.RATE_MATRIX_COVERAGE_SQL),
    (rates.rate_month_end_values, rates.RATE_MONTH_END_VALUES_SQL),
    (rates.rate_monthly_average, rates.RATE_MONTHLY_AVERAGE_SQL),
    (audit.export_audit_workbook, audit.EXPORT_AUDIT_WORKBOOK_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


CELLS = "book string, sheet_idx int, sheet string, row_idx int, col_idx int, num double, text string, date1904 boolean"


def _sheet(book="b.xlsx", idx=0, name="Savings", date1904=False):
    rows = [
        (0, 1, None, "Savings"), (1, 0, None, "date"), (1, 1, None, "MA"), (1, 2, None, "RI"),
        (2, 0, 40179.0, None), (2, 1, 1.75, None), (2, 2, 1.66, None),
        (3, 0, 40180.0, None), (3, 1, 0.0, None), (3, 2, None, "n/a"), (4, 0, 40181.5, None), (4, 1, None, ""),
    ]
    return [(book, idx, name, r, c, n, t, date1904) for r, c, n, t in rows]


def test_grid_to_long_rules(spark):
    cells = spark.createDataFrame(
        _sheet() + _sheet(idx=1, name="Internet ") + [("b.xlsx", 2, "Notes", 0, 0, None, "x", False)], CELLS
    )
    long = ops.grid_to_long(cells, "2018-12-05", exclude=("Internet ",))
    got = sorted((r.rate_date, r.region, r.value, r.value_text, r.date_pull, r.month_end) for r in long.collect())
    d1, d2 = dt.date(2010, 1, 1), dt.date(2010, 1, 2)
    stamp = ("201812", dt.date(2018, 12, 31))
    assert got == sorted([(d1, "MA", 1.75, None, *stamp), (d1, "RI", 1.66, None, *stamp),
                          (d2, "MA", 0.0, None, *stamp), (d2, "RI", None, "n/a", *stamp)])
    full = ops.grid_to_long(cells, "2018-12-05", exclude=("Internet ",), keep_empty=True)
    assert full.count() == 6


def test_1904_dates(spark):
    cells = spark.createDataFrame(_sheet(date1904=True), CELLS)
    dates = {r.serial: r.rate_date for r in ops.serial_dates(cells).collect()}
    assert dates[40179.0] == dt.date(2014, 1, 2)


# Hand-written workbook parts (shared strings, sparse cells, 1904 system), independent of the writer.
_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _hand_workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<workbookPr date1904="1"/><sheets><sheet name="Rates &amp; Co" sheetId="7" r:id="rId3"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId3" Type="x" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {_NS}><si><t>Savings</t></si><si><r><t>St </t></r><r><t>John\'s</t></r></si></sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet {_NS}><sheetData><row r="1"><c r="B1" t="s"><v>0</v></c></row>'
                   '<row r="3"><c r="A3"><v>42370</v></c><c r="AB3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t>a&lt;b</t></is></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_decode_hand_written_workbook():
    got = wb.decode_workbook("h.xlsx", _hand_workbook())
    rows = sorted(
        (r.row_idx, r.col_idx, None if r.num != r.num else r.num, r.text, r.sheet, r.date1904) for r in got.itertuples()
    )
    assert rows == [
        (0, 1, None, "Savings", "Rates & Co", True),
        (2, 0, 42370.0, None, "Rates & Co", True),
        (2, 2, None, "a<b", "Rates & Co", True),
        (2, 27, None, "St John's", "Rates & Co", True),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rate_cells_round_trip_through_files(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    cells = spark.read.parquet(os.path.join(tables_dir, "rate_cells.parquet"))
    written = wb.write_workbooks(cells, str(tmp_path)).collect()
    assert len(written) == cells.select("book").distinct().count()
    back = wb.read_workbook_cells(spark, str(tmp_path))
    assert rows_of_spark(back.select(*cells.columns)) == rows_of_spark(cells)


def test_odd_text_survives_round_trip(spark, tmp_path):
    texts = ["", "  ", "a\tb", "x\ry", "_x0041_", "<&>", "é"]
    cells = spark.createDataFrame(
        [("t.xlsx", 0, "S", i, 0, None, t, False) for i, t in enumerate(texts)], CELLS
    )
    wb.write_workbooks(cells, str(tmp_path)).collect()
    back = sorted((r.row_idx, r.text) for r in wb.read_workbook_cells(spark, str(tmp_path)).collect())
    assert back == list(enumerate(texts))


def test_long_sheet_name_fails(spark, tmp_path):
    cells = spark.createDataFrame([("t.xlsx", 0, "x" * 32, 0, 0, 1.0, None, False)], CELLS)
    with pytest.raises(ValueError):
        wb.write_workbooks(cells, str(tmp_path)).collect()


def test_export_replaces_previous_workbook(spark, small_dir, tmp_path):
    first = audit.export_audit_workbook(spark, small_dir, out_dir=str(tmp_path)).count()
    second = audit.export_audit_workbook(spark, small_dir, out_dir=str(tmp_path)).count()
    assert first == second
    assert [f for f in os.listdir(tmp_path) if not f.startswith(".")] == ["v201812_audit.xlsx"]


def test_decoding_in_chunks_gives_the_same_cells():
    chunks = list(wb.iter_workbook_cells("h.xlsx", _hand_workbook(), chunk_rows=2))
    assert [len(c) for c in chunks] == [2, 2]
    whole = wb.decode_workbook("h.xlsx", _hand_workbook())

    def rows(frame):
        return [tuple(None if pd.isna(v) else v for v in r) for r in frame.itertuples(index=False)]

    assert [r for c in chunks for r in rows(c)] == rows(whole)


@pytest.mark.parametrize("keep_empty", [False, True])
def test_rates_from_workbook_files_match_the_cell_table(spark, small_dir, tmp_path, keep_empty):
    cells = spark.read.parquet(os.path.join(small_dir, "rate_cells.parquet"))
    wb.write_workbooks(cells, str(tmp_path)).collect()
    from_files = rates.workbooks_to_rates(spark, str(tmp_path), rates.AS_OF, keep_empty=keep_empty)
    job = rates.rate_workbooks_to_long_keep_empty if keep_empty else rates.rate_workbooks_to_long
    assert rows_of_spark(from_files) == rows_of_spark(job(spark, small_dir))


def test_each_sheet_is_built_alone(spark, tmp_path, monkeypatch):
    log = tmp_path / "built"
    log.mkdir()
    encode = wb.encode_sheet

    def logged(number, cells):
        assert cells["sheet_idx"].nunique() == 1 and cells["book"].nunique() == 1
        (log / f"{cells['book'].iloc[0]}-{number}").touch()
        return encode(number, cells)

    rows = [(f"b{b}.xlsx", s * 2, f"S{s} & {b}", r, c, float(r * c), None) for b in range(2) for s in range(3) for r in range(40) for c in range(3)]
    cells = spark.createDataFrame(rows, "book string, sheet_idx int, sheet string, row_idx int, col_idx int, num double, text string")
    monkeypatch.setattr(wb, "encode_sheet", logged)
    written = wb.write_workbooks(cells, str(tmp_path / "out")).collect()
    assert {(r.book, r.n_sheets, r.n_cells) for r in written} == {("b0.xlsx", 3, 360), ("b1.xlsx", 3, 360)}
    assert len(list(log.iterdir())) == 6
    for path in (tmp_path / "out").iterdir():
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None and len(archive.namelist()) == 7
    back = wb.read_workbook_cells(spark, str(tmp_path / "out"))
    assert sorted((r.book, r.sheet, r.row_idx, r.col_idx, r.num) for r in back.collect()) == sorted((b, s, r, c, n) for b, _, s, r, c, n, _ in rows)


@pytest.mark.parametrize("job", [rates.rate_month_end_values, rates.rate_month_over_month])
def test_cells_are_not_sent_whole_to_each_task(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    # Titles, dates and regions are built, cells are streamed.
    assert "BuildLeft" not in plan and "ShuffledHashJoin" in plan
    assert "SortAggregate" not in plan


def test_daily_series_takes_the_last_workbook(spark):
    day = lambda n: dt.date(2018, 1, n)
    rows = [("a", None, "R", day(1), 9.0), ("b", None, "R", day(1), 1.0), ("b", None, "R", day(1), 2.0), ("a", None, "R", day(3), 0.0),
            ("c", None, "R", day(3), None)]
    long = spark.createDataFrame(rows, "book string, product string, region string, rate_date date, value double")
    got = sorted(tuple(r)[2:] for r in ops.daily_series(long).collect())
    assert got == [(day(1), day(1), 2.0, "b", 2), (day(2), day(1), 2.0, "b", 2), (day(3), day(3), 0.0, "a", 1)]
