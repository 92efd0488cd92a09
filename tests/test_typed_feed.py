"""Feeds of files and folders with declared column types. All feed files here are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from warehouse_kit.sources.typed_feed import read_typed_feed

COLUMNS = {"policy_no": "string", "premium": "decimal(5,2)", "start": "date", "months": "int"}
PATTERN = r"PREM_\d{6}\.txt$"


def _write(folder, name: str, text: str) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_files_and_folders_are_read_by_name_with_their_types(spark, tmp_path):
    _write(tmp_path, "A.PREM_201801.txt", "Policy No|Premium|Start|Months|Extra\nP1|1.5|2018-01-31|12|x\n\nP2||||\n")
    _write(tmp_path, "B b.PREM_201801.txt/part-00000.txt", " premium |POLICY-NO\r\n-2|P3\r\n")
    _write(tmp_path, "manifest.txt", "Policy No\nP9\n")
    rows, bad = read_typed_feed(spark, str(tmp_path), PATTERN, COLUMNS)
    assert {tuple(r) for r in rows.collect()} == {
        ("P1", Decimal("1.50"), datetime.date(2018, 1, 31), 12), ("P2", None, None, None), ("P3", Decimal("-2.00"), None, None),
    }
    assert bad.count() == 0


@pytest.mark.parametrize("line", [
    "P|1.234|2018-01-31|1", "P|1,000|2018-01-31|1", "P|12345|2018-01-31|1", "P| 1|2018-01-31|1", "P|1|2018-02-30|1",
    "P|1|20180131|1", "P|1|2018-01-31|1.0", "P|1|2018-01-31|99999999999", "P|1|2018-01-31", "P|1|2018-01-31|1|", " ",
    "P|1|2018-01-31|1\r\r",
])
def test_unreadable_lines_are_quarantined(spark, tmp_path, line):
    _write(tmp_path, "A.PREM_201801.txt", f"Policy No|Premium|Start|Months\nP1|1|2018-01-31|1\n{line}\n")
    rows, bad = read_typed_feed(spark, str(tmp_path), PATTERN, COLUMNS)
    assert [r["policy_no"] for r in rows.collect()] == ["P1"]
    assert [r["line"] for r in bad.collect()] == [line.removesuffix("\r")]


def test_only_the_first_header_line_is_no_data(spark, tmp_path):
    _write(tmp_path, "A.PREM_201801.txt", "Policy No|Agent\n" * 3)
    _write(tmp_path, "B.PREM_201801.txt", "Policy No|Months\n" * 2)
    rows, bad = read_typed_feed(spark, str(tmp_path), PATTERN, COLUMNS)
    assert [r["policy_no"] for r in rows.collect()] == ["Policy No"] * 2
    assert [r["line"] for r in bad.collect()] == ["Policy No|Months"]


def test_colliding_header_names_raise(spark, tmp_path):
    _write(tmp_path, "A.PREM_201801.txt", "Policy No|policy-no\nP1|P2\n")
    with pytest.raises(ValueError, match="same column"):
        read_typed_feed(spark, str(tmp_path), PATTERN, COLUMNS)
