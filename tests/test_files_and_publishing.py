"""Odd landing files and repeated publications."""

from __future__ import annotations

from pyspark.sql import functions as F

from warehouse_kit.functions.geo import readable
from warehouse_kit.functions.text import row_month
from warehouse_kit.operators.feeds import strip_cr
from warehouse_kit.operators.reconcile import with_row_position
from warehouse_kit.sources import catalog, feeds
from warehouse_kit.sources.text_files import read_delimited, write_csv


def test_results_of_an_earlier_publication_stay_readable(spark):
    first = catalog.publish_table(spark, spark.range(3), "again_test", "t")
    second = catalog.publish_table(spark, spark.range(5), "again_test", "t")
    assert (first.count(), second.count(), spark.table("again_test.t").count()) == (3, 5, 5)


def test_feed_values_lines_and_long_headers(spark, tmp_path):
    wide = "x" * (1 << 21)
    (tmp_path / "a b+c PAS_201810.txt").write_bytes(b"Id|Note|End\r\n1|a\rb|x\r\n2|bad\r\n3||\r\n")
    (tmp_path / "PAS_201811.txt").write_bytes(f"Id|{wide}\n4|d\n".encode())
    headers = feeds.landing_headers(spark, str(tmp_path), r"PAS_\d{6}\.txt$")
    read = feeds.read_feed(spark, headers)
    rows = {r.id: r for r in read.rows.collect()}
    assert read.rows.count() == len(rows) == 3
    assert (rows["1"].note, rows["1"].end, rows["3"].end, rows["4"][wide]) == ("a\rb", "x", None, "d")
    assert [r.line for r in read.quarantine.collect()] == ["2|bad"]
    files = feeds.list_feed_files(spark, str(tmp_path))
    assert sorted(r.n_lines for r in feeds.count_lines(spark, files).collect()) == [3, 5]


def test_positions_with_a_space_in_the_path(spark, tmp_path):
    path = str(tmp_path / "two words")
    spark.range(5).coalesce(1).write.parquet(path)
    assert sorted(r.position for r in with_row_position(spark, path).collect()) == list(range(5))


def test_single_carriage_return_and_iso_time(spark):
    row = spark.createDataFrame([("a\r\r", "2018-01-31T10:00:00")], "line string, day string").select(
        strip_cr(F.col("line")), row_month(F.col("day"))
    ).first()
    assert tuple(row) == ("a\r", "201801")


def test_csv_reads_back_as_written(spark, tmp_path):
    rows = [(1, " a, \"b\" ", None), (2, "", "é"), (3, "x\\", ","), (None, "line", "")]
    schema = "id int, name string, note string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    back = spark.read.schema(schema).option("header", True).option("escape", '"').csv(str(tmp_path / "out"))
    want = [tuple(None if value == "" else value for value in row) for row in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    lines = "".join(part.read_text() for part in (tmp_path / "out").glob("*.csv")).splitlines()
    assert '2,"",é' in lines and ',line,""' in lines


def test_delimited_files_with_and_without_a_schema(spark, tmp_path):
    (tmp_path / "a.txt").write_text("id;amount;day\n1;2.5;2018-01-31\n2;;\n", encoding="latin-1")
    typed = read_delimited(spark, str(tmp_path / "a.txt"), sep=";", schema="id long, amount double, day string", encoding="ISO-8859-1")
    assert sorted(map(tuple, typed.collect())) == [(1, 2.5, "2018-01-31"), (2, None, None)]
    assert [t for _, t in read_delimited(spark, [str(tmp_path / "a.txt")], sep=";").dtypes] == ["int", "double", "date"]
