"""Feed line checks against reference SQL; the file ingest on hand-built landing folders."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from warehouse_kit.plans import ingest
from warehouse_kit.sources import feeds as feed_src
from warehouse_kit.sources.landing import read_lines

JOBS = [
    (ingest.normalize_feed_headers, ingest.NORMALIZE_FEED_HEADERS_SQL),
    (ingest.feed_bad_lines, ingest.FEED_BAD_LINES_SQL),
    (ingest.feed_file_summary, ingest.FEED_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def _landing(tmp_path):
    src = tmp_path / "landing"
    _write(src, "F.PAS_201810.txt", " Acct ID |LOB-CD|Balance ($)|As Of Date\n1|RET|10.50|2018-10-31\n2|NEW|0|2018-09-30\n3||7.25|\n")
    _write(src, "G.PAS_201811.txt", "LOB-CD|As Of Date| Acct ID |Balance ($)\r\nCOM|20181130| 007 |1\r\nbad|line\r\n\r\n")
    _write(src, "H.PAS_201812.txt", " Acct ID |LOB-CD|Balance ($)|As Of Date")
    _write(src, "G.PAS_201811.txt.bak", "x|y\n1|2\n")
    _write(src, "readme.txt", "notes\n")
    return str(src)


def test_ingest_combines_by_name_and_quarantines(spark, tmp_path):
    src = _landing(tmp_path)
    dest = str(tmp_path / "out")
    rows = ingest.ingest_feed(spark, src, dest, database="test_feeds", table="pas_feed")
    got = sorted(tuple(r) for r in rows.collect())
    assert rows.columns == ["acct_id", "lob_cd", "balance____", "as_of_date", "date_pull"]
    assert got == sorted([
        ("1", "RET", 10.5, "2018-10-31", "201810"),
        ("2", "NEW", 0.0, "2018-09-30", "201809"),
        ("3", None, 7.25, None, None),
        (" 007 ", "COM", 1.0, "20181130", "201813"),
    ], key=repr)
    bad = [tuple(r) for r in spark.read.parquet(dest + "_quarantine").select("line").collect()]
    assert bad == [("bad|line",)]
    assert spark.table("test_feeds.pas_feed").count() == 4
    assert sorted(os.listdir(dest))[:1] == ["_SUCCESS"] or any(d.startswith("date_pull=") for d in os.listdir(dest))


def test_colliding_headers_fail(spark, tmp_path):
    src = tmp_path / "landing"
    _write(src, "F.PAS_201810.txt", "A-B|A B\n1|2\n")
    with pytest.raises(ValueError):
        ingest.ingest_feed(spark, str(src), str(tmp_path / "out"))


def test_listing_and_line_counts(spark, tmp_path):
    src = _landing(tmp_path)
    files = feed_src.list_feed_files(spark, src, ingest.FEED_PATTERN)
    counts = {os.path.basename(r.path): r.n_lines for r in feed_src.count_lines(spark, files).collect()}
    matches = {r.file_name: r.matches for r in files.collect()}
    assert matches == {"F.PAS_201810.txt": True, "G.PAS_201811.txt": True, "H.PAS_201812.txt": True,
                       "G.PAS_201811.txt.bak": False, "readme.txt": False}
    assert counts["F.PAS_201810.txt"] == 5 and counts["H.PAS_201812.txt"] == 1 and counts["G.PAS_201811.txt"] == 5


def test_hidden_and_empty_files_count(spark, tmp_path):
    src = _landing(tmp_path)
    _write(src, "_K.PAS_201901.txt", "Acct ID|LOB-CD|As Of Date\n5|HID|2019-01-31")
    _write(src, ".sub/L.PAS_201902.txt", "LOB-CD|Acct ID\nSUB|6\n")
    _write(src, "M.PAS_201903.txt", "")
    files = feed_src.list_feed_files(spark, src, ingest.FEED_PATTERN)
    counts = {os.path.basename(r.path): r.n_lines for r in feed_src.count_lines(spark, files).collect()}
    assert len(counts) == 8
    assert (counts["_K.PAS_201901.txt"], counts["L.PAS_201902.txt"], counts["M.PAS_201903.txt"]) == (2, 3, 1)
    rows = ingest.ingest_feed(spark, src, str(tmp_path / "out"))
    assert {("5", "HID"), ("6", "SUB")} < {(r.acct_id, r.lob_cd) for r in rows.collect()} and rows.count() == 6


@pytest.mark.parametrize("part_bytes", [1, 2, 3, 7, 1000])
def test_lines_are_whole_whatever_the_parts(tmp_path, part_bytes):
    import pyarrow as pa

    from warehouse_kit.sources.landing import lines_of_part

    for text in [b"", b"a", b"\n", b"\n\n", b"ab\ncdefghijk\n\nl\r\nm", b"ab\nc\n", b"abcdefgh"]:
        got = []
        for start in range(0, max(len(text), 1), part_bytes):
            at, lines = lines_of_part(pa.BufferReader(text), start, min(start + part_bytes, len(text)), len(text))
            for line in lines:
                got.append((at, line))
                at += len(line) + 1
        assert [line for _, line in got] == text.split(b"\n")
        assert all(text[at:at + len(line)] == line for at, line in got)


def test_infer_feed_schema(spark, small_dir):
    rows = ingest.infer_feed_schema(spark, small_dir).collect()
    types = {(r.column_name, r.data_type) for r in rows}
    common = {r.column_name: r.common_type for r in rows}
    assert ("balance____", "double") in types
    assert common["balance____"] == "double" and common["lob_cd"] == "string"


def test_normalize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Acct ID ` int, `Balance ($)` int, `x.y` int")
    assert feed_src.normalize_columns(df).columns == ["acct_id", "balance____", "x.y"]
    with pytest.raises(ValueError):
        feed_src.normalize_columns(spark.createDataFrame([(1, 2)], "`A-B` int, `A B` int"))


def test_positional_combine(spark, tmp_path):
    src = tmp_path / "landing"
    _write(src, "A.PAS_201801.txt", "ID|Code\n1|X\n")
    _write(src, "B.PAS_201802.txt", "Ident|Kind\n2|Y\n")
    headers = feed_src.landing_headers(spark, str(src), ingest.FEED_PATTERN)
    read = feed_src.read_feed(spark, headers, by_name=False)
    assert sorted(tuple(r) for r in read.rows.drop("_file").collect()) == [("1", "X"), ("2", "Y")]
    _write(src, "C.PAS_201803.txt", "Code|ID\nZ|3\n")
    with pytest.raises(ValueError):
        feed_src.read_feed(spark, feed_src.landing_headers(spark, str(src), ingest.FEED_PATTERN), by_name=False)


def test_registering_again_points_at_the_new_output(spark, tmp_path):
    src = _landing(tmp_path)
    n_first = ingest.ingest_feed(spark, src, str(tmp_path / "out1"), database="test_feeds", table="again").count()
    _write(src, "J.PAS_201901.txt", " Acct ID |LOB-CD|Balance ($)|As Of Date\n9|NEW|1|2019-01-31\n")
    second = ingest.ingest_feed(spark, src, str(tmp_path / "out2"), database="test_feeds", table="again")
    assert n_first == 4 and second.count() == 5
    assert spark.table("test_feeds.again").count() == 5
    assert spark.read.parquet(str(tmp_path / "out1")).count() == 4


def test_infer_types_on_odd_values(spark):
    from warehouse_kit.operators.infer import infer_types

    values = [
        ("ints", "1"), ("ints", " -7 "), ("ints", None),
        ("big", "1"), ("big", "99999999999"),
        ("dbl", "1.5"), ("dbl", "2"), ("dbl", "NaN"),
        ("dates", "2018-01-31"), ("dates", "2018-02-28"),
        ("text", "A-0001234"), ("text", "12"),
        ("flags", "true"), ("flags", "FALSE"),
        ("empty", None),
    ]
    df = spark.createDataFrame(values, "col string, value string")
    got = {r.col: r.data_type for r in infer_types(df, ["col"]).collect()}
    assert got == {"ints": "int", "big": "bigint", "dbl": "double", "dates": "date", "text": "string",
                   "flags": "boolean", "empty": "string"}


def test_common_type_widens(spark):
    from warehouse_kit.operators.infer import widest_type

    rows = [(["int", "bigint"],), (["int", "double"],), (["date", "int"],), (["string"],), (["int", "int"],)]
    got = [r[0] for r in spark.createDataFrame(rows, "t array<string>").select(widest_type(F.col("t"))).collect()]
    assert got == ["bigint", "double", "string", "string", "int"]


def test_dotted_header_names_survive(spark, tmp_path):
    src = tmp_path / "landing"
    _write(src, "D.PAS_201801.txt", "Acct.ID|As Of Date|Balance ($)\n7|2018-01-31|2.5\n")
    rows = ingest.ingest_feed(spark, str(src), str(tmp_path / "out"))
    assert rows.columns == ["acct.id", "as_of_date", "balance____", "date_pull"]
    assert [tuple(r) for r in rows.collect()] == [("7", "2018-01-31", 2.5, "201801")]


def test_many_small_files_are_read_by_several_tasks(spark, tmp_path):
    for k in range(40):
        _write(str(tmp_path), f"F{k}.PAS_201810.txt", "Acct ID|As Of Date\n1|2018-10-31")
    files = feed_src.list_feed_files(spark, str(tmp_path))
    lines = read_lines(files.select("path", "n_bytes", F.lit(0).alias("layout"))).withColumn("task", F.spark_partition_id())
    found = lines.agg(F.count("*"), F.count_distinct("path"), F.count_distinct("task")).first()
    assert tuple(found[:2]) == (80, 40) and found[2] > 1
    headers = feed_src.sniff_headers(files)
    assert headers.select(F.spark_partition_id()).distinct().count() > 1


def test_thousands_of_layouts_make_a_small_plan(spark):
    layouts = [["other"] * (k % 7) + ["amount"] for k in range(4000)] + [["other"]]
    rows = spark.createDataFrame([(3, list("abcd")), (4000, ["a"]), (0, [""]), (6, list("ab"))], "layout int, fields array<string>")
    began = time.monotonic()
    amounts = [feed_src.field_of("amount", layouts).alias(f"a{k}") for k in range(20)]
    assert time.monotonic() - began < 5
    got = rows.select(*amounts, feed_src.has_all_fields(layouts)).collect()
    assert [(r[0], r[19], r[20]) for r in got] == [("d", "d", True), (None, None, True), (None, None, True), (None, None, False)]
