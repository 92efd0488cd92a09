"""Column functions on hand-built odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from warehouse_kit.functions import geo, process, text


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_month_keys_and_row_months(spark):
    values = ["2018-03-31", "20180304", "2018-01-31 00:00:00", "", None, "2018-1-5", "31/01/2018", "2018"]
    rows = _one_col(spark, values).select("v", text.month_key(F.col("v")).alias("k"), text.row_month(F.col("v")).alias("m")).collect()
    got = {r.v: (r.k, r.m) for r in rows}
    assert got["2018-03-31"] == ("201803", "201803")
    assert got["20180304"] == ("201830", "201803")
    assert got["2018-01-31 00:00:00"] == ("201801", "201801")
    assert got[""] == ("", None)
    assert got[None] == (None, None)
    assert got["2018-1-5"] == ("20181-", None)
    assert got["31/01/2018"][1] is None and got["2018"] == ("2018", None)


def test_code_normal_form_and_usable_codes(spark):
    decomposed = "CRÉ"  # E followed by a combining acute accent
    values = [" RET\t", "ret", decomposed, "  ", "\t", "", None, "PRV BKG"]
    rows = _one_col(spark, values).select(
        "v", text.code_normal_form(F.col("v")).alias("n"), text.usable_code(F.col("v")).alias("u")
    ).collect()
    got = {r.v: (r.n, r.u) for r in rows}
    assert got[" RET\t"] == ("ret", True)
    assert got[decomposed] == ("cré", True)
    assert got["  "] == ("", False) and got[""] == ("", False) and got[None] == (None, False)
    assert got["\t"] == ("", True)
    assert got["PRV BKG"] == ("prv bkg", True)


def test_column_name_normalization(spark):
    names = [" Acct ID ", "LOB-CD", "Balance ($)", "As Of Date", "Branch (Code)", "a{b}c=d;e~f,g"]
    got = [r.n for r in _one_col(spark, names).select(text.normalize_name_col(F.col("v")).alias("n")).collect()]
    assert got == [text.normalize_name(n) for n in names]
    assert got[:5] == ["acct_id", "lob_cd", "balance____", "as_of_date", "branch__code_"]
    assert got[5] == "a_b_c_d_e_f_g"


def test_serial_dates(spark):
    df = spark.createDataFrame([(40179.0, False), (40179.9, False), (61.0, False), (0.0, True)], "s double, f boolean")
    got = [r.d for r in df.select(text.serial_to_date(F.col("s"), F.col("f")).alias("d")).collect()]
    assert got == [dt.date(2010, 1, 1), dt.date(2010, 1, 1), dt.date(1900, 3, 1), dt.date(1904, 1, 1)]


def test_address_forms(spark):
    df = spark.createDataFrame(
        [("12 Rue & Co #3", "Ville Marie", "QC", "H2X 1Y4", "Île", "Norland"), ("1 Main", None, "ON", "A1A", "C", "N")],
        "address string, city string, province string, postal_code string, county string, country string",
    )
    rows = df.select(
        geo.qualified_address(F.col("address"), F.col("county"), F.col("country")).alias("q"),
        geo.plus_address(F.col("address"), F.col("city"), F.col("province"), F.col("postal_code")).alias("p"),
        geo.request_url(F.col("address"), "https://x.invalid/geocode/json", {"key": "k"}).alias("u"),
    ).collect()
    assert rows[0].q == "12 Rue & Co #3,Île,Norland"
    assert rows[0].p == "12+Rue+&+Co+#3+Ville+Marie+QC+H2X+1Y4"
    assert rows[0].u == "https://x.invalid/geocode/json?address=12+Rue+%26+Co+%233&key=k"
    assert rows[1].q == "1 Main,C,N" and rows[1].p is None


def test_process_fields(spark):
    cmds = [
        "python -m ipykernel_launcher -f /run/kernel-a\x01b.json",
        "python\x00-m\x00ipykernel\x00-f\x00/r/jupyter/kernel-k9.json",
        "jupyter-notebook --port=9001 --port=9002",
        "ipython  notebook",
        "kernel jupyter without file",
    ]
    rows = _one_col(spark, cmds).select(
        "v",
        process.is_server(F.col("v")).alias("s"),
        process.is_kernel(F.col("v")).alias("k"),
        process.kernel_id(F.col("v")).alias("id"),
        process.given_port(F.col("v")).alias("port"),
    ).collect()
    got = {r.v: (r.s, r.k, r.id, r.port) for r in rows}
    assert got[cmds[0]] == (False, False, "ab", None)
    assert got[cmds[1]] == (False, True, "k9", None)
    assert got[cmds[2]] == (True, False, None, 9001)
    assert got[cmds[3]][0] is False
    assert got[cmds[4]] == (False, True, None, None)


def test_response_fields(spark):
    # made-up geocoder answers for the test
    bodies = [
        '{"status": "OK", "results": [{"formatted_address": "A", "types": ["x", "y"], "geometry": {"location": {"lat": 1.5, "lng": -2.5}, "location_type": "ROOFTOP"}, "place_id": "p", "address_components": [{"long_name": "K1", "types": ["postal_code"]}, {"long_name": "K2", "types": ["postal_code", "z"]}]}, {"formatted_address": "B"}]}',
        '{"status": "OK", "results": [{"formatted_address": "\\u00c9cole", "address_components": []}]}',
        '{"status": "ZERO_RESULTS", "results": []}',
        '{"status": "OK", "results": [{"formatted_add',
        None,
    ]
    df = _one_col(spark, bodies, "body string").select("body", geo.parse_response(F.col("body")).alias("p"))
    fields = geo.first_result_fields(F.col("p"))
    rows = df.select(
        geo.readable(F.col("body")).alias("ok"), geo.result_count(F.col("p")).alias("n"), *[v.alias(k) for k, v in fields.items()]
    ).collect()
    assert (rows[0].ok, rows[0].n, rows[0].formatted_address, rows[0].latitude, rows[0].type, rows[0].postcode) == (
        True, 2, "A", 1.5, "x,y", "K1,K2"
    )
    assert (rows[1].formatted_address, rows[1].postcode) == ("École", "")
    assert (rows[2].n, rows[2].formatted_address, rows[2].postcode) == (0, None, None)
    assert (rows[3].ok, rows[3].n) == (False, None)
    assert (rows[4].ok, rows[4].n) == (False, None)
