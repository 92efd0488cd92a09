"""Several feeds landed in one run.  All files are made up for the test."""

from __future__ import annotations

import pytest

from warehouse_kit.plans.ingest import land_feeds

HEADER = "Acct ID|LOB-CD|Balance ($)|As Of Date|Branch (Code)|Status\n"


def put(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_log_and_tables(spark, tmp_path):
    pas, prem = tmp_path / "landing/pas", tmp_path / "landing/prem"
    put(pas, "A.PAS_201801.txt", HEADER + "1|X|5.00|2018-01-31|B|A\r\n2|X|five|2018-01-31|B|A\n3|X\n\r\n")
    put(pas, "_B.PAS_201802.txt/part-0.txt", HEADER + "4|Y|-1|2018-02-28||")
    put(pas, "_B.PAS_201802.txt/deep/.part-1.txt", HEADER + "5|Y||2018-02-28||")
    put(pas, ".C.PAS_201803.txt", "")
    put(pas, "notes.txt", "anything\nat all")
    (pas / "D.PAS_201804.txt").mkdir()
    prem.mkdir()
    log = land_feeds(spark, str(tmp_path), database="landed")
    assert sorted(map(tuple, log.collect())) == [
        ("pas", ".C.PAS_201803.txt", True, 1, 0, 0, 0), ("pas", "A.PAS_201801.txt", True, 1, 1, 2, 2),
        ("pas", "D.PAS_201804.txt", True, 0, 0, 0, 0), ("pas", "_B.PAS_201802.txt", True, 2, 2, 0, 0),
        ("pas", "notes.txt", False, 1, None, None, None),
    ]
    landed = spark.table("landed.policy_feed").select("acct_id", "date_pull").collect()
    assert sorted(map(tuple, landed)) == [("1", "201801"), ("4", "201802"), ("5", "201802")]
    assert spark.table("landed.policy_feed_quarantine").count() == 2
    assert spark.table("landed.premium_feed").count() == 0


def test_colliding_header_names_stop_the_run(spark, tmp_path):
    put(tmp_path / "landing/pas", "A.PAS_201801.txt", "Acct ID|acct_id\n1|2")
    with pytest.raises(ValueError, match="normalize to the same column"):
        land_feeds(spark, str(tmp_path), database="landed")
