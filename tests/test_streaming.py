"""Streaming jobs across stops and restarts give the batch answer, each input counted once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, rows_of_spark
from warehouse_kit.plans import geocode, ingest
from warehouse_kit.streaming import fact_stream, feed_stream


def _split(spark, path, out, parts):
    df = spark.read.parquet(path).withColumn("_part", F.abs(F.hash("src_file", "line_no")) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"arrival-{p}"))


def _move_arrivals(src_root, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        folder = os.path.join(src_root, name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(dst, f"{name}-{f}"))


def test_month_totals_survive_restart(spark, small_dir, tmp_path):
    staging, arrivals = str(tmp_path / "staging"), str(tmp_path / "arrivals")
    _split(spark, os.path.join(small_dir, "pas_fact.parquet"), staging, 3)
    schema = spark.read.parquet(os.path.join(small_dir, "pas_fact.parquet")).schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _move_arrivals(staging, arrivals, ["arrival-0"])
    fact_stream.run_complete(fact_stream.balance_by_month(fact_stream.read_stream(spark, arrivals, schema, max_files=1)), out, ck).awaitTermination()
    _move_arrivals(staging, arrivals, ["arrival-1", "arrival-2"])
    fact_stream.run_complete(fact_stream.balance_by_month(fact_stream.read_stream(spark, arrivals, schema, max_files=1)), out, ck).awaitTermination()
    fact_stream.run_complete(fact_stream.balance_by_month(fact_stream.read_stream(spark, arrivals, schema, max_files=1)), out, ck).awaitTermination()
    assert_same_rows(spark.read.parquet(out), duck_for(small_dir), fact_stream.STREAM_BALANCE_BY_MONTH_SQL)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode())


def test_feed_stream_matches_batch_ingest_after_restart(spark, tmp_path):
    src = str(tmp_path / "landing")
    dest, ck = str(tmp_path / "staged"), str(tmp_path / "ck")
    _write(src, "A.PAS_201801.txt", "Acct ID|LOB-CD|As Of Date\n1|RET|2018-01-31\n2|COM|2018-01-31\nbad\n")
    feed_stream.start_feed_stream(spark, src, dest, ck, max_files=1).awaitTermination()
    _write(src, "B.PAS_201802.txt", "LOB-CD|Acct ID|As Of Date\r\nNEW|3|2018-02-28\r\n")
    _write(src, "notes.txt", "ignored\n")
    feed_stream.start_feed_stream(spark, src, dest, ck, max_files=1).awaitTermination()
    feed_stream.start_feed_stream(spark, src, dest, ck, max_files=1).awaitTermination()
    cols = ["acct_id", "lob_cd", "as_of_date", "date_pull"]
    streamed = feed_stream.read_ingested(spark, dest, cols)
    batch = ingest.ingest_feed(spark, src, str(tmp_path / "batch"), numeric_columns=()).select(*cols)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    assert streamed.count() == 3


@pytest.mark.parametrize("limit,batches", [(1, 3), (1 << 20, 1)])
def test_feed_stream_limits_batches_by_bytes(spark, tmp_path, monkeypatch, limit, batches):
    monkeypatch.setattr(feed_stream, "BATCH_BYTES", limit)
    src, dest = str(tmp_path / "landing"), str(tmp_path / "staged")
    for k in range(3):
        _write(src, f"{k}.PAS_201801.txt", f"Acct ID|As Of Date\n{k}|2018-01-31\n")
    feed_stream.start_feed_stream(spark, src, dest, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r.acct_id for r in feed_stream.read_ingested(spark, dest, ["acct_id"]).collect()) == ["0", "1", "2"]
    assert spark.read.parquet(dest).select("ingest_batch").distinct().count() == batches


def test_feed_stream_with_a_new_checkpoint_replaces_its_output(spark, tmp_path):
    src, dest = str(tmp_path / "landing"), str(tmp_path / "staged")
    _write(src, "A.PAS_201801.txt", "Acct ID|As Of Date\n1|2018-01-31\nbad\n2|\n")
    feed_stream.start_feed_stream(spark, src, dest, str(tmp_path / "ck1"), max_files=1).awaitTermination()
    _write(src, "B.PAS_201802.txt", "Acct ID|As Of Date\n3|2018-02-28\n")
    feed_stream.start_feed_stream(spark, src, dest, str(tmp_path / "ck2"), max_files=1).awaitTermination()
    assert sorted(r.acct_id for r in feed_stream.read_ingested(spark, dest, ["acct_id"]).collect()) == ["1", "2", "3"]
    assert spark.read.parquet(f"{dest}_quarantine").count() == 1


def test_geocode_stream_with_a_new_checkpoint_gives_each_address_once(spark, small_dir, tmp_path):
    tables, store, out = tmp_path / "tables", str(tmp_path / "store"), str(tmp_path / "out")
    for name in ("addresses", "geo_responses"):
        (tables / f"{name}.parquet").mkdir(parents=True)
    addresses = spark.read.parquet(f"{small_dir}/addresses.parquet")
    spark.read.parquet(f"{small_dir}/geo_responses.parquet").write.mode("append").parquet(str(tables / "geo_responses.parquet"))
    addresses.where("addr_id % 2 = 0").write.mode("append").parquet(str(tables / "addresses.parquet"))
    run = lambda ck: geocode.stream_geocode_new_addresses(spark, str(tables), store, out, str(tmp_path / ck), max_files=1)
    run("ck1").count()
    addresses.where("addr_id % 2 = 1").write.mode("append").parquet(str(tables / "addresses.parquet"))
    assert_same_rows(run("ck2"), duck_for(small_dir), geocode.GEOCODE_ADDRESSES_SQL)
    requests = spark.read.parquet(store).select("request")
    assert requests.count() == requests.distinct().count()


def test_geocode_stream_never_resends_stored_requests(spark, small_dir, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    ck = str(tmp_path / "ck")
    first = geocode.stream_geocode_new_addresses(spark, small_dir, store=store, output=out, checkpoint=ck)
    n_store = spark.read.parquet(store).count()
    again = geocode.stream_geocode_new_addresses(spark, small_dir, store=store, output=out, checkpoint=ck)
    assert spark.read.parquet(store).count() == n_store
    assert spark.read.parquet(store).select("request").distinct().count() == n_store
    assert rows_of_spark(first) == rows_of_spark(again)
    assert_same_rows(again, duck_for(small_dir), geocode.GEOCODE_ADDRESSES_SQL)


def test_unmapped_counts_survive_restart(spark, small_dir, tmp_path):
    staging, arrivals = str(tmp_path / "staging"), str(tmp_path / "arrivals")
    _split(spark, os.path.join(small_dir, "pas_fact.parquet"), staging, 2)
    schema = spark.read.parquet(os.path.join(small_dir, "pas_fact.parquet")).schema
    dim = spark.read.parquet(os.path.join(small_dir, "lob_dim.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = fact_stream.read_stream(spark, arrivals, schema, max_files=1)
        fact_stream.run_complete(fact_stream.unmapped_code_counts(stream, dim), out, ck).awaitTermination()

    _move_arrivals(staging, arrivals, ["arrival-0"])
    run()
    _move_arrivals(staging, arrivals, ["arrival-1"])
    run()
    run()
    assert_same_rows(spark.read.parquet(out), duck_for(small_dir), fact_stream.STREAM_UNMAPPED_CODE_COUNTS_SQL)
