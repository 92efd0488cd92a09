"""Geocoding: request forms, signing, the attempt rules, resumable runs and the live-service path."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from warehouse_kit.functions import geo
from warehouse_kit.operators import geocode as ops
from warehouse_kit.plans import geocode as plans

JOBS = [
    (plans.qualified_addresses, plans.QUALIFIED_ADDRESSES_SQL),
    (plans.plus_address_urls, plans.PLUS_ADDRESS_URLS_SQL),
    (plans.geocode_response_flatten, plans.GEOCODE_RESPONSE_FLATTEN_SQL),
    (plans.geocode_lookup_requests, plans.GEOCODE_LOOKUP_REQUESTS_SQL),
    (plans.geocode_addresses, plans.GEOCODE_ADDRESSES_SQL),
    (plans.geocode_quality_summary, plans.GEOCODE_QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _hmac_reference(url: str, secret: str) -> str:
    key = base64.urlsafe_b64decode(secret)
    msg = url[url.index("/geocode/json?"):]
    return base64.urlsafe_b64encode(hmac.new(key, msg.encode(), hashlib.sha1).digest()).decode()


def test_signed_urls_match_hmac(spark, small_dir):
    rows = plans.signed_request_urls(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.signature == _hmac_reference(r.url, plans.DEMO_SECRET)
        assert r.signed_url == r.url + "&signature=" + r.signature


def test_signing_rejects_empty_input():
    with pytest.raises(ValueError):
        geo.url_signer("")
    with pytest.raises(ValueError):
        geo.url_signature("", b"k")


SIGNED_COORDS_SQL = f"""
WITH req AS (SELECT DISTINCT {plans._PLUS_SQL} AS request FROM addresses),
{plans._LOOKUP_CTES}
SELECT a.addr_id,
       CASE WHEN l.error IS NULL THEN CAST(json_extract(l.body, '$.results[0].geometry.location.lat') AS DOUBLE) END,
       CASE WHEN l.error IS NULL THEN CAST(json_extract(l.body, '$.results[0].geometry.location.lng') AS DOUBLE) END
FROM addresses a LEFT JOIN looked l ON l.request = {plans._PLUS_SQL.replace('address', 'a.address').replace('city', 'a.city').replace('province', 'a.province').replace('postal_code', 'a.postal_code')}
"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_signed_geocode_coordinates(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = plans.geocode_addresses_signed(spark, tables_dir).collect()
    got = [(r.addr_id, r.lat, r.lng) for r in rows]
    assert_same_rows(spark.createDataFrame(got, "addr_id bigint, lat double, lng double"), duck_for(tables_dir), SIGNED_COORDS_SQL)
    urls = {r.url: r.signed_url for r in plans.signed_request_urls(spark, tables_dir).collect()}
    for r in rows:
        if r.signed_url is not None:
            base = r.signed_url[: r.signed_url.index("&signature=")]
            assert urls[base] == r.signed_url
    assert any(r.lat is not None for r in rows)


# Made-up recorded answers for the tests below.
def _ok(addr):
    return json.dumps({"status": "OK", "results": [{"formatted_address": addr, "geometry": {"location": {"lat": 1.0, "lng": 2.0}}}]})


QUOTA = json.dumps({"status": "OVER_QUERY_LIMIT", "results": []})


def _recorded(spark, rows):
    return ops.RecordedService(spark.createDataFrame(rows, "request string, attempt int, http_status int, body string"))


CANARY = (ops.CANARY_REQUEST, 1, 200, _ok(ops.CANARY_ADDRESS))


def test_attempt_rules(spark):
    service = _recorded(
        spark,
        [
            CANARY,
            ("a", 1, 200, QUOTA), ("a", 2, 200, _ok("A")),
            ("b", 1, 200, QUOTA), ("b", 2, 200, QUOTA), ("b", 3, 200, QUOTA),
            ("c", 1, 502, '{"status": "OK", "res'),
            ("d", 1, None, None),
            ("f", 1, 200, QUOTA),
        ],
    )
    reqs = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",), ("e",), ("f",), (None,)], "request string")
    got = {r.request: (r.attempts, r.status, r.error) for r in ops.lookup(reqs, service).collect()}
    assert got == {
        "a": (2, "OK", None),
        "b": (3, "OVER_QUERY_LIMIT", "quota"),
        "c": (1, None, "unreadable"),
        "d": (1, None, "no_response"),
        "e": (1, None, "no_response"),
        "f": (2, None, "no_response"),
    }


def test_urls_are_signed_without_python_workers(spark, small_dir):
    signed = plans.signed_request_urls(spark, small_dir)
    assert "Python" not in signed._jdf.queryExecution().toString()
    urls = ["https://x.invalid", "x.invalid/a?b=://c/d", "/é ü", "https://x.invalid/a\nb"]
    for secret in ("a2V5", "YWJj" * 30):
        sign = geo.url_signer(secret)
        got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", sign(F.col("url")).alias("s")).collect()
        assert {r.url: r.s for r in got} == {u: geo.url_signature(u, base64.urlsafe_b64decode(secret)) for u in urls}


def test_canary_failure_stops_before_requests(spark):
    service = _recorded(spark, [(ops.CANARY_REQUEST, 1, 200, _ok("Elsewhere")), ("a", 1, 200, _ok("A"))])
    reqs = spark.createDataFrame([("a",)], "request string")
    with pytest.raises(ops.CanaryFailed):
        ops.lookup(reqs, service).collect()


def test_resume_skips_stored_requests(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = plans.geocode_resume_after_stop(spark, small_dir, store=store, batch_size=7, max_batches=2)
    assert first.count() == 14
    final = plans.geocode_resume_after_stop(spark, small_dir, store=store, batch_size=7)
    again = plans.geocode_resume_after_stop(spark, small_dir, store=store, batch_size=7)
    assert spark.read.parquet(store).count() == final.count() == again.count()
    want = sorted(tuple(r) for r in plans.geocode_lookup_requests(spark, small_dir).collect())
    assert sorted(tuple(r) for r in final.collect()) == want


class _FakeClock:
    """Deterministic clock for pacing tests: sleeping advances time."""

    def __init__(self):
        self.now = 0.0
        self.slept = 0.0

    def time(self):
        return self.now

    def sleep(self, s):
        self.now += s
        self.slept += s


def test_http_service_paces_and_isolates_errors(spark):
    clock = _FakeClock()

    def transport(url):
        if "boom" in url:
            raise OSError("made-up transport failure")
        return 200, _ok(url)

    service = ops.HttpService(transport, lambda r: "https://x.invalid/q?address=" + r, rate=10.0, num_tasks=1,
                              clock=clock.time, sleep=clock.sleep)
    reqs = spark.createDataFrame([("a",), ("boom",), ("c",)], "request string")
    got = {r.request: (r.http_status, r.body is not None) for r in service.respond(reqs, 1).collect()}
    assert got == {"a": (200, True), "boom": (None, False), "c": (200, True)}


def test_live_url_builder_signs_like_the_column_function():
    build = geo.request_url_for(plans.SIGNED_BASE_URL, {"client": plans.SIGNED_CLIENT}, plans.DEMO_SECRET, encode=False)
    url = build("1+Main+St+Town+ON+A1A+1A1")
    base, sig = url.split("&signature=")
    assert sig == _hmac_reference(base, plans.DEMO_SECRET)
    plain = geo.request_url_for("https://x.invalid/geocode/json")("12 Rue & Co #3")
    assert plain == "https://x.invalid/geocode/json?address=12+Rue+%26+Co+%233"


def test_backoff_waits_between_rounds(spark):
    waits = []
    service = _recorded(spark, [("a", 1, 200, QUOTA), ("a", 2, 200, _ok("A"))])
    reqs = spark.createDataFrame([("a",)], "request string")
    got = ops.lookup(reqs, service, canary=False, backoff=1800.0, sleep=waits.append).collect()
    assert [(r.attempts, r.status) for r in got] == [(2, "OK")]
    assert waits == [1800.0]


def test_pacer_spaces_calls_by_the_task_share_of_the_rate():
    clock = _FakeClock()
    # 50 requests per second over 4 tasks: each task calls at most every 0.08 s
    pacer = ops.Pacer(4 / 50.0, clock.time, clock.sleep)
    times = []
    for _ in range(5):
        pacer.wait()
        times.append(round(clock.now, 6))
        clock.now += 0.01  # the call itself takes 10 ms
    assert times == [0.0, 0.08, 0.16, 0.24, 0.32]
    clock.now += 5.0
    pacer.wait()
    assert clock.slept == pytest.approx(4 * 0.07)


def _made_up_transport(url):
    # made-up service: the canary resolves, "q" is always over quota, "boom" fails in transport
    from urllib.parse import parse_qs, urlparse

    address = parse_qs(urlparse(url).query)["address"][0]
    if "boom" in address:
        raise OSError("made-up transport failure")
    if address == "q":
        return 200, '{"status": "OVER_QUERY_LIMIT", "results": []}'
    name = "Canary Point, Testshire, Norland" if address.startswith("Canary Point") else address.upper()
    body = '{"status": "OK", "results": [{"formatted_address": "%s", "geometry": {"location": {"lat": 1.0, "lng": 2.0}}}]}'
    return 200, body % name


def test_lookup_through_a_live_service(spark, tmp_path):
    service = ops.HttpService(_made_up_transport, geo.request_url_for("https://x.invalid/geocode/json"), rate=1000.0, num_tasks=2)
    reqs = spark.createDataFrame([("a",), ("q",), ("boom",), ("a",)], "request string")
    store = str(tmp_path / "answers")
    got = {r.request: (r.attempts, r.status, r.error) for r in ops.lookup(reqs, service, store=store).collect()}
    assert got == {"a": (1, "OK", None), "q": (3, "OVER_QUERY_LIMIT", "quota"), "boom": (1, None, "no_response")}
    assert sorted(os.listdir(store)) == ["attempt=1", "attempt=2", "attempt=3"]


def test_tasks_that_are_done_leave_their_rate_to_the_others():
    import threading

    calls, lock, barrier, told = [], threading.Lock(), threading.Barrier(3), {}

    def gather(message):
        told[threading.get_ident()] = message
        barrier.wait(timeout=20)
        everyone = list(told.values())
        barrier.wait(timeout=20)
        return everyone

    def task(n):
        pacer = ops.SharedPacer(100.0, 0.1, time.monotonic, time.sleep, gather)
        for _ in range(n):
            pacer.wait()
            with lock:
                calls.append(time.monotonic())
        pacer.finish()

    threads = [threading.Thread(target=task, args=(n,)) for n in (150, 3, 0)]
    for t in threads:
        t.start()
    for t in threads:
        t.join(timeout=30)
    took = max(calls) - min(calls)
    # A fixed third of the rate would take 4.5 seconds.
    assert len(calls) == 153 and 1.4 < took < 3.0


def test_stopped_run_resumes_without_resending(spark, tmp_path):
    log, stopped = tmp_path / "sent", tmp_path / "stopped"

    def transport(url):
        sent = log.read_text().split() if log.exists() else []
        if len(sent) == 13 and not stopped.exists():
            stopped.touch()
            raise SystemExit("made-up stop")
        log.write_text(" ".join([*sent, url]))
        return 200, _ok(url)

    service = ops.HttpService(transport, lambda request: request, rate=10_000.0, num_tasks=1)
    reqs = spark.createDataFrame([(f"r{k:02d}",) for k in range(20)], "request string")
    run = lambda: ops.resumable_lookup(reqs, service, str(tmp_path / "store"), batch_size=5, canary=False)
    with pytest.raises(Exception):
        run()
    assert run().count() == 20
    sent = log.read_text().split()
    # Two batches were saved; of the third, three requests had been sent.
    assert sorted(sent) == sorted([f"r{k:02d}" for k in range(20)] + ["r10", "r11", "r12"])


def test_number_of_jobs_does_not_grow_with_requests(spark, tmp_path):
    service = ops.HttpService(_made_up_transport, geo.request_url_for("https://x.invalid/geocode/json"), rate=100_000.0, num_tasks=2)
    jobs = []
    for n in (20, 200):
        spark.sparkContext.setJobGroup(f"lookup-{n}", "lookup")
        reqs = spark.range(n).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("request"))
        assert ops.resumable_lookup(reqs, service, str(tmp_path / f"store-{n}"), batch_size=5).count() == n
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"lookup-{n}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_enriched_table_keeps_the_full_response_on_request(spark, small_dir):
    from pyspark.sql import functions as F

    tables = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("addresses", "geo_responses")}
    service = ops.RecordedService(tables["geo_responses"])
    enriched = plans.geocode_table(tables["addresses"], service, keep_response=True)
    wanted = plans.geocode_lookup_requests(spark, small_dir).select("request", "body")
    joined = enriched.join(wanted, enriched["input_string"] == wanted["request"], "left")
    assert joined.where(~F.col("response").eqNullSafe(F.col("body"))).isEmpty()
    assert enriched.where("response is not null").count() > 0


def test_large_commits_are_written_by_all_tasks(spark, tmp_path):
    columns = [F.lit(None).cast("string").alias(c) for c in ops.RESULT_COLUMNS if c != "request"]
    results = spark.range(0, 4000, 1, 4).select(F.col("id").cast("string").alias("request"), *columns)
    ops.commit_to_store(results, str(tmp_path / "store"), "one")
    stored = spark.read.parquet(str(tmp_path / "store"))
    assert len(stored.inputFiles()) == 4 and stored.count() == 4000
