"""Looking addresses up in a geocoding service, once per distinct request.

A *service* answers a DataFrame of pending requests for one attempt number
with ``(request, http_status, body)``.  :class:`RecordedService` replays
recorded answers with a join; :class:`HttpService` calls a live endpoint from
executors at a rate shared by all tasks.  :func:`lookup` runs bounded attempt
rounds (only quota answers are retried) and stores each round's answers before
using them, so a request is never sent twice for one attempt even when Spark
recomputes a plan.  In :func:`resumable_lookup` each task saves its results in
batches, and requests already stored are skipped.
"""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import BarrierTaskContext, TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions import geo
from warehouse_kit.session import new_id, run_dir, ship_package, stored_once
from warehouse_kit.sources.landing import file_system

ANSWER_SCHEMA = "request string, http_status int, body string"
RESULT_COLUMNS = ["request", "attempts", "status", "error", "body"]

# The service's known test address, and the formatted address it must come back with.
CANARY_REQUEST = "Canary Point,Testshire,Norland"
CANARY_ADDRESS = "Canary Point, Testshire, Norland"


class CanaryFailed(RuntimeError):
    """The service did not resolve its known test address; no other request was sent."""


class RecordedService:
    """Answers from a table of recorded responses ``(request, attempt, http_status, body)``."""

    def __init__(self, recorded: DataFrame):
        self.recorded = recorded.select("request", "attempt", "http_status", "body")
        self.num_tasks = recorded.sparkSession.sparkContext.defaultParallelism
        self.barrier = False

    def respond(self, pending: DataFrame, attempt: int) -> DataFrame:
        answers = self.recorded.where(F.col("attempt") == attempt).drop("attempt")
        return pending.select("request").join(answers, on="request", how="left")

    def known(self, pending: DataFrame) -> DataFrame:
        """``pending`` with all recorded bodies of each request by attempt, for :meth:`sender`."""
        bodies = F.map_from_entries(F.collect_list(F.struct(F.col("attempt").cast("string"), "body")))
        return pending.select("request").join(self.recorded.groupBy("request").agg(F.to_json(bodies).alias("known")), "request", "left")

    @staticmethod
    def sender() -> Sender:
        return Sender(lambda request, known, attempt: json.loads(known).get(str(attempt)) if known else None)


def http_transport(timeout: float = 50.0) -> Callable[[str], tuple[int | None, str | None]]:
    """A transport for :class:`HttpService` doing one GET with ``timeout`` seconds."""

    def get(url: str) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


class Pacer:
    """Spaces calls at least ``interval`` seconds apart (one per task; the tasks share the rate)."""

    def __init__(self, interval: float, clock: Callable[[], float], sleep: Callable[[float], None]):
        self.interval = interval
        self.clock = clock
        self.sleep = sleep
        self.next_at: float | None = None

    def wait(self) -> None:
        now = self.clock()
        if self.next_at is not None and self.next_at > now:
            self.sleep(self.next_at - now)
            now = self.clock()
        self.next_at = max(now, self.next_at or now) + self.interval


class SharedPacer:
    """Shares one request rate among the tasks that still have requests.

    Every ``period`` seconds the tasks of a barrier stage tell each other whether they go on; those that
    do split the rate evenly.  ``gather`` exchanges one text between all tasks.
    """

    def __init__(self, rate: float, period: float, clock, sleep, gather: Callable[[str], list[str]]):
        self.rate, self.period, self.clock, self.gather = rate, period, clock, gather
        self.pacer = Pacer(0.0, clock, sleep)
        self.until: float | None = None

    def _share(self, going_on: bool) -> int:
        active = sum(map(bool, self.gather("go" if going_on else "")))
        self.pacer.interval = active / self.rate
        self.until = self.clock() + self.period
        return active

    def wait(self) -> None:
        if self.until is None or self.clock() >= self.until:
            self._share(True)
        self.pacer.wait()

    def finish(self) -> None:
        """Leave the rate to the others; returns when all have finished."""
        while self._share(False):
            pass


class Sender:
    """Sends requests from within a task: ``send(request, known, attempt)`` gives a body or None."""

    def __init__(self, send: Callable[[str, str | None, int], str | None], finish: Callable[[], None] = lambda: None):
        self.send, self.finish = send, finish


class HttpService:
    """A live endpoint called from executors.

    ``transport(url) -> (http_status, body)`` performs one request;
    ``url_for(request) -> url`` builds it.  ``num_tasks`` tasks send requests, at
    ``rate`` per second together.  They share the rate out again every ``period`` seconds, so
    a task that is done early leaves its part to the others.  This needs a barrier stage: all
    tasks run at once, without dynamic allocation.  With ``barrier=False`` each task keeps to a fixed
    part of the rate.  A transport error gives an answer without status or body for that request only.
    """

    def __init__(
        self,
        transport: Callable[[str], tuple[int | None, str | None]],
        url_for: Callable[[str], str],
        rate: float = 50.0,
        num_tasks: int = 4,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
        barrier: bool = True,
        period: float = 5.0,
    ):
        self.transport = transport
        self.url_for = url_for
        self.rate = rate
        self.num_tasks = num_tasks
        self.clock = clock
        self.sleep = sleep
        self.barrier = barrier and rate > 0
        self.period = period

    def _pacer(self) -> Pacer | SharedPacer:
        """Called within a task."""
        if self.barrier:
            return SharedPacer(self.rate, self.period, self.clock, self.sleep, BarrierTaskContext.get().allGather)
        return Pacer(self.num_tasks / self.rate if self.rate else 0.0, self.clock, self.sleep)

    def _call(self, pacer: Pacer | SharedPacer, request: str) -> tuple[int | None, str | None]:
        pacer.wait()
        try:
            return self.transport(self.url_for(request))
        except Exception:
            return None, None

    def respond(self, pending: DataFrame, attempt: int) -> DataFrame:
        ship_package(pending.sparkSession)

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pacer = self._pacer()
            for batch in batches:
                answers = [self._call(pacer, request) for request in batch["request"]]
                yield pd.DataFrame({
                    "request": batch["request"], "http_status": [a[0] for a in answers], "body": [a[1] for a in answers]
                })
            if self.barrier:
                pacer.finish()

        return pending.select("request").repartition(self.num_tasks).mapInPandas(call, ANSWER_SCHEMA, barrier=self.barrier)

    def known(self, pending: DataFrame) -> DataFrame:
        return pending.select("request", F.lit(None).cast("string").alias("known"))

    def sender(self) -> Sender:
        pacer = self._pacer()
        finish = pacer.finish if self.barrier else lambda: None
        return Sender(lambda request, known, attempt: self._call(pacer, request)[1], finish)


def _classify(answers: DataFrame) -> DataFrame:
    body = F.col("body")
    ok = geo.readable(body)
    return answers.withColumns(
        {"_readable": ok, "status": F.when(ok, F.get_json_object(body, "$.status"))}
    )


def check_canary(
    spark: SparkSession,
    service,
    request: str = CANARY_REQUEST,
    expected_address: str = CANARY_ADDRESS,
) -> None:
    """Send the service's known test address first; raise :class:`CanaryFailed` unless it resolves."""
    probe = spark.createDataFrame([(request,)], "request string")
    rows = service.respond(probe, 1).collect()
    body = rows[0]["body"] if rows else None
    parsed = spark.createDataFrame([(body,)], "body string").select(
        geo.parse_response(F.col("body")).alias("p")
    ).select(F.col("p.status").alias("status"), F.get(F.col("p.results"), 0)["formatted_address"].alias("addr")).first()
    if parsed is None or parsed["status"] != "OK" or parsed["addr"] != expected_address:
        raise CanaryFailed(f"canary request {request!r} did not resolve to {expected_address!r}")


def lookup(
    requests: DataFrame,
    service,
    max_attempts: int = 3,
    canary: bool = True,
    store: str | None = None,
    backoff: float = 0.0,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One result row per distinct non-null request: ``request, attempts, status, error, body``.

    Attempts run from 1 to ``max_attempts``; a readable answer with status
    ``OVER_QUERY_LIMIT`` is retried, anything else ends.  ``error`` is
    ``no_response`` (no answer or no body), ``unreadable`` (not JSON),
    ``quota`` (still over quota after the last attempt) or NULL.  Every
    round's answers are written to ``store`` (a fresh folder when not given)
    and read back before use.  Before a retry round the job waits ``backoff``
    seconds on the driver (no executor is held while waiting).
    """
    spark = requests.sparkSession
    store = store or run_dir(spark, "lookup-answers")
    if canary:
        check_canary(spark, service)
    pending = requests.select("request").where(F.col("request").isNotNull()).distinct()
    finals = []
    for attempt in range(1, max_attempts + 1):
        path = f"{store}/attempt={attempt}"
        service.respond(pending, attempt).write.mode("overwrite").parquet(path)
        answers = _classify(spark.read.schema(ANSWER_SCHEMA).parquet(path))
        quota = F.col("_readable") & (F.col("status") == geo.QUOTA_STATUS)
        last = attempt == max_attempts
        done = answers if last else answers.where(~quota)
        error = (
            F.when(F.col("body").isNull(), "no_response")
            .when(~F.col("_readable"), "unreadable")
            .when(quota, "quota")
        )
        finals.append(done.select("request", F.lit(attempt).alias("attempts"), "status", error.alias("error"), "body"))
        if last:
            break
        pending = answers.where(quota).select("request")
        if backoff:
            if pending.isEmpty():
                break
            sleep(backoff)
    out = finals[0]
    for f in finals[1:]:
        out = out.unionByName(f)
    return out


def read_store(spark: SparkSession, store: str, wanted: DataFrame | None = None) -> DataFrame | None:
    """Stored lookup results, one row per request; ``None`` when nothing is stored yet.

    With ``wanted`` only the results of its requests are read.
    """
    try:
        stored = spark.read.parquet(store)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if wanted is not None:
        stored = stored.join(wanted, "request", "left_semi")
    return stored.dropDuplicates(["request"]).select(*RESULT_COLUMNS)


def commit_to_store(results: DataFrame, store: str, commit: str) -> None:
    """Store results as their own commit folder ``<store>/commit=<commit>``.

    Each commit is written alone (rewriting it on a retry is harmless), so
    several commits can be written at the same time.
    """
    results.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(f"{store}/commit={commit}")


def not_yet_stored(wanted: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Requests of ``wanted`` that the store does not hold.

    The (small) wanted set is matched against the (growing) store with a semi
    join, which the planner can run by broadcasting the wanted side and
    scanning the store once; the anti join then only sees small inputs.
    """
    if stored is None:
        return wanted
    held = stored.select("request").join(wanted.select("request"), "request", "left_semi")
    return wanted.join(held, "request", "left_anti")


def _result(request: str, known: str | None, sender: Sender, max_attempts: int) -> tuple:
    """One request's row of :data:`RESULT_COLUMNS` by the attempt rules of :func:`lookup`."""
    for attempt in range(1, max_attempts + 1):
        body = sender.send(request, known, attempt)
        if body is None:
            return request, attempt, None, "no_response", None
        try:
            answer = json.loads(body)
        except ValueError:
            return request, attempt, None, "unreadable", body
        status = answer.get("status") if isinstance(answer, dict) else None
        status = status if status is None or isinstance(status, str) else json.dumps(status)
        if status != geo.QUOTA_STATUS:
            return request, attempt, status, None, body
    return request, max_attempts, status, "quota", body


def resumable_lookup(
    requests: DataFrame,
    service,
    store: str,
    batch_size: int = 500,
    max_attempts: int = 3,
    canary: bool = True,
    max_batches: int | None = None,
) -> DataFrame:
    """Look up requests not yet in ``store``; each task saves its results every ``batch_size`` requests.

    The number of Spark jobs does not depend on the number of requests.  A saved batch is a file of the
    store, named by the run, its task and its place in it, so a task that runs again finds what it saved and
    sends only the rest.  A stop loses at most the batch in flight of each task; the next run skips every
    stored request.  Quota answers are retried at once, up to ``max_attempts``.  ``max_batches`` stops early
    on purpose, after the first requests in order.  Returns the store's content.
    """
    spark = requests.sparkSession
    ship_package(spark)
    wanted = requests.select("request").where(F.col("request").isNotNull()).distinct()
    remaining = not_yet_stored(wanted, read_store(spark, store))
    if max_batches is not None:
        remaining = remaining.orderBy("request").limit(max_batches * batch_size)
    # Fixed before the first answer is saved: later the store would give another set.
    remaining = stored_once(service.known(remaining), "lookup-pending")
    if remaining.isEmpty():
        return read_store(spark, store)
    if canary:
        check_canary(spark, service)
    folder = f"{store.rstrip('/')}/commit={new_id()}"
    open_sender = service.sender
    types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        task, sender = TaskContext.get(), open_sender()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        saved = 0
        while some := list(itertools.islice(rows, batch_size)):
            name = f"{task.partitionId():05d}-{saved:06d}.parquet"
            if system.get_file_info(f"{base}/{name}").type == FileType.NotFound:
                columns = zip(*(_result(request, known, sender, max_attempts) for request, known in some))
                table = pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=RESULT_COLUMNS)
                # Readers skip the file until it is whole.
                unfinished = f"{base}/.{task.taskAttemptId()}-{name}"
                with system.open_output_stream(unfinished) as out:
                    pq.write_table(table, out)
                system.move(unfinished, f"{base}/{name}")
            saved += 1
        sender.finish()
        yield pa.RecordBatch.from_pydict({"batches": pa.array([saved], pa.int64())})

    dealt = remaining.repartition(service.num_tasks, "request").sortWithinPartitions("request")
    dealt.select("request", "known").mapInArrow(save, "batches long", barrier=service.barrier).collect()
    return read_store(spark, store)
