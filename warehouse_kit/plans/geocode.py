"""Geocoding jobs: request strings, signed URLs, lookups against the service, enriched addresses.

The service here is the table of recorded answers (``geo_responses``), replayed
with :class:`~warehouse_kit.operators.geocode.RecordedService`; a live endpoint
plugs in as :class:`~warehouse_kit.operators.geocode.HttpService`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions import geo
from warehouse_kit.operators import geocode as ops
from warehouse_kit.operators.nearby import count_nearby
from warehouse_kit.session import run_dir, stored_once
from warehouse_kit.sources.text_files import write_csv
from warehouse_kit.tables import read_table

ADDRESS_COLUMNS = ["addr_id", "address", "city", "province", "postal_code", "county", "country"]
SIGNED_BASE_URL = "https://maps.example.invalid/geocode/json"
SIGNED_CLIENT = "wk-demo"
# Signing secret of the demonstration client (URL-safe base64 of a test-only key).
DEMO_SECRET = "c2VjcmV0LWZvci10ZXN0cy1vbmx5"


def _requests(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn(
        "request", geo.qualified_address(F.col("address"), F.col("county"), F.col("country"))
    )


def qualified_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service request string of each address: ``address,county,country``."""
    return _requests(read_table(spark, tables_dir, "addresses")).select("addr_id", "request")


QUALIFIED_ADDRESSES_SQL = "SELECT addr_id, address || ',' || county || ',' || country AS request FROM addresses"


def _plus_urls(addresses: DataFrame) -> DataFrame:
    plus = geo.plus_address(F.col("address"), F.col("city"), F.col("province"), F.col("postal_code"))
    return addresses.withColumn("plus_address", plus).withColumn(
        "url", geo.request_url(F.col("plus_address"), SIGNED_BASE_URL, {"client": SIGNED_CLIENT}, encode=False)
    )


def plus_address_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plus-joined address and unsigned request URL of each address, for the signed client."""
    return _plus_urls(read_table(spark, tables_dir, "addresses")).select("addr_id", "plus_address", "url")


_PLUS_SQL = ("replace(address, ' ', '+') || '+' || replace(city, ' ', '+') || '+' || province || '+' "
             "|| replace(postal_code, ' ', '+')")

PLUS_ADDRESS_URLS_SQL = f"""
SELECT addr_id, {_PLUS_SQL} AS plus_address,
       'https://maps.example.invalid/geocode/json?address=' || {_PLUS_SQL} || '&client=wk-demo' AS url
FROM addresses
"""


def _signed(urls: DataFrame, secret: str) -> DataFrame:
    sign = geo.url_signer(secret)
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return distinct.withColumn("signature", sign(F.col("url"))).withColumn(
        "signed_url", F.concat(F.col("url"), F.lit("&signature="), F.col("signature"))
    )


def signed_request_urls(spark: SparkSession, tables_dir: str, secret: str = DEMO_SECRET) -> DataFrame:
    """Each distinct request URL signed with the client secret (HMAC-SHA1, URL-safe base64)."""
    return _signed(_plus_urls(read_table(spark, tables_dir, "addresses")), secret)


def geocode_response_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, result count and first-result fields of every recorded answer."""
    answers = read_table(spark, tables_dir, "geo_responses")
    parsed = geo.parse_response(F.col("body"))
    fields = geo.first_result_fields(F.col("_p"))
    return answers.select("request", "attempt", "body", parsed.alias("_p")).select(
        "request",
        "attempt",
        geo.readable(F.col("body")).alias("readable"),
        F.col("_p.status").alias("status"),
        geo.result_count(F.col("_p")).alias("number_of_results"),
        *[v.alias(k) for k, v in fields.items()],
    )


def _flatten_sql(body: str) -> str:
    first = f"json_array_length({body}, '$.results') > 0"
    return f"""
  CASE WHEN {first} THEN json_extract_string({body}, '$.results[0].formatted_address') END AS formatted_address,
  CASE WHEN {first} THEN CAST(json_extract({body}, '$.results[0].geometry.location.lat') AS DOUBLE) END AS latitude,
  CASE WHEN {first} THEN CAST(json_extract({body}, '$.results[0].geometry.location.lng') AS DOUBLE) END AS longitude,
  CASE WHEN {first} THEN json_extract_string({body}, '$.results[0].geometry.location_type') END AS accuracy,
  CASE WHEN {first} THEN json_extract_string({body}, '$.results[0].place_id') END AS place_id,
  CASE WHEN {first} THEN array_to_string(CAST(json_extract({body}, '$.results[0].types') AS VARCHAR[]), ',') END AS type,
  CASE WHEN {first} THEN coalesce(array_to_string(list_transform(list_filter(
         CAST(json_extract({body}, '$.results[0].address_components') AS JSON[]),
         lambda c: list_contains(CAST(json_extract(c, '$.types') AS VARCHAR[]), 'postal_code')),
         lambda c: json_extract_string(c, '$.long_name')), ','), '') END AS postcode"""


GEOCODE_RESPONSE_FLATTEN_SQL = f"""
WITH r AS (SELECT request, attempt, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS b,
                  body IS NOT NULL AND json_valid(body) AS readable FROM geo_responses)
SELECT request, attempt, readable, json_extract_string(b, '$.status') AS status,
       CAST(json_array_length(b, '$.results') AS INTEGER) AS number_of_results, {_flatten_sql('b')}
FROM r
"""


def _service(spark: SparkSession, tables_dir: str) -> ops.RecordedService:
    return ops.RecordedService(read_table(spark, tables_dir, "geo_responses"))


def geocode_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address request looked up once: canary first, bounded quota retries."""
    requests = _requests(read_table(spark, tables_dir, "addresses"))
    return ops.lookup(requests, _service(spark, tables_dir), max_attempts=3, canary=True)


_LOOKUP_CTES = """
r AS (SELECT request, attempt, body, body IS NOT NULL AND json_valid(body) AS readable FROM geo_responses),
rs AS (SELECT *, CASE WHEN readable THEN json_extract_string(body, '$.status') END AS status FROM r),
fin AS (
  SELECT q.request,
         CASE WHEN coalesce(a1.status = 'OVER_QUERY_LIMIT', false) = false THEN 1
              WHEN coalesce(a2.status = 'OVER_QUERY_LIMIT', false) = false THEN 2 ELSE 3 END AS attempts
  FROM req q
  LEFT JOIN rs a1 ON a1.request = q.request AND a1.attempt = 1
  LEFT JOIN rs a2 ON a2.request = q.request AND a2.attempt = 2),
looked AS (
  SELECT f.request, CAST(f.attempts AS INTEGER) AS attempts, a.status,
         CASE WHEN a.body IS NULL THEN 'no_response' WHEN NOT a.readable THEN 'unreadable'
              WHEN a.status = 'OVER_QUERY_LIMIT' THEN 'quota' END AS error,
         a.body, a.readable
  FROM fin f LEFT JOIN rs a ON a.request = f.request AND a.attempt = f.attempts)
"""

GEOCODE_LOOKUP_REQUESTS_SQL = f"""
WITH req AS (SELECT DISTINCT address || ',' || county || ',' || country AS request FROM addresses
             WHERE address IS NOT NULL AND county IS NOT NULL AND country IS NOT NULL),
{_LOOKUP_CTES}
SELECT request, attempts, status, error, body FROM looked
"""


def _enrich(
    addresses: DataFrame, results: DataFrame, columns: list[str] | None = None, keep_response: bool = False
) -> DataFrame:
    parsed = geo.parse_response(F.col("body"))
    fields = geo.first_result_fields(F.col("_p"))
    flat = results.select("request", "status", "error", "body", parsed.alias("_p")).select(
        "request",
        *[v.alias(k) for k, v in fields.items()],
        geo.result_count(F.col("_p")).alias("number_of_results"),
        "status",
        "error",
        *([F.col("body").alias("response")] if keep_response else []),
    )
    joined = addresses.join(flat, on="request", how="left")
    return joined.select(
        *(columns or ADDRESS_COLUMNS),
        "formatted_address", "latitude", "longitude", "accuracy", "place_id", "type", "postcode",
        F.col("request").alias("input_string"),
        "number_of_results", "status", "error", *(["response"] if keep_response else []),
    )


def geocode_table(
    df: DataFrame,
    service,
    request: Column | None = None,
    canary: bool = True,
    store: str | None = None,
    output: str | None = None,
    backoff: float = 0.0,
    keep_response: bool = False,
) -> DataFrame:
    """Any address table enriched with coordinates and match details, one lookup per distinct request.

    ``request`` builds the service request from the row (default
    ``address,county,country``).  Answers are stored under ``store`` before use;
    with ``output`` the enriched table is also written as headed CSV.  ``backoff``
    seconds are waited before each retry round of quota answers.  ``keep_response``
    adds the service's full answer as column ``response``.
    """
    if request is None:
        request = geo.qualified_address(F.col("address"), F.col("county"), F.col("country"))
    with_requests = df.withColumn("request", request)
    results = ops.lookup(with_requests, service, max_attempts=3, canary=canary, store=store, backoff=backoff)
    enriched = _enrich(with_requests, results, df.columns, keep_response)
    if output:
        enriched = stored_once(enriched, "geocoded")
        write_csv(enriched, output)
    return enriched


def geocode_addresses(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every address row enriched with coordinates and match details, one lookup per distinct request.

    The canary is checked before any other request; answers are stored before
    use; the enriched table is also written as headed CSV to ``output``.
    """
    addresses = read_table(spark, tables_dir, "addresses")
    return geocode_table(
        addresses, _service(spark, tables_dir), output=output or run_dir(spark, "geocoded-addresses")
    )


GEOCODE_ADDRESSES_SQL = f"""
WITH req AS (SELECT DISTINCT address || ',' || county || ',' || country AS request FROM addresses
             WHERE address IS NOT NULL AND county IS NOT NULL AND country IS NOT NULL),
{_LOOKUP_CTES},
flat AS (SELECT request, {_flatten_sql("CASE WHEN readable THEN body END")},
                CAST(json_array_length(CASE WHEN readable THEN body END, '$.results') AS INTEGER) AS number_of_results,
                status, error FROM looked)
SELECT a.addr_id, a.address, a.city, a.province, a.postal_code, a.county, a.country,
       f.formatted_address, f.latitude, f.longitude, f.accuracy, f.place_id, f.type, f.postcode,
       f.request AS input_string, f.number_of_results, f.status, f.error
FROM addresses a LEFT JOIN flat f ON f.request = a.address || ',' || a.county || ',' || a.country
"""


def address_accumulation(spark: SparkSession, tables_dir: str, km: float = 5.0) -> DataFrame:
    """How many addresses lie within ``km`` kilometres of each geocoded place, to find where risks accumulate."""
    found = geocode_table(read_table(spark, tables_dir, "addresses"), _service(spark, tables_dir))
    places = found.where("latitude is not null and longitude is not null").groupBy("latitude", "longitude")
    return count_nearby(stored_once(places.agg(F.count(F.lit(1)).alias("n_addresses")), "places"), km)


ADDRESS_ACCUMULATION_SQL = f"""
WITH p AS (SELECT latitude, longitude, count(*) AS n_addresses FROM ({GEOCODE_ADDRESSES_SQL})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT a.latitude, a.longitude, a.n_addresses, CAST(sum(b.n_addresses) AS BIGINT) AS n_nearby, count(*) AS n_places
FROM p a JOIN p b ON 2 * 6371 * asin(least(1, sqrt(
  pow(sin(radians(a.latitude - b.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 5
GROUP BY ALL
"""


def geocode_address_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match that the service offered for each address, with its full response.

    One row per address and match, numbered from 1; an address without a match keeps one row.
    """
    addresses = _requests(read_table(spark, tables_dir, "addresses")).select("addr_id", "request")
    results = ops.lookup(addresses, _service(spark, tables_dir), max_attempts=3, canary=True)
    matches = results.select(
        "request", "status", "error", F.col("body").alias("response"),
        F.posexplode_outer(geo.parse_response(F.col("body"))["results"]).alias("place", "match"),
    )
    return addresses.join(matches, "request", "left").select(
        "addr_id",
        (F.col("place") + 1).alias("match_no"),
        "match.formatted_address",
        F.col("match.geometry.location.lat").alias("latitude"),
        F.col("match.geometry.location.lng").alias("longitude"),
        F.col("match.geometry.location_type").alias("accuracy"),
        "match.place_id",
        F.col("request").alias("input_string"),
        "status", "error", "response",
    )


GEOCODE_ADDRESS_CANDIDATES_SQL = f"""
WITH req AS (SELECT DISTINCT address || ',' || county || ',' || country AS request FROM addresses
             WHERE address IS NOT NULL AND county IS NOT NULL AND country IS NOT NULL),
{_LOOKUP_CTES},
found AS (
  SELECT request, CAST(unnest(range(1, len(r) + 1)) AS INTEGER) AS match_no, unnest(r) AS m
  FROM (SELECT request, CAST(json_extract(body, '$.results') AS JSON[]) AS r FROM looked WHERE readable))
SELECT a.addr_id, f.match_no, json_extract_string(f.m, '$.formatted_address') AS formatted_address,
       CAST(json_extract(f.m, '$.geometry.location.lat') AS DOUBLE) AS latitude,
       CAST(json_extract(f.m, '$.geometry.location.lng') AS DOUBLE) AS longitude,
       json_extract_string(f.m, '$.geometry.location_type') AS accuracy,
       json_extract_string(f.m, '$.place_id') AS place_id,
       a.address || ',' || a.county || ',' || a.country AS input_string, l.status, l.error, l.body AS response
FROM addresses a
LEFT JOIN looked l ON l.request = a.address || ',' || a.county || ',' || a.country
LEFT JOIN found f ON f.request = l.request
"""


def geocode_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded addresses counted by status, error and match accuracy."""
    enriched = geocode_table(read_table(spark, tables_dir, "addresses"), _service(spark, tables_dir))
    return enriched.groupBy("status", "error", "accuracy").agg(
        F.count(F.lit(1)).alias("n_addresses"), F.count_distinct("input_string").alias("n_requests")
    )


GEOCODE_QUALITY_SUMMARY_SQL = f"""
SELECT status, error, accuracy, count(*) AS n_addresses, count(DISTINCT input_string) AS n_requests
FROM ({GEOCODE_ADDRESSES_SQL}) GROUP BY ALL
"""


def geocode_resume_after_stop(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    batch_size: int = 500,
    max_batches: int | None = None,
) -> DataFrame:
    """Resumable lookups: each task saves its results every ``batch_size`` requests; a restart skips stored ones.

    Run it again with the same ``store`` after a stop; the final store holds one
    row per request.
    """
    requests = _requests(read_table(spark, tables_dir, "addresses"))
    store = store or run_dir(spark, "geocode-store")
    return ops.resumable_lookup(
        requests, _service(spark, tables_dir), store, batch_size=batch_size, max_batches=max_batches
    )


def geocode_addresses_signed(spark: SparkSession, tables_dir: str, secret: str = DEMO_SECRET) -> DataFrame:
    """Signed-client geocoding: plus-joined requests, signed URLs, coordinates of the first result."""
    addresses = _plus_urls(read_table(spark, tables_dir, "addresses"))
    signed = _signed(addresses, secret).select("url", "signed_url")
    results = ops.lookup(
        addresses.select(F.col("plus_address").alias("request")), _service(spark, tables_dir), 3, canary=False
    )
    first = F.get(geo.parse_response(F.col("body"))["results"], 0)["geometry"]["location"]
    coords = results.select(
        F.col("request").alias("plus_address"),
        F.when(F.col("error").isNull(), first["lat"]).alias("lat"),
        F.when(F.col("error").isNull(), first["lng"]).alias("lng"),
    )
    return (
        addresses.join(signed, on="url", how="left")
        .join(coords, on="plus_address", how="left")
        .select("addr_id", "address", "city", "province", "postal_code", "signed_url", "lat", "lng")
    )


def stream_geocode_new_addresses(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Addresses geocoded as they arrive, each request looked up the first time it appears only."""
    from warehouse_kit.streaming.fact_stream import read_stream, table_stream_path
    from warehouse_kit.streaming.geocode_stream import start_geocode_stream

    work = run_dir(spark, "stream-geocode")
    store, output = store or f"{work}/store", output or f"{work}/enriched"
    schema = read_table(spark, tables_dir, "addresses").schema
    stream = read_stream(spark, table_stream_path(tables_dir, "addresses"), schema, max_files=max_files)
    query = start_geocode_stream(
        spark, stream, _service(spark, tables_dir), _requests, _enrich, store, output, checkpoint or f"{work}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(output).drop("batch_id")


STREAM_GEOCODE_NEW_ADDRESSES_SQL = GEOCODE_ADDRESSES_SQL


def geocode_attempt_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded answers per attempt number and outcome, to tune retries and back-off.

    One row per attempt, readable flag and status (NULL when unreadable):
    answers, distinct requests and answers without any HTTP status (transport failures).
    """
    answers = read_table(spark, tables_dir, "geo_responses")
    ok = geo.readable(F.col("body"))
    return (
        answers.select(
            "attempt", "request", "http_status",
            ok.alias("readable"), F.when(ok, F.get_json_object("body", "$.status")).alias("status"),
        )
        .groupBy("attempt", "readable", "status")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.count_distinct("request").alias("n_requests"),
            F.count_if(F.col("http_status").isNull()).alias("n_no_http_status"),
        )
    )


GEOCODE_ATTEMPT_PROFILE_SQL = """
WITH r AS (SELECT attempt, request, http_status, body IS NOT NULL AND json_valid(body) AS readable, body
           FROM geo_responses)
SELECT attempt, readable, CASE WHEN readable THEN json_extract_string(body, '$.status') END AS status,
       count(*) AS n_answers, count(DISTINCT request) AS n_requests,
       count(*) FILTER (WHERE http_status IS NULL) AS n_no_http_status
FROM r GROUP BY ALL
"""
