"""Address request strings, request URLs, URL signing and geocoder response fields."""

from __future__ import annotations

import base64
import hashlib
import hmac
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of a geocoder answer; fields the jobs do not use are not parsed.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("formatted_address", T.StringType()),
                        T.StructField("place_id", T.StringType()),
                        T.StructField("types", T.ArrayType(T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField(
                                        "location",
                                        T.StructType(
                                            [T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]
                                        ),
                                    ),
                                    T.StructField("location_type", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "address_components",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("long_name", T.StringType()),
                                        T.StructField("types", T.ArrayType(T.StringType())),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

QUOTA_STATUS = "OVER_QUERY_LIMIT"


def qualified_address(address: Column, county: Column, country: Column) -> Column:
    """``address,county,country`` exactly as written; NULL when any part is NULL."""
    return F.concat(address, F.lit(","), county, F.lit(","), country)


def _plus(c: Column) -> Column:
    return F.replace(c, F.lit(" "), F.lit("+"))


def plus_address(address: Column, city: Column, province: Column, postal_code: Column) -> Column:
    """Parts joined by ``+``; spaces become ``+`` in address, city and postal code (not province)."""
    return F.concat(_plus(address), F.lit("+"), _plus(city), F.lit("+"), province, F.lit("+"), _plus(postal_code))


def request_url(
    address: Column, base_url: str, params: Mapping[str, str] | None = None, encode: bool = True
) -> Column:
    """``<base_url>?address=<address>`` plus ``&key=value`` parameters.

    ``encode`` URL-encodes the address (a space becomes ``+``); pass ``False``
    for an address already in request form, such as :func:`plus_address`.
    """
    value = F.url_encode(address) if encode else address
    tail = "".join(f"&{k}={v}" for k, v in (params or {}).items())
    return F.concat(F.lit(f"{base_url}?address="), value, F.lit(tail))


def path_and_query(url: str) -> str:
    """The part of a URL that is signed: from the path's first ``/`` to the end."""
    start = url.find("://")
    rest = url[start + 3:] if start >= 0 else url
    slash = rest.find("/")
    return rest[slash:] if slash >= 0 else "/"


def url_signature(url: str, key: bytes) -> str:
    """URL-safe base64 (padded) of HMAC-SHA1 of the URL's path and query."""
    if not url:
        raise ValueError("cannot sign an empty URL")
    digest = hmac.new(key, path_and_query(url).encode("utf-8"), hashlib.sha1).digest()
    return base64.urlsafe_b64encode(digest).decode("ascii")


def url_signer(secret: str):
    """A column function signing URLs with ``secret`` (URL-safe base64 text); NULL URLs stay NULL.

    Composed of Spark's own hash functions, so signing needs no Python worker.
    """
    if not secret:
        raise ValueError("a signing secret is required")
    key = base64.urlsafe_b64decode(secret.encode("ascii"))
    key = (hashlib.sha1(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))

    def sign(url: Column) -> Column:
        signed = F.regexp_extract(url, r"(?s)^(?:.*?://)?[^/]*(.*)$", 1)
        signed = F.when(signed == "", "/").otherwise(signed)
        digest = F.unhex(F.sha1(F.concat(outer, F.unhex(F.sha1(F.concat(inner, signed.cast("binary")))))))
        empty = F.raise_error("cannot sign an empty URL").cast("string")
        return F.when(url == "", empty).otherwise(F.translate(F.base64(digest), "+/", "-_"))

    return sign


def readable(body: Column) -> Column:
    """True when the body is present and one valid JSON value, with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def parse_response(body: Column) -> Column:
    """The body as a :data:`RESPONSE_SCHEMA` struct; NULL unless readable."""
    return F.when(readable(body), F.from_json(body, RESPONSE_SCHEMA))


def first_result_fields(parsed: Column) -> dict[str, Column]:
    """Fields of the first result: all NULL when there is none.

    ``type`` joins the result's types with commas; ``postcode`` joins the
    ``long_name`` of components typed ``postal_code`` in order, ``""`` when none.
    """
    first = F.get(parsed["results"], 0)
    postal = F.filter(first["address_components"], lambda c: F.array_contains(c["types"], "postal_code"))
    has = first.isNotNull()
    return {
        "formatted_address": first["formatted_address"],
        "latitude": first["geometry"]["location"]["lat"],
        "longitude": first["geometry"]["location"]["lng"],
        "accuracy": first["geometry"]["location_type"],
        "place_id": first["place_id"],
        "type": F.array_join(first["types"], ","),
        "postcode": F.when(has, F.coalesce(F.array_join(F.transform(postal, lambda c: c["long_name"]), ","), F.lit(""))),
    }


def result_count(parsed: Column) -> Column:
    """Number of results; NULL without a readable body or a results array."""
    return F.when(parsed["results"].isNotNull(), F.size(parsed["results"]))


def request_url_for(
    base_url: str, params: Mapping[str, str] | None = None, secret: str | None = None, encode: bool = True
):
    """A Python function turning a request string into its (optionally signed) URL, for live services."""
    from urllib.parse import quote_plus

    key = base64.urlsafe_b64decode(secret.encode("ascii")) if secret else None
    tail = "".join(f"&{k}={v}" for k, v in (params or {}).items())

    def build(request: str) -> str:
        url = f"{base_url}?address={quote_plus(request) if encode else request}{tail}"
        return f"{url}&signature={url_signature(url, key)}" if key is not None else url

    return build
