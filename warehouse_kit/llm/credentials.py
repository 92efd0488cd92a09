"""Secret scan that also links the parts of multipart credentials.

Assigned secrets, access keys and long hexadecimal strings are reported wherever they stand.  Weaker
signs are common in harmless text: a random-looking string, an account name, a service address.
They are reported only where complementary parts stand close together, as in a settings file.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

#: Characters within which the parts of a credential belong together.
SCOPE = 400

#: Kinds in the order in which spans with the same start are listed; the last three need a partner.
KINDS = ("assign", "access", "hex", "key", "account", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_KEY_SIGNS = [re.compile(sign) for sign in ("[0-9]", "[A-Z]", "[a-z]")]  # a random-looking string has all of them
_ACCOUNT = re.compile(
    r"""\b(?:user(?:_?name)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE
)
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}|\b(?:host|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}""", re.ASCII)

#: Lower-case text without any of these holds no match of the pattern, which saves most searches.
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_PARTNER_HINTS = (b"://", b"user", b"login", b"client", b"account", b"host", b"endpoint", b"akia")


def certain_spans(text: str, folded: bytes) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the kinds that need no partner; ends are exclusive."""
    found = []
    if any(hint in folded for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"akia" in folded:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def weak_spans(text: str, folded: bytes, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Parts that only count next to a complementary one; those inside certain spans are left out."""
    if not any(hint in folded for hint in _PARTNER_HINTS):
        return []
    found = [("key", *m.span()) for m in _LONG.finditer(text) if all(sign.search(m[0]) for sign in _KEY_SIGNS)]
    found += [(kind, *m.span()) for kind, p in zip(KINDS[4:], (_ACCOUNT, _ENDPOINT)) for m in p.finditer(text)]
    taken = sorted((start, end) for _, start, end in certain)
    free, at = [], 0
    for kind, start, end in sorted(found, key=lambda s: s[1:]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            free.append((kind, start, end))
    return free


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def credential_parts(documents: DataFrame) -> DataFrame:
    """``row, doc_id, certain, weak``: the parts found in each row's whole text; a null text has none."""
    ship_package(documents.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda found: [{"kind": k, "start": a, "end": b} for k, a, b in found]

    def scan(batches):
        for batch in batches:
            certain, weak = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                folded = text.encode("utf-8", "surrogatepass").lower()
                found = certain_spans(text, folded)
                certain.append(as_rows(found))
                weak.append(as_rows(weak_spans(text, folded, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(certain, spans), pa.array(weak, spans)],
                ["row", "doc_id", "certain", "weak"],
            )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, f"row long, doc_id long, certain {_SPANS}, weak {_SPANS}")


def link_parts(parts: DataFrame) -> DataFrame:
    """``row, part, partner``: weak parts with a complementary part at most ``SCOPE`` characters away.

    Secrets (keys, assigned secrets, hexadecimal strings) complement accounts, access keys and
    endpoints.  Parts meet in cells of the text: secrets lie in every cell they touch, the others also in
    those within ``SCOPE``, so a text of any length only compares what stands close together.  A pair
    that shares several cells counts in the first.
    """
    part = parts.where(F.size("weak") > 0).select("row", F.explode(F.concat("certain", "weak")).alias("part"))
    part = part.withColumn("secret", F.col("part.kind").isin("assign", "hex", "key"))
    cell = lambda at: F.floor(at / SCOPE)
    first, last = cell(F.col("part.start")), cell(F.col("part.end"))
    secrets = part.where("secret").select(
        "row", F.col("part").alias("secret_part"), first.alias("secret_first"), F.explode(F.sequence(first, last)).alias("cell")
    )
    others = part.where("not secret").select(
        "row", F.col("part").alias("other_part"), (first - 1).alias("other_first"), F.explode(F.sequence(first - 1, last + 1)).alias("cell")
    )
    near = F.greatest(F.col("secret_part.start"), F.col("other_part.start")) - F.least(F.col("secret_part.end"), F.col("other_part.end"))
    linked = secrets.join(others, ["row", "cell"]).where(near <= SCOPE).where(
        F.col("cell") == F.greatest("secret_first", "other_first")
    )
    both = F.array(
        F.struct(F.col("secret_part").alias("part"), F.col("other_part").alias("partner")),
        F.struct(F.col("other_part").alias("part"), F.col("secret_part").alias("partner")),
    )
    pairs = linked.select("row", F.explode(both).alias("pair")).select("row", "pair.part", "pair.partner")
    return pairs.where(F.col("part.kind").isin(*KINDS[3:]))


def _joined(spans) -> F.Column:
    """``kind:start:end`` of all spans by start, then kind as listed, with commas between."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_credentials(documents: DataFrame) -> DataFrame:
    """Secrets of every row: counts, ``base_sha256`` of the certain spans, and all ``spans`` as text.

    Offsets count code points and ends are exclusive.  Repeated rows are each reported.  Texts of any length are
    scanned whole, in time that grows in proportion.
    """
    parts = stored(credential_parts(documents), "credential-parts")
    linked = link_parts(parts).groupBy("row").agg(F.collect_set("part").alias("linked"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")
    every = F.when(F.col("linked").isNull(), F.col("certain")).otherwise(F.concat("certain", "linked"))
    return parts.join(linked, "row", "left").select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_joined(F.col("certain")).cast("binary"), 256).alias("base_sha256"), _joined(every).alias("spans"),
        F.coalesce(F.size("linked"), F.lit(0)).cast("long").alias("n_linked"),
    )


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return find_credentials(read_table(spark, tables_dir, "documents"))
