"""Benchmark decontamination: one automaton over all test items, one scan of every text.

A benchmark's distinct words are numbered, and every number is a character.  Test items become short
strings of such characters and so do the documents, with one common character for words that no
item has.  An Aho-Corasick automaton over the items' windows then finds all of them in a single pass,
and a character's position in the string is the number of the word in the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import without
from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

#: Consecutive words that count as contamination; shorter items count as a whole.
WINDOW_WORDS = 13
#: A document is contaminated if at least one word in this many stands in a test item's window.
MIN_SHARE = 20
#: Bytes of benchmark text that one automaton takes; more text is searched in several scans.
#: So few bytes cannot hold more different words than there are characters to number them with.
AUTOMATON_BYTES = 4_000_000

#: Bytes outside words become spaces, A-Z become lower case.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FIRST_CODE = 0x10000  # words get characters from here on, beyond the surrogates
_WORD = re.compile(rb"[^ ]+")


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


class BenchmarkIndex:
    """Automaton over the windows of ``(item_id, text)`` rows."""

    def __init__(self, items: list[tuple[int, str]]):
        self.codes: dict[bytes, str] = {}
        windows: dict[str, set] = {}
        for item, text in items:
            words = _folded(text).split()
            code = "".join(self.codes.setdefault(w, chr(_FIRST_CODE + len(self.codes))) for w in words)
            for k in range(max(1, len(code) - WINDOW_WORDS + 1) if code else 0):
                windows.setdefault(code[k:k + WINDOW_WORDS], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in windows.items():
            self.automaton.add_word(window, (len(window), found))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[list[int]], set]:
        """Number of words, merged ``[first, last + 1]`` word ranges inside windows, and the items found."""
        words = _folded(text).split()
        spans: list[list[int]] = []
        items: set = set()
        if self.codes:
            code = "".join([self.codes.get(w, " ") for w in words])
            for end, (length, found) in self.automaton.iter(code):
                items |= found
                spans.append([end - length + 1, end + 1])
        return len(words), merged(spans), items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted ranges without overlaps."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def original_spans(text: str, spans: list[list[int]]) -> list[list[int]]:
    """Character offsets in ``text`` of ranges of words."""
    if not spans:
        return []
    folded = _folded(text)
    at = [m.span() for m in _WORD.finditer(folded)]
    raw = text.encode("utf-8", "surrogatepass")
    chars = lambda end: len(raw[:end].decode("utf-8", "surrogatepass"))
    return [[chars(at[start][0]), chars(at[end - 1][1])] for start, end in spans]


_SCANNED = "doc_id long, n_words long, spans array<array<int>>, offsets array<array<int>>, items array<long>"


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Scan every document for the items of ``benchmark`` (``item_id, text``).

    Gives ``doc_id, n_words, spans`` (ranges of words inside windows), ``offsets`` (the same as character
    offsets) and ``items`` (ids found).  Null texts have no words; items without words or id are never
    found; of repeated items one is enough.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    size = items.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    scans = size // AUTOMATON_BYTES + 1
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for part in range(scans):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == part).collect()
        found = _scan(found, [(r.item_id, r.text) for r in rows], last=part == scans - 1)
    return found


def _scan(documents: DataFrame, items: list[tuple[int, str]], last: bool) -> DataFrame:
    """Scan for some items and add to what earlier scans found; the text is passed on unless it is the ``last``."""
    shared = documents.sparkSession.sparkContext.broadcast(items)
    again = "spans" in documents.columns

    def scan(batches):
        index = BenchmarkIndex(shared.value)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("text")):
                text = text.as_py()
                n, spans, hits = index.scan(text)
                if again:
                    spans = merged(spans + batch.column("spans")[k].as_py())
                    hits |= set(batch.column("items")[k].as_py())
                rows.append((n, spans, original_spans(text, spans) if last else [], sorted(hits)))
            n, spans, offsets, hits = zip(*rows) if rows else ((), (), (), ())
            ranges = pa.list_(pa.list_(pa.int32()))
            columns = [
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(spans, ranges), pa.array(offsets, ranges),
                pa.array(hits, pa.list_(pa.int64())),
            ]
            names = ["doc_id", "n_words", "spans", "offsets", "items"]
            yield pa.RecordBatch.from_arrays(
                columns if last else [*columns, batch.column("text")], names if last else [*names, "text"]
            )

    return documents.mapInArrow(scan, _SCANNED if last else f"{_SCANNED}, text string")


def contamination_report(found: DataFrame) -> DataFrame:
    """Per scanned document: words, words hit, items found with a checksum of their ids, and the verdict."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), "offsets",
    ).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * MIN_SHARE >= F.col("n_words"))).alias("contaminated"), "offsets",
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every row of ``documents`` with the items of ``benchmark``."""
    tables = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination_report(find_benchmark_items(*tables))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated, with all their columns."""
    report = contamination_report(find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")))
    return without(docs, report.where("contaminated"))
