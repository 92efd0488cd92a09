"""Exact deduplication of texts by recursive partitioning, for any number and size of copies.

Each task first folds the copies that it reads itself, so that a text leaves it once however often it
stands there.  What remains is partitioned by a hash of its content until every bucket fits a table in
memory.  The tables compare complete contents, never hashes alone.  A bucket that does not fit after all
gives back the texts that its table could not take, and these are partitioned again by another hash.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.session import run_dir, ship_package
from warehouse_kit.tables import read_table

#: Bytes of different texts that a task holds at once.
TABLE_BYTES = 64 << 20
#: Buckets that one shuffle deals texts to.  More data is cut into slices first, each with its own buckets.
FAN_OUT = 4096

_ENTRY_BYTES = 300  # of a table's entry beside its text

_ROWS = "row long, doc_id long, sha256 string, leader long, size long, first_id long, first_row long, n long, text binary"
_GROUPS = "leader long, keep_id long, keep_row long, group_size long, first_id long, first_row long, n long, size long, text binary"


def normalized(text: bytes | None) -> bytes:
    """UTF-8 text with each run of white space (space, tab to carriage return) as one space; null is empty."""
    if not text:
        return b""
    words = text.split()
    edge = lambda at: b" " if text[at:][:1].isspace() else b""
    return edge(0) + b" ".join(words) + (edge(-1) if words else b"")


def _before(a: tuple, b: tuple) -> bool:
    """Whether ``(doc_id, row)`` a stays rather than b: smaller ids first, null ones last."""
    return (a[0] is None, a[0] or 0, a[1]) < (b[0] is None, b[0] or 0, b[1])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _fold_copies(documents: DataFrame, table_bytes: int) -> DataFrame:
    """Every row with its digest and the row that leads its copies within the task; leaders carry text and totals."""
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("sha256", pa.string()), ("leader", pa.int64()), ("size", pa.int64()),
        ("first_id", pa.int64()), ("first_row", pa.int64()), ("n", pa.int64()), ("text", pa.binary()),
    ])

    def scan(batches):
        # A dict probes open addresses and compares whole keys.
        table: dict[bytes, list] = {}
        held = 0

        def leaders():
            return [
                (row, doc_id, digest, row, len(text), *first, n, text)
                for text, (row, doc_id, digest, first, n) in table.items()
            ]

        for batch in batches:
            followers = []
            for row, doc_id, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                text = normalized(text)
                entry = table.get(text)
                if entry is None:
                    table[text] = [row, doc_id, hashlib.sha256(text).hexdigest(), (doc_id, row), 1]
                    held += len(text) + _ENTRY_BYTES
                    if held > table_bytes:
                        yield _table(leaders(), schema)
                        table, held = {}, 0
                    continue
                followers.append((row, doc_id, entry[2], entry[0], None, None, None, None, None))
                entry[4] += 1
                if _before((doc_id, row), entry[3]):
                    entry[3] = (doc_id, row)
            yield _table(followers, schema)
        yield _table(leaders(), schema)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return rows.mapInArrow(scan, _ROWS)


def _group_bucket(table_bytes: int):
    """Task that groups one bucket's texts, and hands back those that its table has no room for."""
    schema = pa.schema([
        ("leader", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64()),
        ("first_id", pa.int64()), ("first_row", pa.int64()), ("n", pa.int64()), ("size", pa.int64()), ("text", pa.binary()),
    ])

    def group(batches):
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            left = []
            for leader, first_id, first_row, n, size, text in zip(*(c.to_pylist() for c in batch.columns)):
                entry = table.get(text)
                if entry is not None:
                    entry[0].append(leader)
                    entry[2] += n
                    if _before((first_id, first_row), entry[1]):
                        entry[1] = (first_id, first_row)
                elif held <= table_bytes:
                    table[text] = [[leader], (first_id, first_row), n]
                    held += size + _ENTRY_BYTES
                else:
                    left.append((leader, None, None, None, first_id, first_row, n, size, text))
            yield _table(left, schema)
        rows = [(leader, *first, n, None, None, None, None, None) for leaders, first, n in table.values() for leader in leaders]
        yield _table(rows, schema)

    return group


def _group_texts(texts: DataFrame, table_bytes: int, fan_out: int, sliced: bool = False, level: int = 0) -> list[DataFrame]:
    """Stored tables that together hold ``leader, keep_id, keep_row, group_size`` of all ``texts``."""
    total = texts.agg(F.sum(F.col("size") + _ENTRY_BYTES)).first()[0] or 0
    # Half full on average, so that few buckets exceed a table.
    buckets = 2 * total // table_bytes + 1
    key = F.xxhash64(F.lit(level), "text")
    if buckets > fan_out and not sliced:
        folder = run_dir(texts.sparkSession, "dedup-slices")
        slices = -(-buckets // fan_out)
        dealt = texts.withColumn("slice", F.pmod(key, F.lit(slices)).cast("int"))
        dealt.repartition("slice", F.col("leader") % fan_out).write.partitionBy("slice").parquet(folder)
        parts = texts.sparkSession.read.schema(dealt.schema).parquet(folder)
        return [
            table for k in range(slices)
            for table in _group_texts(parts.where(F.col("slice") == k).select(texts.columns), table_bytes, fan_out, True, level + 1)
        ]
    dealt = texts.repartition(int(min(buckets, fan_out)), key)
    grouped = stored(dealt.mapInArrow(_group_bucket(table_bytes), _GROUPS), "dedup-groups")
    left = grouped.where("group_size is null").select(texts.columns)
    done = [grouped.where("group_size is not null").select("leader", "keep_id", "keep_row", "group_size")]
    return done if left.isEmpty() else done + _group_texts(left, table_bytes, fan_out, sliced, level + 1)


def _grouped(documents: DataFrame, table_bytes: int, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """All rows of ``documents`` after folding, and the group of every leader."""
    ship_package(documents.sparkSession)
    rows = stored(_fold_copies(documents, table_bytes), "dedup-rows")
    leaders = rows.where("n is not null").select("leader", "first_id", "first_row", "n", "size", "text")
    return rows, reduce(DataFrame.union, _group_texts(leaders, table_bytes, fan_out))


def equal_texts(documents: DataFrame, table_bytes: int = TABLE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``documents`` (``doc_id, text``).

    Texts are equal if they are after each run of white space became one space; a null text is an empty
    one.  Of equal texts the row with the smallest ``doc_id`` is kept, and exactly one if rows repeat it;
    a row without an id is kept only if no equal one has an id.  ``text_sha256`` is of the normalized text.
    Other columns are ignored, and an empty table gives an empty result.
    """
    rows, groups = _grouped(documents, table_bytes, fan_out)
    return rows.select("row", "doc_id", "sha256", "leader").join(groups, "leader").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def different_texts(documents: DataFrame, table_bytes: int = TABLE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """``doc_id, text``: each different text once, normalized, under the id that :func:`equal_texts` keeps."""
    rows, groups = _grouped(documents, table_bytes, fan_out)
    firsts = groups.select("leader", "keep_id", "keep_row")
    leaders = rows.where("n is not null").select("leader", "first_row", "text")
    return leaders.join(firsts, "leader").where("first_row = keep_row").select(
        F.col("keep_id").alias("doc_id"), F.col("text").cast("string").alias("text")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return equal_texts(read_table(spark, tables_dir, "documents"))
