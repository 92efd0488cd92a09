"""Equal texts form one group, whatever the size of tables and buckets."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.rows import documents
from warehouse_kit.llm import exact_dedup

# Made up for the test: copies that differ in white space only, odd characters and one very long text.
TEXTS = [
    "a b", "a  b", "a\t\r\nb", " a b", "a b ", "a b\n", "A b", None, "", " ", "\n\t", "a\u00a0b", "a b\x1c", "é\x0bü", "é ü",
    "x" * 9_000, "x" * 9_000, "y " * 5_000, "y\n" * 5_000,
] + [f"text {i % 40}" for i in range(90)] + ["hot text"] * 200


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


@pytest.mark.parametrize("table_bytes, fan_out", [
    (exact_dedup.TABLE_BYTES, exact_dedup.FAN_OUT),
    (3_000, 1_000),  # full tables hand texts back
    (12_000, 4),  # more buckets than one shuffle deals to
])
def test_groups_are_those_of_a_plain_dictionary(spark, table_bytes, fan_out):
    rows = list(enumerate(TEXTS))
    docs = documents(spark, TEXTS).repartition(3).withColumnRenamed("lang", "row")
    assert sorted(map(tuple, exact_dedup.equal_texts(docs, table_bytes, fan_out).collect())) == expected(rows)
    kept = {r.doc_id: r.text for r in exact_dedup.different_texts(docs, table_bytes, fan_out).collect()}
    assert kept == {i: normal(TEXTS[i]) for i, keep, _, stays, _ in expected(rows) if stays}


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "d")]
    out = exact_dedup.equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    seen = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in out)
    assert seen == sorted([
        ("1", "1", 3, True), ("1", "1", 3, False), ("None", "1", 3, False),
        ("None", "None", 2, True), ("None", "None", 2, False), ("2", "2", 1, True), ("2", "2", 1, True),
    ])


def test_empty_table(spark):
    assert exact_dedup.equal_texts(documents(spark, [])).count() == 0
    assert exact_dedup.different_texts(documents(spark, [])).count() == 0
