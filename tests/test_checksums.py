"""Equal parts of two datasets are found by checksums and need no alignment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from warehouse_kit.operators import reconcile as ops
from warehouse_kit.operators.checksums import differing_rows
from warehouse_kit.plans.reconcile import compare_tables

SCHEMA = "id bigint, part string, amount double, qty int"


def _sides(spark, n=2_000):
    """Made-up accounts; repeated keys, missing and NaN amounts, and a retyped column on the right."""
    rows = [(i // 2 if i < 100 else i, f"p{i % 3}", None if i % 7 == 0 else i / 4, i % 5) for i in range(n)]
    changed = [r for r in rows if r[0] != 1_500]
    changed[700] = (*changed[700][:2], 0.25, 3)
    changed[7] = (*changed[7][:2], float("nan"), 2)
    changed.append((n + 5, "new", 1.0, None))
    left = spark.createDataFrame(rows, SCHEMA)
    return left, spark.createDataFrame(changed[::-1], SCHEMA).withColumn("qty", F.col("qty").cast("bigint"))


@pytest.mark.parametrize("keys", [["id"], ["part", "id"]])
def test_reports_are_those_of_aligning_everything(spark, keys):
    left, right = _sides(spark)
    found = differing_rows(left, right, keys, slice_rows=8)
    assert found.left.count() < 200 and found.n_equal + found.left.count() == left.count()
    full, some = ops.align_rows(left, right, keys), ops.align_rows(found.left, found.right, keys)
    assert rows_of_spark(ops.summary(some, True, found.n_equal)) == rows_of_spark(ops.summary(full, True))
    assert rows_of_spark(ops.column_report(some, left, right, found.numbers)) == rows_of_spark(ops.column_report(full, left, right))
    assert rows_of_spark(ops.samples(some, keys)) == rows_of_spark(ops.samples(full, keys))


def test_equal_sides_need_no_alignment(spark):
    left, _ = _sides(spark)
    found = differing_rows(left, left.orderBy(F.desc("amount")), ["id"])
    assert found.left.isEmpty() and found.right.isEmpty() and found.n_equal == left.count()
    assert found.numbers == {"id", "amount", "qty"}


def test_columns_of_unlike_types_are_aligned_in_full(spark):
    left, right = _sides(spark)
    assert differing_rows(left, right.withColumn("part", F.lit(1)), ["id"]).left.count() == left.count()


def test_compare_stored_datasets(spark, tmp_path):
    left, right = _sides(spark)
    paths = [str(tmp_path / name) for name in ("left", "right")]
    for df, path in zip((left, right), paths):
        df.write.parquet(path)
    for keys in (["id"], None):
        found = compare_tables(spark, *paths, keys=keys)
        assert rows_of_spark(found.summary) == rows_of_spark(ops.summary(found.aligned, True))
