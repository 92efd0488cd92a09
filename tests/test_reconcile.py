"""Snapshot reconciliation against reference SQL, brute force and planted differences."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, duck_for
from warehouse_kit.operators import reconcile as ops
from warehouse_kit.plans import reconcile as plans

JOBS = [
    (plans.snapshot_schema_table, plans.SNAPSHOT_SCHEMA_TABLE_SQL),
    (plans.compare_snapshot_schemas, plans.COMPARE_SNAPSHOT_SCHEMAS_SQL),
    (plans.compare_snapshot_column_names, plans.COMPARE_SNAPSHOT_COLUMN_NAMES_SQL),
    (plans.align_snapshot_rows, plans.ALIGN_SNAPSHOT_ROWS_SQL),
    (plans.reconcile_snapshots_summary, plans.RECONCILE_SNAPSHOTS_SUMMARY_SQL),
    (plans.reconcile_snapshots_tolerant, plans.RECONCILE_SNAPSHOTS_TOLERANT_SQL),
    (plans.reconcile_snapshots_columns, plans.RECONCILE_SNAPSHOTS_COLUMNS_SQL),
    (plans.reconcile_snapshots_samples, plans.RECONCILE_SNAPSHOTS_SAMPLES_SQL),
    (plans.snapshot_changed_accounts, plans.SNAPSHOT_CHANGED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _eq(a, b):
    if isinstance(a, float) and math.isnan(a):
        a = None
    if isinstance(b, float) and math.isnan(b):
        b = None
    return a == b


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_by_position_matches_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    left = pq.read_table(os.path.join(tables_dir, "acct_snapshot_prev.parquet")).to_pylist()
    right = pq.read_table(os.path.join(tables_dir, "acct_snapshot_curr.parquet")).to_pylist()
    want = []
    for i in range(max(len(left), len(right))):
        if i < len(left) and i < len(right):
            l, r = left[i], right[i]
            want.append((i, "both", *[_eq(l[c], r[c]) for c in ["acct_key", "amount", "qty", "opened", "region"]]))
        else:
            want.append((i, "left_only" if i < len(left) else "right_only", None, None, None, None, None))
    got = sorted(tuple(r) for r in plans.reconcile_snapshots_by_position(spark, tables_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dataset_sizes(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.dataset: r for r in plans.snapshot_dataset_sizes(spark, tables_dir).collect()}
    for ds, table in [("prev", "acct_snapshot_prev"), ("curr", "acct_snapshot_curr")]:
        path = os.path.join(tables_dir, f"{table}.parquet")
        assert got[ds].n_files == 1
        assert got[ds].n_bytes == os.path.getsize(path)
        assert got[ds].n_rows == pq.ParquetFile(path).metadata.num_rows


LEFT_ROWS = [(1, 10.0, 1, "a"), (2, None, 2, "b"), (3, 30.0, 3, "c"), (4, 40.0, 4, "d")]
RIGHT_ROWS = [(1, 10.0, 1, True), (2, None, 2, True), (3, 30.5, 3, True), (5, 50.0, 5, True)]


def _frames(spark):
    left = spark.createDataFrame(LEFT_ROWS, "id bigint, amount double, qty int, note string")
    right = spark.createDataFrame(RIGHT_ROWS, "id bigint, amount double, qty bigint, flag boolean")
    return left, right


def test_keyed_planted_differences(spark):
    left, right = _frames(spark)
    s = ops.summary(ops.align_rows(left, right, keys=["id"]), columns_equal=False).first()
    assert (s.n_both, s.n_left_only, s.n_right_only, s.n_unequal, s.matches) == (3, 1, 1, 1, False)
    tolerant = ops.summary(ops.align_rows(left, right, keys=["id"], abs_tol=0.5), columns_equal=False).first()
    assert tolerant.n_unequal == 0


def test_table_matches_itself(spark):
    left, _ = _frames(spark)
    s = ops.summary(ops.align_rows(left, left, keys=["id"]), columns_equal=True).first()
    assert s.matches and s.n_both == 4


def test_duplicate_keys_pair_by_occurrence(spark):
    left = spark.createDataFrame([(1, 2.0), (1, 1.0), (1, float("nan"))], "k bigint, v double")
    right = spark.createDataFrame([(1, 1.0), (1, None)], "k bigint, v double")
    got = sorted((r.occurrence, r.status, r.v_eq) for r in ops.align_rows(left, right, keys=["k"]).collect())
    assert got == [(1, "both", True), (2, "both", True), (3, "left_only", None)]


def test_field_diff_sees_retyped_column(spark):
    schema = "ordinal int, name string, type string"
    left = spark.createDataFrame([(0, "id", "bigint"), (1, "qty", "int"), (2, "note", "string")], schema)
    right = spark.createDataFrame([(0, "id", "bigint"), (1, "qty", "bigint"), (2, "flag", "boolean")], schema)
    fields = sorted((r.side, r.name) for r in ops.diff_columns(left, right, "fields").collect())
    names = sorted((r.side, r.name) for r in ops.diff_columns(left, right, "names").collect())
    assert fields == [("left_only", "note"), ("left_only", "qty"), ("right_only", "flag"), ("right_only", "qty")]
    assert names == [("left_only", "note"), ("right_only", "flag")]


def test_missing_path_raises(spark, tmp_path):
    from warehouse_kit.sources import parquet_meta

    with pytest.raises(Exception):
        parquet_meta.schema_table(spark, {"x": str(tmp_path / "absent")}).collect()


def test_row_positions_run_across_files_in_path_order(spark, tmp_path):
    folder = str(tmp_path / "multi")
    for i, chunk in enumerate([[10, 11, 12], [20], [30, 31]]):
        spark.createDataFrame([(v,) for v in chunk], "v int").coalesce(1).write.mode("append").parquet(folder)
    got = sorted((r.position, r.v) for r in ops.with_row_position(spark, folder).collect())
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    want_order = []
    for f in files:
        want_order += [r["v"] for r in pq.read_table(os.path.join(folder, f)).to_pylist()]
    assert got == list(enumerate(want_order))
