"""General entry points: SQL audits, audit workbooks, dataset comparison, usage report, melt."""

from __future__ import annotations

import os

import pytest

from tests.conftest import rows_of_spark
from warehouse_kit.operators.rates import melt_wide
from warehouse_kit.plans import audit, reconcile
from warehouse_kit.sources import catalog
from warehouse_kit.sources.workbook import read_workbook_cells
from warehouse_kit.tables import read_table

LEFT = [(1, 10.0, 1, "a"), (2, None, 2, "b"), (3, 30.0, 3, "c"), (4, 40.0, 4, "d")]
RIGHT = [(1, 10.0, 1, True), (2, None, 2, True), (3, 30.5, 3, True), (5, 50.0, 5, True)]


@pytest.fixture()
def pair(spark, tmp_path):
    first, second = str(tmp_path / "left"), str(tmp_path / "right")
    spark.createDataFrame(LEFT, "id bigint, amount double, qty int, note string").coalesce(1).write.parquet(first)
    spark.createDataFrame(RIGHT, "id bigint, amount double, qty bigint, flag boolean").coalesce(1).write.parquet(second)
    return first, second


def test_compare_schemas(spark, pair, tmp_path):
    first, second = pair
    by_fields = reconcile.compare_schemas(spark, first, second, "fields")
    assert sorted((r.side, r.name) for r in by_fields.one_sided.collect()) == [
        ("left_only", "note"), ("left_only", "qty"), ("right_only", "flag"), ("right_only", "qty")
    ]
    assert not by_fields.same
    names = reconcile.compare_schemas(spark, first, second, "names")
    assert sorted((r.side, r.name) for r in names.one_sided.collect()) == [("left_only", "note"), ("right_only", "flag")]
    reordered = str(tmp_path / "reordered")
    spark.read.parquet(first).select("note", "qty", "amount", "id").write.parquet(reordered)
    assert reconcile.compare_schemas(spark, first, reordered).same
    sizes = {r.dataset: r.n_rows for r in by_fields.sizes.collect()}
    assert sizes == {"left": 4, "right": 4}
    with pytest.raises(Exception):
        reconcile.compare_schemas(spark, first, str(tmp_path / "absent")).one_sided.collect()


def test_compare_tables_keyed_and_by_position(spark, pair):
    first, second = pair
    keyed = reconcile.compare_tables(spark, first, second, keys=["id"])
    s = keyed.summary.first()
    assert (s.n_both, s.n_left_only, s.n_right_only, s.n_unequal, s.matches) == (3, 1, 1, 1, False)
    cols = {r.column_name: r for r in keyed.columns.collect()}
    assert cols["amount"].max_abs_diff == 0.5 and cols["qty"].left_type == "int" and cols["qty"].right_type == "bigint"
    assert reconcile.compare_tables(spark, first, second, keys=["id"], abs_tol=0.5).summary.first().n_unequal == 0
    positional = reconcile.compare_tables(spark, first, second).summary.first()
    assert (positional.n_both, positional.n_unequal) == (4, 2)
    kinds = sorted(r.kind for r in keyed.samples.collect())
    assert kinds == ["amount", "left_only", "right_only"]


def test_sql_audit_and_export(spark, small_dir, tmp_path):
    orders = read_table(spark, small_dir, "pas_fact")
    path = str(tmp_path / "staged")
    orders.write.parquet(path)
    sql = "SELECT lob_cd, count(*) AS n FROM inputTable WHERE status_cd = :status GROUP BY lob_cd"
    stored = audit.publish_sql_audit(spark, path, sql, "v201902", "audit_00_fact", "orders", params={"status": "A"})
    want = orders.where("status_cd = 'A'").groupBy("lob_cd").count()
    assert rows_of_spark(stored) == rows_of_spark(want)
    assert spark.table("warehouse.v201902_audit_00_fact_orders").count() == stored.count()
    catalog.publish_version(spark, stored.limit(3), "warehouse", "v201902", "audit_dim_brand", analyze=False)
    audit.export_audits(spark, "warehouse", "v201902", ["orders"], "fact", str(tmp_path / "wb"), suffix="_audit_00")
    audit.export_audits(spark, "warehouse", "v201902", ["dim_brand"], "dim", str(tmp_path / "wb"), suffix="_audit_10")
    assert sorted(os.listdir(tmp_path / "wb")) == ["v201902_audit_00.xlsx", "v201902_audit_10.xlsx"]
    sheets = {r.book: r.sheet for r in read_workbook_cells(spark, str(tmp_path / "wb")).select("book", "sheet").distinct().collect()}
    assert sheets == {"v201902_audit_00.xlsx": "orders", "v201902_audit_10.xlsx": "cur_dim_brand"}


def test_melt_keeps_missing_values(spark):
    wide = spark.createDataFrame([("2010-01-01", 1.75, 1.66), ("2010-01-02", 0.0, None)], "d string, MA double, RI double")
    got = sorted((r.d, r.region, r.value) for r in melt_wide(wide, ["d"]).collect())
    assert got == [("2010-01-01", "MA", 1.75), ("2010-01-01", "RI", 1.66), ("2010-01-02", "MA", 0.0), ("2010-01-02", "RI", None)]
