"""Dimension jobs against their reference SQL and against hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from warehouse_kit.operators import dimension as dim_ops
from warehouse_kit.operators.keys import assign_dense_keys
from warehouse_kit.plans import dimension as plans


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.distinct_fact_codes, plans.DISTINCT_FACT_CODES_SQL),
        (plans.unmapped_fact_codes, plans.UNMAPPED_FACT_CODES_SQL),
        (plans.dirty_code_variants, plans.DIRTY_CODE_VARIANTS_SQL),
        (plans.extend_lob_dimension, plans.EXTEND_LOB_DIMENSION_SQL),
        (plans.first_load_lob_dimension, plans.FIRST_LOAD_LOB_DIMENSION_SQL),
        (plans.key_fact_rows, plans.KEY_FACT_ROWS_SQL),
    ],
)
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _dim_row(code, key, iscurrent=1):
    return (code, key, "L1", "L2", "L3", "Leaf", "A", "Active", key, "1900-01-01", "2078-12-31", iscurrent)


DIM_SCHEMA = (
    "lob_cd string, leaflkp bigint, l1_current_lob string, l2_current_lob string, l3_current_lob string, "
    "current_lob_cd_leaflabel string, current_status_cd string, current_status_description string, "
    "dim_pas_lob_leaflkp bigint, begindt string, enddt string, iscurrent int"
)


def test_extend_keys_and_placeholders(spark):
    prev = spark.createDataFrame([_dim_row("RET", 1), _dim_row("COM", 7, 0), _dim_row("COM", 7, 0)], DIM_SCHEMA)
    codes = ["RET", "NEW", "NEW", " RET", "ret", "HOS", "", "  ", None, "\t"]
    fact = spark.createDataFrame([(c,) for c in codes], "lob_cd string")
    out = {r.lob_cd: r for r in dim_ops.extend_dimension(prev, fact).collect()}
    assert sorted(out) == sorted(["RET", "COM", " RET", "NEW", "HOS", "ret", "\t"])
    # ascending code points: "\t" < " RET" < "HOS" < "NEW" < "ret"
    assert [out[c].leaflkp for c in ["\t", " RET", "HOS", "NEW", "ret"]] == [8, 9, 10, 11, 12]
    assert out["NEW"].l1_current_lob == "Unmapped-11"
    assert out["NEW"].current_status_description == "Unmapped-11"
    assert (out["HOS"].l3_current_lob, out["HOS"].current_status_cd) == ("Hospitality Access", "A")
    assert out["COM"].iscurrent == 0 and out["COM"].l1_current_lob == "L1"
    assert all(r.begindt == dt.date(1900, 1, 1) and r.enddt == dt.date(2078, 12, 31) for r in out.values())
    assert all(r.dim_pas_lob_leaflkp == r.leaflkp for r in out.values())


def test_extend_is_idempotent(spark, small_dir):
    from warehouse_kit.tables import read_table

    fact = read_table(spark, small_dir, "pas_fact")
    prev = read_table(spark, small_dir, "lob_dim")
    once = dim_ops.extend_dimension(prev, fact)
    once_rows = sorted(once.collect(), key=lambda r: r.leaflkp)
    again = dim_ops.extend_dimension(spark.createDataFrame(once_rows, once.schema), fact)
    assert sorted(again.collect(), key=lambda r: r.leaflkp) == once_rows


def test_empty_previous_starts_at_one(spark):
    fact = spark.createDataFrame([("B",), ("A",), ("B",)], "lob_cd string")
    out = dim_ops.extend_dimension(None, fact).orderBy("leaflkp").select("lob_cd", "leaflkp").collect()
    assert [(r.lob_cd, r.leaflkp) for r in out] == [("A", 1), ("B", 2)]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_keys_do_not_depend_on_partitioning(spark, parts):
    values = spark.range(0, 500).select(F.format_string("c%05d", (F.col("id") * 7919) % 500).alias("c"))
    keyed = assign_dense_keys(values.repartition(parts), "c", "k", base=10, num_partitions=parts)
    got = sorted((r.c, r.k) for r in keyed.collect())
    assert got == [(f"c{i:05d}", 11 + i) for i in range(500)]


def test_attach_keys_keeps_every_fact_row(spark):
    dim = spark.createDataFrame([("RET", 1), ("COM", 4), ("COM ", 9)], "lob_cd string, leaflkp bigint")
    fact = spark.createDataFrame([("RET",), ("RET",), ("COM ",), (None,), ("  ",), ("ZZZ",)], "lob_cd string")
    got = sorted(((r.lob_cd, r.leaflkp) for r in dim_ops.attach_keys(fact, dim).collect()), key=repr)
    assert got == sorted([("RET", 1), ("RET", 1), ("COM ", 9), (None, None), ("  ", None), ("ZZZ", None)], key=repr)


@pytest.mark.parametrize("parts, large", [(7, 100), (1, 100), (None, 100), (None, 1), (None, 100_000)])
def test_numbering_within_groups_splits_hot_groups_exactly(spark, monkeypatch, parts, large):
    from warehouse_kit.operators import keys
    from warehouse_kit.operators.keys import number_within_groups

    monkeypatch.setattr(keys, "LARGE_GROUP", large)
    # one hot group holding most rows, a few small groups and a NULL group
    rows = [("hot", i % 37, i) for i in range(400)] + [("a", 1, 1001), ("a", None, 1002), ("b", 5, 1003), (None, 2, 1004), (None, 1, 1005)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.n for r in number_within_groups(df, ["g"], order, "n", base=0, num_partitions=parts).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        for i, r in enumerate(members):
            want[r[2]] = i
    assert got == want


def test_numbering_shuffles_rows_of_ordinary_groups_once(spark):
    from warehouse_kit.operators.keys import number_within_groups

    df = spark.createDataFrame([(i % 50, i) for i in range(500)], "g int, v int")
    plan = number_within_groups(df, ["g"], [F.col("v")], "n")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(g" in plan


def test_published_dimension_has_column_statistics(spark, small_dir):
    from warehouse_kit.sources.catalog import column_statistics

    dim = plans.extend_lob_dimension(spark, small_dir, database="stats_test", version="v209912")
    stats = {r.column_name: r for r in column_statistics(spark, "stats_test", "v209912_dim_pas_lob").collect()}
    assert set(stats) == set(dim.columns)
    assert int(stats["leaflkp"].num_nulls) == 0
    assert int(stats["leaflkp"].max) == dim.agg(F.max("leaflkp")).first()[0]
    assert int(stats["lob_cd"].distinct_count) == dim.select("lob_cd").distinct().count()
