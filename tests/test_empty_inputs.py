"""Operators on empty inputs return empty or zero results instead of failing."""

from __future__ import annotations

from pyspark.sql import functions as F

from warehouse_kit.operators import dimension as dim_ops
from warehouse_kit.operators import profile, reconcile
from warehouse_kit.operators.keys import assign_dense_keys, number_within_groups

FACT = "src_file string, line_no int, lob_cd string, balance double"


def test_extend_with_an_empty_fact_keeps_the_previous_members(spark):
    prev = spark.createDataFrame(
        [("RET", 1, "a", "b", "c", "d", "A", "Active", 1, "1900-01-01", "2078-12-31", 1)],
        "lob_cd string, leaflkp bigint, l1_current_lob string, l2_current_lob string, l3_current_lob string, "
        "current_lob_cd_leaflabel string, current_status_cd string, current_status_description string, "
        "dim_pas_lob_leaflkp bigint, begindt string, enddt string, iscurrent int",
    )
    empty = spark.createDataFrame([], FACT)
    assert [(r.lob_cd, r.leaflkp) for r in dim_ops.extend_dimension(prev, empty).collect()] == [("RET", 1)]
    assert dim_ops.extend_dimension(None, empty).count() == 0


def test_numbering_empty_frames(spark):
    empty = spark.createDataFrame([], "c string")
    assert assign_dense_keys(empty, "c", "k").count() == 0
    assert number_within_groups(empty, ["c"], [F.col("c")], "n").count() == 0


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], FACT)
    rows = profile.quality_profile(empty).collect()
    assert [(r.column_name, r.n_rows, r.n_null) for r in rows] == [(c, 0, 0) for c in ["src_file", "line_no", "lob_cd", "balance"]]
    stats = profile.column_stats(empty).collect()
    assert [(r.column_name, r.n_rows, r.approx_distinct, r.max_length) for r in stats] == [
        ("src_file", 0, 0, None), ("line_no", 0, 0, None), ("lob_cd", 0, 0, None), ("balance", 0, 0, None)
    ]


def test_comparing_empty_tables_matches(spark):
    empty = spark.createDataFrame([], "k bigint, v double")
    s = reconcile.summary(reconcile.align_rows(empty, empty, keys=["k"]), True).first()
    assert (s.n_left, s.n_right, s.matches) == (0, 0, True)
