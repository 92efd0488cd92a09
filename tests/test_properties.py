"""Properties: stable keys when extending, mirrored comparisons, results independent of partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from warehouse_kit.operators import dimension as dim_ops
from warehouse_kit.operators import reconcile as rec

CODES = st.text(alphabet="AB b\tÉ", min_size=0, max_size=3)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(prev=st.lists(CODES, max_size=5, unique=True), fact=st.lists(st.one_of(st.none(), CODES), max_size=12))
def test_extend_keeps_old_keys_and_numbers_new_codes_densely(spark, prev, fact):
    prev = [c for c in prev if c.strip(" ")]
    prev_rows = [(c, 3 * i + 2, "x", "x", "x", "x", "A", "Active", 3 * i + 2, "1900-01-01", "2078-12-31", 1) for i, c in enumerate(prev)]
    schema = (
        "lob_cd string, leaflkp bigint, l1_current_lob string, l2_current_lob string, l3_current_lob string, "
        "current_lob_cd_leaflabel string, current_status_cd string, current_status_description string, "
        "dim_pas_lob_leaflkp bigint, begindt string, enddt string, iscurrent int"
    )
    prev_df = spark.createDataFrame(prev_rows, schema)
    fact_df = spark.createDataFrame([(c,) for c in fact], "lob_cd string")
    out = {r.lob_cd: r.leaflkp for r in dim_ops.extend_dimension(prev_df, fact_df).collect()}
    for code, key, *_ in prev_rows:
        assert out[code] == key
    base = max([r[1] for r in prev_rows], default=0)
    new = sorted({c for c in fact if c is not None and c.strip(" ") and c not in prev})
    assert [out[c] for c in new] == list(range(base + 1, base + 1 + len(new)))
    assert len(out) == len(prev) + len(new)


@SETTINGS
@given(
    left=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.25, float("nan")]))), max_size=8),
    right=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.25, float("nan")]))), max_size=8),
)
def test_swapping_inputs_mirrors_an_exact_comparison(spark, left, right):
    schema = "k bigint, v double"
    l_df, r_df = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    a = rec.summary(rec.align_rows(l_df, r_df, keys=["k"]), True).first()
    b = rec.summary(rec.align_rows(r_df, l_df, keys=["k"]), True).first()
    assert (a.n_left, a.n_right, a.n_both, a.n_unequal) == (b.n_right, b.n_left, b.n_both, b.n_unequal)
    assert (a.n_left_only, a.n_right_only) == (b.n_right_only, b.n_left_only)
    assert a.matches == b.matches
    same = rec.summary(rec.align_rows(l_df, l_df, keys=["k"]), True).first()
    assert same.matches
