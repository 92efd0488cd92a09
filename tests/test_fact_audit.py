"""Fact and audit jobs against their reference SQL; estimates against exact answers."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows, duck_for
from warehouse_kit.plans import audit, fact


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (fact.fact_balance_by_lob_month, fact.FACT_BALANCE_BY_LOB_MONTH_SQL),
        (fact.duplicate_file_loads, fact.DUPLICATE_FILE_LOADS_SQL),
        (fact.late_rows_report, fact.LATE_ROWS_REPORT_SQL),
        (fact.fact_quality_profile, fact.FACT_QUALITY_PROFILE_SQL),
        (fact.stage_fact_month_keys, fact.STAGE_FACT_MONTH_KEYS_SQL),
        (audit.publish_fact_gap_audit, audit.PUBLISH_FACT_GAP_AUDIT_SQL),
        (audit.publish_dim_gap_audit, audit.PUBLISH_DIM_GAP_AUDIT_SQL),
        (audit.audit_preview, audit.AUDIT_PREVIEW_SQL),
    ],
)
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_column_stats_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duck_for(tables_dir)
    got = {r.column_name: r for r in fact.fact_column_stats(spark, tables_dir).collect()}
    assert list(got) == fact.FACT_COLUMNS
    n = con.execute("SELECT count(*) FROM pas_fact").fetchone()[0]
    for name, r in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {name}), count(*) - count({name}) FROM pas_fact").fetchone()
        assert r.n_rows == n and r.n_null == exact[1]
        assert abs(r.approx_distinct - exact[0]) <= 0.05 * exact[0]
    assert got["balance"].data_type == "double" and got["loaded_at"].data_type == "timestamp_ntz"
    assert got["line_no"].max_length is None
    longest = con.execute("SELECT max(length(remarks)) FROM pas_fact").fetchone()[0]
    assert got["remarks"].max_length == longest


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_accounts_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = dict(
        duck_for(tables_dir)
        .execute(
            "SELECT coalesce(lob_cd, '<null>'), count(DISTINCT regexp_replace(trim(acct_id, ' '), '^0+', '')) "
            "FROM pas_fact GROUP BY 1"
        )
        .fetchall()
    )
    got = {(r.lob_cd if r.lob_cd is not None else "<null>"): r for r in fact.fact_distinct_accounts_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        assert abs(r.approx_accounts - exact[k]) <= 0.05 * exact[k]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duck_for(tables_dir)
    groups = {}
    for code, bal in con.execute("SELECT lob_cd, balance FROM pas_fact").fetchall():
        groups.setdefault(code, [])
        if bal is not None and not math.isnan(bal):
            groups[code].append(bal)
    rows = fact.fact_balance_quantiles_approx(spark, tables_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.lob_cd])
        n = len(values)
        assert r.n_balances == n
        if n == 0:
            assert r.p50 is None and r.p95 is None
            continue
        for q, est in [(0.5, r.p50), (0.95, r.p95)]:
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= est <= values[hi - 1]
