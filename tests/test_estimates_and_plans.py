"""Approximate results within their stated error, and the shape of the physical plans (no Python UDFs, no Cartesian products, pruned scans)."""

from __future__ import annotations

import contextlib
import io

from canopy.operators import costs as C
from canopy.plans import costs, dimensions, documents, estimates, hierarchy, labels
from tests.compare import duck


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_distinct_member_estimates_within_five_percent(spark, sf001):
    got = {r["modelCode"]: r["members_estimate"]
           for r in documents.approx_distinct_members_by_code(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(documents.EXACT_DISTINCT_MEMBERS_BY_CODE_SQL).fetchall())
    assert got.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(got[code] - n) <= max(0.05 * n, 0.5)


def test_distinct_project_estimates_within_five_percent(spark, sf001):
    got = {(r["org_id"], r["folder_id"]): r["projects_estimate"]
           for r in estimates.approx_distinct_projects_by_level1_folder(spark, sf001).collect()}
    rows = duck(sf001).execute(estimates.EXACT_DISTINCT_PROJECTS_BY_LEVEL1_FOLDER_SQL).fetchall()
    exact = {(o, f): n for o, f, n in rows}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0.5)


def test_quantile_ranks_within_one_percent(spark, sf001):
    out = estimates.approx_cost_quantiles_by_service(spark, sf001).collect()
    con = duck(sf001)
    for r in out:
        costs_ = sorted(x for (x,) in con.execute(
            "SELECT cost FROM billing_export WHERE service.description IS NOT DISTINCT FROM ? "
            "AND currency IS NOT DISTINCT FROM ?", [r["service_description"], r["currency"]]).fetchall())
        n = len(costs_)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for c in costs_ if c < v)
            hi = sum(1 for c in costs_ if c <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_forecast_on_the_table_set_is_one_row_per_project_and_currency(spark, sf0001):
    out = estimates.project_cost_forecast(spark, sf0001)
    assert out.count() == out.select("project_id", "currency").distinct().count() > 0
    assert out.where("forecast_cost < 0").count() == 0


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    jobs = [costs.cost_credit_ledger, costs.project_share_of_org_cost, costs.repeated_billing_rows,
            costs.folder_cost_reconciliation, dimensions.cost_lines_with_levels_left,
            dimensions.cost_lines_per_ancestor_folder, labels.label_plan, labels.cost_by_project_label,
            documents.member_offer_documents, hierarchy.stale_hierarchy_rows, estimates.project_cost_forecast]
    for job in jobs:
        text = plan_text(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_billing_scan_reads_only_needed_columns(spark, sf001):
    b = spark.read.parquet(f"{sf001}/billing_export.parquet")
    text = plan_text(C.cost_for_project(b, "x"))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "struct<project:struct<id:string>,cost:double>" in read_schema
    assert "PushedFilters: [IsNotNull(project.id), EqualTo(project.id,x)]" in text
