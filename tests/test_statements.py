"""Statements, cost by the tree at the time of use, project churn and the clustered table on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy.operators import statements as S
from canopy.operators.layout import cluster_by_tree, clustered_under_ancestor
from canopy.plans import statements as plans
from canopy.sources.tables import BILLING, read_table
from tests.builders import HIERARCHY_DDL, UTC, billing, billing_row
from tests.compare import duck


def test_each_line_gets_the_names_of_its_time(spark):
    days = [dt.datetime(2025, m, 1, tzinfo=UTC) for m in (2, 4, 6)]
    versions = spark.createDataFrame([("p", f"Org {d.month}", [(f"F{d.month}", 1)], "u", d) for d in days] + [("p", None, None, "u", days[1])], HIERARCHY_DDL)
    used = [dt.datetime(2025, 1, 5, tzinfo=UTC), days[0], dt.datetime(2025, 3, 31, 23, tzinfo=UTC), days[1], dt.datetime(2025, 7, 1, tzinfo=UTC)]
    lines = billing(spark, [billing_row("p", start=t) for t in used] + [billing_row(None, start=used[1])])
    got = S.cost_by_hierarchy_at_usage(lines, versions).select(
        "project_id", F.date_format("usage_start_time", "MM-dd"), "organization_name", "SVP", F.date_format("valid_from", "MM-dd")).collect()
    assert len(got) == 6
    assert {r[1]: tuple(r[2:]) for r in got if r[0]} == {
        "01-05": (None, None, None), "02-01": ("Org 2", "F2", "02-01"), "03-31": ("Org 2", "F2", "02-01"),
        "04-01": ("Org 4", "F4", "04-01"), "07-01": ("Org 6", "F6", "06-01")}


def test_churn_estimates_are_near_the_exact_counts(spark, sf001, scratch):
    got = {(r[0], r[1]): tuple(r[2:]) for r in plans.project_churn_by_folder(spark, sf001, out_root=f"{scratch}/churn").collect()}
    want = {(r[0], r[1]): tuple(r[2:]) for r in duck(sf001).execute(plans.EXACT_PROJECT_CHURN_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, counts in want.items():
        assert [c is None for c in got[key]] == [c is None for c in counts]
        assert all(abs(g - w) <= 0.05 * max(counts[0], 1) + 1 for g, w in zip(got[key], counts) if w is not None)


def test_a_statement_that_does_not_add_up_is_refused(spark, monkeypatch):
    lines = billing(spark, [billing_row("p", cost=1.0), billing_row("q", cost=2.0)])
    overrides = spark.createDataFrame([], "level int, node_id string, name string, seq long")
    assert S.cost_statement(lines, overrides).where("level = 0").first()["cost"] == 3.0
    monkeypatch.setattr(S, "cut_lineage", lambda df: df.where("level <> 6 or projectid <> 'q'"))
    with pytest.raises(ValueError, match="add up"):
        S.cost_statement(lines, overrides)


def test_a_subtree_is_read_from_few_files_of_the_clustered_table(spark, sf001, scratch):
    lines = read_table(spark, sf001, BILLING)
    cluster_by_tree(lines).write.parquet(f"{scratch}/clustered")
    table = spark.read.parquet(f"{scratch}/clustered")
    deep = lines.where(F.size(F.split("project.ancestry_numbers", "/")) > 7).select(F.element_at(F.split("project.ancestry_numbers", "/"), -2)).first()
    for node in (table.where("level_1_id is not null").first()["level_1_id"], *(deep or [])):
        found = clustered_under_ancestor(table, node)
        assert found.count() == lines.where(F.array_contains(F.split("project.ancestry_numbers", "/"), node)).count() > 0
    plan = found._jdf.queryExecution().toString()
    assert "EqualTo(level_1_id" in plan[plan.index("PushedFilters"):]
    found = clustered_under_ancestor(table, table.where("level_1_id is not null").first()["level_1_id"])
    assert found.select("_metadata.file_path").distinct().count() < len(table.inputFiles())
