"""The same results when no join side is small enough to broadcast.

At large scale the derived tables joined to usage lines (and the node table of the tree walk)
exceed the broadcast bound and Spark shuffles both sides. These tests force that path by
setting the bound to zero and disabling static broadcasts, then compare with the SQL.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from canopy.plans import costs, dimensions, hierarchy, labels, statements
from tests.compare import assert_same, duck

JOBS = [
    (costs.cost_usage_report, costs.COST_USAGE_REPORT_SQL),
    (statements.cost_by_hierarchy_at_usage, statements.COST_BY_HIERARCHY_AT_USAGE_SQL),
    (costs.repeated_billing_rows, costs.REPEATED_BILLING_ROWS_SQL),
    (dimensions.folder_cost_report, dimensions.FOLDER_COST_REPORT_SQL),
    (dimensions.cost_lines_with_levels_left, dimensions.COST_LINES_WITH_LEVELS_LEFT_SQL),
    (dimensions.cost_lines_per_ancestor_folder, dimensions.COST_LINES_PER_ANCESTOR_FOLDER_SQL),
    (hierarchy.project_lineage_paths, hierarchy.PROJECT_LINEAGE_PATHS_SQL),
    (hierarchy.org_cost_window, hierarchy.ORG_COST_WINDOW_SQL),
    (labels.apply_label_requests, labels.APPLY_LABEL_REQUESTS_SQL),
]


@pytest.fixture
def no_broadcast(spark):
    saved = {k: spark.conf.get(k, None) for k in ("canopy.broadcast.maxBytes", "spark.sql.autoBroadcastJoinThreshold",
                                                   "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    spark.conf.set("canopy.broadcast.maxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_shuffled_joins_give_the_same_rows(spark, sf001, scratch, no_broadcast, job, sql):
    kwargs = {"out_root": f"{scratch}/large/{job.__name__}"} if "out_root" in job.__code__.co_varnames else {}
    assert_same(job(spark, sf001, **kwargs), duck(sf001), sql)


def test_usage_lines_are_not_broadcast(spark, sf001, no_broadcast):
    from canopy.operators import dimensions as D
    from canopy.sources.tables import read_table

    b, ov = read_table(spark, sf001, "billing_export"), read_table(spark, sf001, "name_overrides")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        D.folder_cost_report(b, D.long_dimension(b, ov)).explain()
    assert "BroadcastExchange" not in buf.getvalue() and "SortMergeJoin" in buf.getvalue()


def test_names_are_joined_without_sorting_the_ledger(spark, sf001, no_broadcast):
    from canopy.operators import costs as C
    from canopy.operators import statements as S
    from canopy.sources.tables import read_table

    lines, stored = read_table(spark, sf001, "billing_export"), read_table(spark, sf001, "folder_hierarchy")
    for report in (S.cost_by_hierarchy_at_usage(lines, stored), C.cost_usage_by_hierarchy(lines, stored)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")
