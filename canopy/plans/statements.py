"""Jobs for cost statements, running cost, cost by the tree at the time of use, and project churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import statements as S
from canopy.operators.costs import order_by_project
from canopy.plans.costs import LEDGER_SQL, SEGS_SQL
from canopy.sinks.tables import default_output_root, new_run_id, write_new_table
from canopy.sources.tables import BILLING, HIERARCHY, HIERARCHY_NEXT, OVERRIDES, read_table

COST_STATEMENT_SQL = f"""
WITH r AS (
  SELECT invoice.month AS invoice_month, currency, {SEGS_SQL} AS s, project.id AS projectid, cost::DECIMAL(24,6) AS cost,
         coalesce(list_sum(list_transform(credits, lambda c: c.amount::DECIMAL(24,6))), 0) AS credits
  FROM billing_export),
i AS (SELECT *, s[1] AS org_id, s[2] AS folder_1_id, s[3] AS folder_2_id, s[4] AS folder_3_id, s[5] AS folder_4_id FROM r),
g AS (
  SELECT invoice_month, currency, org_id, folder_1_id, folder_2_id, folder_3_id, folder_4_id, projectid,
         6 - GROUPING(org_id) - GROUPING(folder_1_id) - GROUPING(folder_2_id) - GROUPING(folder_3_id)
           - GROUPING(folder_4_id) - GROUPING(projectid) AS level,
         sum(cost)::DOUBLE AS cost, sum(credits)::DOUBLE AS credits, count(*) AS rows
  FROM i GROUP BY invoice_month, currency, ROLLUP (org_id, folder_1_id, folder_2_id, folder_3_id, folder_4_id, projectid)),
o AS (SELECT level + 1 AS level, node_id, arg_max(name, seq) AS name FROM name_overrides GROUP BY ALL)
SELECT g.invoice_month, g.currency, g.level::INT AS level, org_id, folder_1_id, folder_2_id, folder_3_id, folder_4_id, projectid,
       o.name, g.cost, g.credits, g.rows
FROM g LEFT JOIN o ON o.level = g.level
  AND o.node_id = CASE g.level WHEN 1 THEN org_id WHEN 2 THEN folder_1_id WHEN 3 THEN folder_2_id WHEN 4 THEN folder_3_id WHEN 5 THEN folder_4_id END
"""


def cost_statement(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly statement with subtotals for every level, stored as a new table sorted by project."""
    statement = S.cost_statement(read_table(spark, tables_dir, BILLING), read_table(spark, tables_dir, OVERRIDES))
    return write_new_table(order_by_project(statement), f"{out_root or default_output_root(spark)}/cost_statement/run={new_run_id()}")


ORG_RUNNING_COST_SQL = f"""
SELECT ({SEGS_SQL})[1] AS org_id, currency, export_time, usage_start_time, project.id AS project_id, sku.id AS sku_id, cost,
       (sum(cost::DECIMAL(24,6)) OVER (PARTITION BY ({SEGS_SQL})[1], currency ORDER BY export_time
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS running_cost
FROM billing_export
"""


def org_running_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage line with its organization's cost so far, to find the line that passed a budget."""
    return S.org_running_cost(read_table(spark, tables_dir, BILLING))


COST_BY_HIERARCHY_AT_USAGE_SQL = f"""
WITH h AS (SELECT * FROM folder_hierarchy UNION ALL SELECT * FROM folder_hierarchy_next),
e AS (SELECT projectid, create_timestamp, unnest(folder_structure) AS f FROM h),
n AS (SELECT projectid, create_timestamp, max(f.folder_name) FILTER (WHERE f.folder_level = 1) AS SVP,
             max(f.folder_name) FILTER (WHERE f.folder_level = 2) AS VP, max(f.folder_name) FILTER (WHERE f.folder_level = 3) AS Sr_Dir,
             max(f.folder_name) FILTER (WHERE f.folder_level = 4) AS Dir FROM e GROUP BY ALL),
v AS (SELECT projectid, create_timestamp AS valid_from, max(organization_name) AS organization_name,
             lead(create_timestamp) OVER (PARTITION BY projectid ORDER BY create_timestamp) AS valid_to FROM h GROUP BY projectid, create_timestamp),
l AS ({LEDGER_SQL})
SELECT l.*, v.valid_from, v.organization_name, n.SVP, n.VP, n.Sr_Dir, n.Dir
FROM l LEFT JOIN v ON v.projectid = l.project_id AND v.valid_from <= l.usage_start_time AND (v.valid_to IS NULL OR l.usage_start_time < v.valid_to)
LEFT JOIN n ON n.projectid = v.projectid AND n.create_timestamp = v.valid_from
"""


def cost_by_hierarchy_at_usage(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Costs and credits with the names that were stored for the project at the time of use, as a new table."""
    snapshots = read_table(spark, tables_dir, HIERARCHY).unionByName(read_table(spark, tables_dir, HIERARCHY_NEXT))
    report = S.cost_by_hierarchy_at_usage(read_table(spark, tables_dir, BILLING), snapshots)
    return write_new_table(report, f"{out_root or default_output_root(spark)}/cost_by_hierarchy_at_usage/run={new_run_id()}")


EXACT_PROJECT_CHURN_SQL = f"""
WITH b AS (SELECT DISTINCT unnest({SEGS_SQL}) AS node_id, invoice.month AS invoice_month, project.id AS projectid FROM billing_export
           WHERE project.id IS NOT NULL AND project.ancestry_numbers IS NOT NULL AND invoice.month IS NOT NULL),
m AS (SELECT invoice_month, lead(invoice_month) OVER (ORDER BY invoice_month) AS next_month FROM (SELECT DISTINCT invoice_month FROM b))
SELECT b.node_id, b.invoice_month, count(*) AS projects,
       CASE WHEN any_value(m.next_month) IS NOT NULL THEN count(l.projectid) END AS kept,
       CASE WHEN any_value(m.next_month) IS NOT NULL THEN count(*) - count(l.projectid) END AS stopped
FROM b JOIN m USING (invoice_month)
LEFT JOIN b l ON l.node_id = b.node_id AND l.invoice_month = m.next_month AND l.projectid = b.projectid
GROUP BY b.node_id, b.invoice_month
"""


def project_churn_by_folder(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store a summary per node and month, then estimate from the summaries how many projects stay from month to month."""
    summaries = write_new_table(S.node_month_summaries(read_table(spark, tables_dir, BILLING)),
                                f"{out_root or default_output_root(spark)}/project_summaries/run={new_run_id()}")
    return S.project_churn(summaries)
