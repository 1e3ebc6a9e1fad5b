"""Chargeback jobs over a table set folder, with the DuckDB SQL that states each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import chargeback as B
from canopy.operators.hierarchy import walk_chains
from canopy.plans.costs import SEGS_SQL
from canopy.plans.hierarchy import CHAINS_SQL
from canopy.sinks.tables import default_output_root, new_run_id, write_new_table
from canopy.sources.tables import BILLING, NODES, read_table

SHARED_COST_ALLOCATION_SQL = """
WITH direct AS (
  SELECT billing_account_id, invoice.month AS invoice_month, currency, project.id AS projectid,
         coalesce(sum(cost::DECIMAL(24,6)), 0) AS cost
  FROM billing_export GROUP BY ALL),
pools AS (
  SELECT billing_account_id AS a, invoice_month AS m, currency AS c,
         coalesce(sum(cost) FILTER (WHERE projectid IS NULL), 0) AS shared,
         coalesce(sum(cost) FILTER (WHERE projectid IS NOT NULL AND cost > 0), 0) AS base
  FROM direct GROUP BY ALL),
parts AS (
  SELECT billing_account_id, invoice_month, currency, projectid,
         CASE WHEN projectid IS NULL THEN 0 ELSE cost::DOUBLE END AS direct_cost,
         CASE WHEN projectid IS NULL THEN shared::DOUBLE WHEN cost > 0 THEN shared::DOUBLE * cost::DOUBLE / base::DOUBLE
              ELSE 0 END AS allocated_cost
  FROM direct JOIN pools ON a IS NOT DISTINCT FROM billing_account_id AND m IS NOT DISTINCT FROM invoice_month
    AND c IS NOT DISTINCT FROM currency
  WHERE projectid IS NOT NULL OR base = 0)
SELECT *, direct_cost + allocated_cost AS total_cost FROM parts
"""


def shared_cost_allocation(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Full chargeback: every project's own cost and its part of the account's shared charges.

    Written as a new table. Fails if an account's rows don't add up to its billed cost.
    """
    billing = read_table(spark, tables_dir, BILLING)
    root = out_root or default_output_root(spark)
    table = write_new_table(B.shared_cost_allocation(billing), f"{root}/shared_cost_allocation/run={new_run_id()}")
    wrong = B.unbalanced_pools(table, billing).first()
    if wrong:
        raise ValueError(f"allocated cost differs from billed cost: {wrong.asDict()}")
    return table


PROJECT_COST_SPIKES_SQL = """
WITH s AS (
  SELECT project.id AS projectid, currency, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
         service.id AS service_id, coalesce(sum(cost::DECIMAL(24,6)), 0) AS cost
  FROM billing_export WHERE project.id IS NOT NULL GROUP BY ALL),
d AS (
  SELECT projectid, currency, usage_date, sum(cost)::DECIMAL(24,6) AS cost,
         (list(service_id ORDER BY cost DESC, service_id NULLS LAST))[1] AS top_service_id
  FROM s GROUP BY ALL),
h AS (
  SELECT d.*, (SELECT coalesce(sum(p.cost), 0) FROM d p WHERE p.projectid = d.projectid
                 AND p.currency IS NOT DISTINCT FROM d.currency
                 AND p.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1)::DECIMAL(24,6) AS history
  FROM d)
SELECT projectid, currency, usage_date, cost::DOUBLE AS daily_cost, history::DOUBLE / 28 AS baseline, top_service_id
FROM h WHERE usage_date >= (SELECT min(usage_date) FROM d) + 28 AND cost > 0 AND cost * 28 > history * 3
"""


def project_cost_spikes(spark: SparkSession, tables_dir: str, days: int = 28, factor: float = 3) -> DataFrame:
    """Days on which a project cost far more than its mean day of the ``days`` before."""
    return B.project_cost_spikes(read_table(spark, tables_dir, BILLING), days, factor)


COST_RESTATED_TO_CURRENT_TREE_SQL = f"""WITH RECURSIVE {CHAINS_SQL},
lines AS (SELECT project.id AS pid, {SEGS_SQL} AS segs, invoice.month AS invoice_month, currency, cost::DECIMAL(24,6) AS cost
          FROM billing_export),
counted AS (
  SELECT unnest(list_distinct(segs)) AS node_id, invoice_month, currency, cost AS billed, 0::DECIMAL(24,6) AS restated FROM lines
  UNION ALL
  SELECT a.ancestor_id, invoice_month, currency, 0::DECIMAL(24,6), cost
  FROM lines JOIN (SELECT DISTINCT start_id, ancestor_id FROM rsteps) a ON a.start_id = lines.pid)
SELECT node_id, (SELECT max(display_name) FROM resource_nodes n WHERE n.node_id = c.node_id) AS node_name,
       invoice_month, currency, coalesce(sum(billed), 0)::DOUBLE AS billed_cost, coalesce(sum(restated), 0)::DOUBLE AS restated_cost
FROM counted c GROUP BY ALL
"""


def cost_restated_to_current_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost per organization and folder, as billed and by the present resource tree."""
    nodes = read_table(spark, tables_dir, NODES)
    return B.cost_restated_to_current_tree(read_table(spark, tables_dir, BILLING), nodes, walk_chains(nodes))


USAGE_FACT_BUILD_SQL = """
WITH lines AS (SELECT *, count(*) AS copies FROM billing_export GROUP BY ALL),
netted AS (
  SELECT *, (SELECT coalesce(sum(x.amount::DECIMAL(24,6)), 0) FROM (SELECT unnest(credits) AS x)) AS cr FROM lines)
SELECT billing_account_id, project.id AS project_id, project.ancestry_numbers AS ancestry_numbers, service.id AS service_id,
       sku.id AS sku_id, usage_start_time, usage_end_time, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
       invoice.month AS invoice_month, cost_type, currency, cost, cr::DOUBLE AS credits,
       (cost::DECIMAL(24,6) + cr)::DOUBLE AS net_cost,
       (cost::DECIMAL(24,6) + cr)::DOUBLE / nullif(currency_conversion_rate, 0) AS net_cost_usd, copies
FROM netted
"""


def usage_fact_build(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The flat usage table without re-exported copies, written with one folder per invoice month."""
    facts = B.usage_facts(read_table(spark, tables_dir, BILLING))
    path = f"{out_root or default_output_root(spark)}/usage_facts/run={new_run_id()}"
    write_new_table(facts, path, partition_by=["invoice_month"])
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)
