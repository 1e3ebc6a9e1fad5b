"""Cost report jobs over a table set folder.

Each job takes ``(spark, tables_dir, ...)``, reads the tables it needs and returns the result
DataFrame. Jobs whose result is a stored report also write it as a new table under
``out_root`` (default: the warehouse) and return the DataFrame read back from that table.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables (registered as
views under their table names); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.common import money_sum
from canopy.operators import costs as C
from canopy.operators.layout import cluster_by_tree, clustered_under_ancestor
from canopy.plans.params import most_billed_level1_folder, most_billed_project
from canopy.sinks.tables import default_output_root, new_run_id, write_new_table
from canopy.sources.tables import BILLING, HIERARCHY, NODES, read_table

# Shared SQL pieces: the path segments of a billing row and an exact money sum.
SEGS_SQL = "list_filter(string_split(project.ancestry_numbers, '/'), lambda x: x <> '')"


def money_sql(expr: str) -> str:
    """Exact money sum of an expression in DuckDB SQL, as double."""
    return f"sum(({expr})::DECIMAL(24,6))::DOUBLE"


LEDGER_SQL = """
SELECT billing_account_id, service.id AS service_id, sku.id AS sku_id, usage_start_time,
       usage_end_time, project.id AS project_id, project.ancestry_numbers AS ancestry_numbers,
       cost, currency, ' Gross' AS cost_metric_type, 0.0::DOUBLE AS credit_amount,
       invoice.month AS invoice_month, cost_type
FROM billing_export
UNION ALL
SELECT billing_account_id, service.id, sku.id, usage_start_time, usage_end_time, project.id,
       project.ancestry_numbers, 0.0::DOUBLE, currency, c.name, c.amount, invoice.month, cost_type
FROM (SELECT *, unnest(credits) AS c FROM billing_export)
WHERE c.name IS NOT NULL
"""

COST_CREDIT_LEDGER_SQL = LEDGER_SQL

PIVOT_FOLDER_STRUCTURE_SQL = """
WITH grp AS (SELECT DISTINCT organization_name, projectid FROM folder_hierarchy),
elems AS (
  SELECT organization_name, projectid, e.folder_name AS n, e.folder_level AS l
  FROM (SELECT organization_name, projectid, unnest(folder_structure) AS e FROM folder_hierarchy)
),
levels AS (
  SELECT organization_name, projectid,
         max(CASE WHEN l = 1 THEN n END) AS SVP, max(CASE WHEN l = 2 THEN n END) AS VP,
         max(CASE WHEN l = 3 THEN n END) AS Sr_Dir, max(CASE WHEN l = 4 THEN n END) AS Dir
  FROM elems GROUP BY organization_name, projectid
)
SELECT g.organization_name, g.projectid, v.SVP, v.VP, v.Sr_Dir, v.Dir
FROM grp g LEFT JOIN levels v
  ON g.projectid = v.projectid AND g.organization_name IS NOT DISTINCT FROM v.organization_name
"""

COST_USAGE_REPORT_SQL = f"""
WITH ledger AS ({LEDGER_SQL}), levels_by_project AS ({PIVOT_FOLDER_STRUCTURE_SQL})
SELECT l.*, p.organization_name, p.projectid, p.SVP, p.VP, p.Sr_Dir, p.Dir
FROM ledger l LEFT JOIN levels_by_project p ON l.project_id = p.projectid
"""


def _billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BILLING)


def cost_usage_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Cost and named credits per usage line, with organization and level 1-4 folder names
    from the stored hierarchy; written as a new report table."""
    report = C.cost_usage_by_hierarchy(_billing(spark, tables_dir),
                                       read_table(spark, tables_dir, HIERARCHY))
    root = out_root or default_output_root(spark)
    return write_new_table(report, f"{root}/cost_usage_report/run={new_run_id()}")


def cost_credit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross rows and one row per named credit for every usage line."""
    return C.cost_credit_ledger(_billing(spark, tables_dir))


# ---------------------------------------------------------------- single totals

MOST_BILLED_PROJECT_SQL = """(SELECT project.id FROM billing_export WHERE project.id IS NOT NULL
  GROUP BY project.id ORDER BY count(*) DESC, project.id LIMIT 1)"""

MOST_BILLED_LEVEL1_SQL = f"""(SELECT {SEGS_SQL}[2] AS f FROM billing_export
  WHERE {SEGS_SQL}[2] IS NOT NULL GROUP BY f ORDER BY count(*) DESC, f LIMIT 1)"""

COST_FOR_PROJECT_SQL = f"""
SELECT {MOST_BILLED_PROJECT_SQL} AS projectid,
       (SELECT {money_sql('cost')} FROM billing_export
        WHERE project.id = {MOST_BILLED_PROJECT_SQL}) AS total_cost
"""


def cost_for_project(spark: SparkSession, tables_dir: str, project_id: str | None = None) -> DataFrame:
    """Total cost of one project (default: the project with the most usage lines)."""
    billing = _billing(spark, tables_dir)
    return C.cost_for_project(billing, project_id or most_billed_project(billing))


COST_UNDER_ANCESTOR_SQL = f"""
SELECT {MOST_BILLED_LEVEL1_SQL} AS node_id,
       (SELECT {money_sql('cost')} FROM billing_export
        WHERE list_contains({SEGS_SQL}, {MOST_BILLED_LEVEL1_SQL})) AS total_cost
"""


def cost_under_ancestor(spark: SparkSession, tables_dir: str, node_id: str | None = None,
                        date_from=None, date_to=None) -> DataFrame:
    """Total cost below an organization or folder (default: the most billed level-1 folder),
    optionally for usage dates ``date_from``..``date_to`` inclusive (UTC)."""
    billing = _billing(spark, tables_dir)
    return C.cost_under_ancestor(billing, node_id or most_billed_level1_folder(billing),
                                 date_from, date_to)


COST_UNDER_ANCESTOR_BY_LAYOUT_SQL = COST_UNDER_ANCESTOR_SQL


def cost_under_ancestor_by_layout(spark: SparkSession, tables_dir: str, node_id: str | None = None, out_root: str | None = None) -> DataFrame:
    """Store the billing lines sorted by organization and folder, and sum up one subtree from the part of them that can hold it.

    The stored table serves any number of such reports; ``cost_under_ancestor`` reads all lines for each.
    """
    billing = _billing(spark, tables_dir)
    stored = write_new_table(cluster_by_tree(billing), f"{out_root or default_output_root(spark)}/billing_by_tree/run={new_run_id()}")
    node = node_id or most_billed_level1_folder(billing)
    return clustered_under_ancestor(stored, node).agg(money_sum("cost").alias("total_cost")).select(F.lit(node).alias("node_id"), "total_cost")


BILLING_UNDER_ANCESTOR_SQL = f"""
SELECT project.id AS project_id, project.name AS project_name, usage_start_time,
       sku.id AS sku_id, cost, currency, project.ancestry_numbers AS ancestry_numbers
FROM billing_export WHERE list_contains({SEGS_SQL}, {MOST_BILLED_LEVEL1_SQL})
"""


def billing_under_ancestor(spark: SparkSession, tables_dir: str, node_id: str | None = None) -> DataFrame:
    """Usage lines of every project below a node (default: the most billed level-1 folder)."""
    billing = _billing(spark, tables_dir)
    return C.billing_under_ancestor(billing, node_id or most_billed_level1_folder(billing))


BILLING_ROW_COUNT_BY_PROJECT_SQL = """
SELECT project.id AS project_id, count(*) AS rows FROM billing_export GROUP BY project.id
"""


def billing_row_count_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines per project, account-level charges (no project) as their own group."""
    return C.row_counts_by_project(_billing(spark, tables_dir))


# ---------------------------------------------------------------- grouped reports

PROJECT_SHARE_OF_ORG_COST_SQL = f"""
WITH b AS (SELECT project.id AS pid, project.ancestry_numbers AS path, {SEGS_SQL}[1] AS org, cost
           FROM billing_export WHERE project IS NOT NULL AND project.ancestry_numbers IS NOT NULL)
SELECT p.pid AS projectid, p.org AS org_id, p.path AS ancestry_numbers, p.project_cost,
       t.total AS total_cost_by_org
FROM (SELECT pid, org, path, {money_sql('cost')} AS project_cost FROM b GROUP BY pid, org, path) p
JOIN (SELECT org, {money_sql('cost')} AS total FROM b GROUP BY org) t ON t.org IS NOT DISTINCT FROM p.org
"""


def project_share_of_org_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each billed (project, path) with its cost and its whole organization's cost."""
    return C.project_share_of_org_cost(_billing(spark, tables_dir))


DAILY_NET_COST_BY_ORG_SQL = f"""
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, {SEGS_SQL}[1] AS org_id,
       currency, {money_sql('cost')} AS gross,
       coalesce(sum(cr)::DOUBLE, 0.0) AS credits,
       (sum(cost::DECIMAL(24,6)) + coalesce(sum(cr), 0))::DOUBLE AS net
FROM (SELECT *, (SELECT coalesce(sum(x.amount::DECIMAL(24,6)), 0) FROM (SELECT unnest(credits) AS x)) AS cr
      FROM billing_export)
GROUP BY ALL
"""


def daily_net_cost_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, credits and net cost per UTC usage day, organization and currency."""
    return C.daily_net_cost_by_org(_billing(spark, tables_dir))


MONTHLY_COST_BY_LEVEL1_FOLDER_SQL = f"""
SELECT invoice.month AS invoice_month, {SEGS_SQL}[1] AS org_id, {SEGS_SQL}[2] AS folder_id,
       currency, {money_sql('cost')} AS gross,
       coalesce(sum(cr)::DOUBLE, 0.0) AS credits,
       (sum(cost::DECIMAL(24,6)) + coalesce(sum(cr), 0))::DOUBLE AS net
FROM (SELECT *, (SELECT coalesce(sum(x.amount::DECIMAL(24,6)), 0) FROM (SELECT unnest(credits) AS x)) AS cr
      FROM billing_export)
GROUP BY ALL
"""


def monthly_cost_by_level1_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, credits and net cost per invoice month, organization, level-1 folder and currency."""
    return C.monthly_cost_by_level1_folder(_billing(spark, tables_dir))


COST_BY_SERVICE_AND_LEVEL1_FOLDER_SQL = f"""
SELECT service.description AS service_description, {SEGS_SQL}[2] AS folder_id, currency,
       count(*) AS rows, {money_sql('cost')} AS total_cost
FROM billing_export GROUP BY ALL
"""


def cost_by_service_and_level1_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines and cost per service, level-1 folder and currency."""
    return C.cost_by_service_and_level1_folder(_billing(spark, tables_dir))


CREDIT_TOTALS_BY_NAME_SQL = f"""
SELECT c.name AS credit_name, invoice_month, currency, count(*) AS credits,
       {money_sql('c.amount')} AS amount
FROM (SELECT invoice.month AS invoice_month, currency, unnest(credits) AS c FROM billing_export)
GROUP BY ALL
"""


def credit_totals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit count and amount per credit name, invoice month and currency."""
    return C.credit_totals_by_name(_billing(spark, tables_dir))


UNATTRIBUTED_COST_SQL = f"""
SELECT CASE WHEN b.project IS NULL THEN 'no_project'
            WHEN b.project.ancestry_numbers IS NULL THEN 'no_path'
            WHEN NOT EXISTS (SELECT 1 FROM resource_nodes n
                             WHERE n.node_type = 'project' AND n.node_id = b.project.id)
              THEN 'unknown_project'
            ELSE 'attributed' END AS status,
       currency, count(*) AS rows, {money_sql('cost')} AS total_cost
FROM billing_export b GROUP BY ALL
"""


def unattributed_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost by attribution status: no project, no path, project unknown to the tree, attributed."""
    return C.unattributed_cost(_billing(spark, tables_dir), read_table(spark, tables_dir, NODES))


LATE_ARRIVING_ROWS_SQL = f"""
SELECT ingest_date, count(*) AS rows, {money_sql('cost')} AS total_cost,
       min(CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE)) AS earliest_usage_date,
       count(DISTINCT project.id) AS projects
FROM billing_export
WHERE ingest_date - CAST(usage_end_time AT TIME ZONE 'UTC' AS DATE) > 1
GROUP BY ingest_date
"""


def late_arriving_rows(spark: SparkSession, tables_dir: str, late_days: int = 1) -> DataFrame:
    """Per arrival day, the usage lines that arrived more than ``late_days`` after usage ended."""
    return C.late_arriving_rows(_billing(spark, tables_dir), late_days)


REPEATED_BILLING_ROWS_SQL = """
SELECT project.id AS project_id, usage_start_time, sku.id AS sku_id, cost, export_time,
       copies, (cost::DECIMAL(24,6) * (copies - 1))::DOUBLE AS extra_cost
FROM (SELECT *, count(*) AS copies FROM billing_export GROUP BY ALL)
WHERE copies >= 2
"""


def repeated_billing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of usage lines that are exact repeats of each other."""
    return C.repeated_billing_rows(_billing(spark, tables_dir))


COST_BY_BILLING_LABEL_SQL = f"""
SELECT l.key AS label_key, l.value AS label_value, currency, count(*) AS rows,
       {money_sql('cost')} AS total_cost
FROM (SELECT currency, cost, unnest(list_distinct(labels)) AS l FROM billing_export)
GROUP BY ALL
"""


def cost_by_billing_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cost per usage-line label key and value, per currency."""
    return C.cost_by_billing_label(_billing(spark, tables_dir))


BILLING_LABEL_KEY_VARIANTS_SQL = f"""
WITH k AS (
  SELECT cost, unnest(list_distinct(list_transform(labels, lambda e: e.key))) AS label_key FROM billing_export),
per_key AS (
  SELECT lower(regexp_replace(label_key, '^\\s+|\\s+$', '', 'g')) AS normalized_key, label_key,
         count(*) AS rows, sum(cost::DECIMAL(24,6)) AS c
  FROM k WHERE label_key IS NOT NULL GROUP BY ALL),
v AS (SELECT normalized_key, count(*) AS variants FROM per_key GROUP BY normalized_key HAVING count(*) >= 2)
SELECT p.normalized_key, p.label_key, p.rows, p.c::DOUBLE AS total_cost, v.variants
FROM per_key p JOIN v ON v.normalized_key = p.normalized_key
"""


def billing_label_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage-line label keys written in several ways (case, spaces), with lines and cost per way."""
    return C.billing_label_key_variants(_billing(spark, tables_dir))


PROJECTS_PER_ORGANIZATION_SQL = f"""
SELECT {SEGS_SQL}[1] AS org_id, count(DISTINCT project.id) AS projects,
       count(DISTINCT project.ancestry_numbers) AS paths
FROM billing_export WHERE project IS NOT NULL AND project.ancestry_numbers IS NOT NULL
GROUP BY ALL
"""


def projects_per_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct projects and paths billed under each organization id."""
    return C.projects_per_organization(_billing(spark, tables_dir))


PROJECT_MOVES_SQL = """
WITH p AS (
  SELECT project.id AS projectid, project.ancestry_numbers AS ancestry_numbers,
         min(usage_start_time) AS first_usage, max(usage_start_time) AS last_usage, count(*) AS rows
  FROM billing_export WHERE project IS NOT NULL AND project.ancestry_numbers IS NOT NULL
  GROUP BY ALL)
SELECT * FROM p WHERE projectid IN (SELECT projectid FROM p GROUP BY projectid HAVING count(*) >= 2)
"""


def project_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects billed under more than one path, with when each path was in use."""
    return C.project_moves(_billing(spark, tables_dir))


FOLDER_COST_ROLLUP_SQL = f"""
WITH b AS (SELECT project.id AS pid, currency, cost, list_distinct({SEGS_SQL}) AS segs,
                  {SEGS_SQL}[-1] AS last
           FROM billing_export WHERE project.ancestry_numbers IS NOT NULL),
e AS (SELECT pid, currency, cost, last, unnest(segs) AS node_id FROM b)
SELECT node_id, currency, {money_sql('cost')} AS subtree_cost,
       coalesce(sum(CASE WHEN node_id = last THEN cost::DECIMAL(24,6) END), 0)::DOUBLE AS direct_cost,
       count(DISTINCT pid) AS projects
FROM e GROUP BY node_id, currency
"""


def folder_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtree cost, direct cost and distinct projects for every node id in billing paths."""
    return C.folder_cost_rollup(_billing(spark, tables_dir))


FOLDER_COST_RECONCILIATION_SQL = f"""
WITH b AS (SELECT project.id AS pid, currency, cost, {SEGS_SQL} AS segs
           FROM billing_export WHERE project.ancestry_numbers IS NOT NULL),
e AS (SELECT currency, cost, segs[-1] AS last, unnest(list_distinct(segs)) AS node_id FROM b),
r AS (SELECT node_id, currency, sum(cost::DECIMAL(24,6)) AS sub,
             coalesce(sum(CASE WHEN node_id = last THEN cost::DECIMAL(24,6) END), 0) AS dir
      FROM e GROUP BY ALL),
edges AS (SELECT DISTINCT segs[i] AS parent, segs[i + 1] AS child
          FROM (SELECT segs, unnest(range(1, len(segs))) AS i FROM b)),
ch AS (SELECT edges.parent AS node_id, r.currency, sum(r.sub) AS children
       FROM edges JOIN r ON r.node_id = edges.child GROUP BY ALL)
SELECT r.node_id, r.currency, r.sub::DOUBLE AS subtree_cost, r.dir::DOUBLE AS direct_cost,
       coalesce(ch.children, 0)::DOUBLE AS children_cost,
       (r.sub - r.dir - coalesce(ch.children, 0))::DOUBLE AS difference
FROM r LEFT JOIN ch ON r.node_id = ch.node_id AND r.currency = ch.currency
"""


def folder_cost_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtree cost against direct cost plus children's subtree costs, per node and currency."""
    return C.folder_cost_reconciliation(_billing(spark, tables_dir))


CREDIT_SHARE_BY_FOLDER_SQL = f"""
SELECT invoice_month, org_id, folder_id, currency, gross::DOUBLE AS gross, credits::DOUBLE AS credits,
       CASE WHEN gross <> 0 THEN -credits::DOUBLE / gross::DOUBLE END AS credit_share
FROM (SELECT invoice.month AS invoice_month, {SEGS_SQL}[1] AS org_id, {SEGS_SQL}[2] AS folder_id, currency,
             sum(cost::DECIMAL(24,6)) AS gross, sum(cr) AS credits
      FROM (SELECT *, (SELECT coalesce(sum(x.amount::DECIMAL(24,6)), 0) FROM (SELECT unnest(credits) AS x)) AS cr FROM billing_export)
      GROUP BY ALL)
"""


def credit_share_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits as a share of gross cost per level-1 folder and invoice month."""
    return C.credit_share_by_folder(read_table(spark, tables_dir, BILLING))
