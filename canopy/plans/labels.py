"""Label jobs: validate a request sheet, report its quality, plan and apply the label merge.

``apply_label_requests`` is the full job: it validates every line, writes the quality report,
quarantines rejected lines with their reason, lists plan targets missing from the inventory,
and publishes the updated inventory as a new snapshot. Applying the same sheet again yields
the same inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canopy.operators import labels as L
from canopy.operators.suggestions import inheritance_sheet, suggest_label_targets
from canopy.plans.costs import money_sql
from canopy.plans.params import top_value
from canopy.sinks.tables import cut_lineage, default_output_root, latest_table, new_run_id, publish_snapshot, write_new_table
from canopy.sources.files import scan_label_sheet
from canopy.sources.tables import BILLING, INVENTORY, LABEL_SHEET, read_table


def _strip(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


_CELLS = ["projectid", "resource", "resourceid", "sub_resource", "sub_resource_id", "zone", "label"]

VALIDATION_CTES = f"""
n AS (SELECT line_no, {", ".join(f"{_strip(c)} AS {c}" for c in _CELLS)} FROM label_sheet),
v AS (SELECT *, lower(resource) AS rt, lower(sub_resource) AS sb FROM n
      WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in _CELLS)})),
r AS (
  SELECT *, CASE
    WHEN rt IS NULL OR rt NOT IN ('project', 'compute engine', 'storage', 'bigtable', 'bigquery')
      THEN 'bad_type'
    WHEN projectid IS NULL OR (rt <> 'project' AND resourceid IS NULL)
      OR (rt = 'compute engine' AND zone IS NULL)
      OR (rt = 'bigquery' AND sb IS NOT NULL AND sub_resource_id IS NULL) THEN 'missing_field'
    WHEN rt = 'bigquery' AND sb IS NOT NULL AND sb NOT IN ('table', 'view') THEN 'bad_sub_type'
    WHEN label IS NULL OR length(label) - length(replace(label, ':', '')) <> 1 THEN 'bad_label'
  END AS reject_reason FROM v),
checked AS (
  SELECT line_no, rt AS resource_type, reject_reason IS NULL AS valid, reject_reason,
         CASE WHEN reject_reason IS NULL
              THEN regexp_replace(split_part(label, ':', 1), '^\\s+|\\s+$', '', 'g') END AS label_key,
         CASE WHEN reject_reason IS NULL
              THEN regexp_replace(split_part(label, ':', 2), '^\\s+|\\s+$', '', 'g') END AS label_value,
         projectid, resourceid, sub_resource_id, zone, sb
  FROM r),
routed AS (
  SELECT line_no, label_key, label_value,
    CASE resource_type WHEN 'project' THEN 'project' WHEN 'compute engine' THEN 'instance'
      WHEN 'storage' THEN 'bucket' WHEN 'bigtable' THEN 'kv_instance'
      ELSE CASE WHEN sb IS NOT NULL THEN 'table' ELSE 'dataset' END END AS target_kind,
    CASE WHEN resource_type <> 'storage' THEN projectid END AS projectid,
    CASE WHEN resource_type <> 'project' THEN resourceid END AS resourceid,
    CASE WHEN resource_type = 'bigquery' AND sb IS NOT NULL THEN sub_resource_id END AS sub_resource_id,
    CASE WHEN resource_type = 'compute engine' THEN zone END AS zone
  FROM checked WHERE valid),
per_key AS (
  SELECT target_kind, projectid, resourceid, sub_resource_id, zone, label_key,
         arg_max(label_value, line_no) AS label_value, count(*) AS n
  FROM routed GROUP BY ALL),
plan AS (
  SELECT target_kind, projectid, resourceid, sub_resource_id, zone,
         list(struct_pack(key := label_key, value := label_value) ORDER BY label_key) AS labels,
         sum(n)::BIGINT AS lines
  FROM per_key GROUP BY target_kind, projectid, resourceid, sub_resource_id, zone),
inv AS (
  SELECT *, CASE WHEN target_kind <> 'bucket' THEN projectid END AS k_p,
         CASE WHEN target_kind <> 'project' THEN resourceid END AS k_r,
         CASE WHEN target_kind = 'table' THEN sub_resource_id END AS k_s,
         CASE WHEN target_kind = 'instance' THEN zone END AS k_z
  FROM resource_inventory),
j AS (
  SELECT row_number() OVER () AS rid, inv.*, p.labels AS new_labels
  FROM inv LEFT JOIN plan p ON p.target_kind = inv.target_kind
    AND p.projectid IS NOT DISTINCT FROM inv.k_p AND p.resourceid IS NOT DISTINCT FROM inv.k_r
    AND p.sub_resource_id IS NOT DISTINCT FROM inv.k_s AND p.zone IS NOT DISTINCT FROM inv.k_z),
ent AS (
  SELECT rid, e.key AS key, e.value AS value, i AS ord
  FROM (SELECT rid, unnest(coalesce(labels, [])) AS e, unnest(range(1, len(coalesce(labels, [])) + 1)) AS i
        FROM j WHERE new_labels IS NOT NULL)
  WHERE e.key IS NOT NULL
  UNION ALL
  SELECT rid, e.key, e.value, 1000000000 FROM (SELECT rid, unnest(new_labels) AS e FROM j
                                               WHERE new_labels IS NOT NULL)),
merged AS (
  SELECT rid, list(struct_pack(key := key, value := value) ORDER BY key) AS labels
  FROM (SELECT rid, key, arg_max(value, ord) AS value FROM ent GROUP BY rid, key) GROUP BY rid),
applied AS (
  SELECT j.target_kind, j.projectid, j.resourceid, j.sub_resource_id, j.zone,
         CASE WHEN j.new_labels IS NOT NULL THEN m.labels ELSE j.labels END AS labels, j.update_time
  FROM j LEFT JOIN merged m ON m.rid = j.rid)
"""

LABEL_LINE_VALIDATION_SQL = f"""WITH {VALIDATION_CTES}
SELECT line_no, resource_type, valid, reject_reason, label_key, label_value FROM checked
"""


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABEL_SHEET)


def label_line_validation(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Check every sheet line and give the reason for each rejected line; the rejected lines
    are quarantined to a table with their reason."""
    checked = L.label_line_validation(_sheet(spark, tables_dir))
    root = out_root or default_output_root(spark)
    write_new_table(checked.where(~F.col("valid")), f"{root}/label_quarantine/run={new_run_id()}")
    return checked


LABEL_QUALITY_REPORT_SQL = f"""WITH {VALIDATION_CTES}
SELECT count(*) AS total, count(*) FILTER (WHERE NOT valid) AS invalid,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE NOT valid))::DOUBLE * 100 / count(*) END AS pct_invalid
FROM checked
"""


def label_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: lines counted, rejected and percent rejected."""
    return L.label_quality_report(L.label_line_validation(_sheet(spark, tables_dir)))


LABEL_PLAN_SQL = f"""WITH {VALIDATION_CTES}
SELECT * FROM plan
"""


def label_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests grouped into one tag set per target resource."""
    return L.label_plan(_sheet(spark, tables_dir))


UNMATCHED_LABEL_TARGETS_SQL = f"""WITH {VALIDATION_CTES}
SELECT p.target_kind, p.projectid, p.resourceid, p.sub_resource_id, p.zone, 'not_found' AS reason
FROM plan p WHERE NOT EXISTS (
  SELECT 1 FROM inv WHERE p.target_kind = inv.target_kind
    AND p.projectid IS NOT DISTINCT FROM inv.k_p AND p.resourceid IS NOT DISTINCT FROM inv.k_r
    AND p.sub_resource_id IS NOT DISTINCT FROM inv.k_s AND p.zone IS NOT DISTINCT FROM inv.k_z)
"""


def unmatched_label_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan targets that do not exist in the resource inventory."""
    return L.unmatched_label_targets(L.label_plan(_sheet(spark, tables_dir)),
                                     read_table(spark, tables_dir, INVENTORY))


APPLY_LABEL_REQUESTS_SQL = f"""WITH {VALIDATION_CTES}
SELECT * FROM applied
"""


def apply_label_requests(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                         sheet_file: str | None = None, continue_run: bool = False) -> DataFrame:
    """Validate the sheet, plan per target and merge into the inventory; publish the result.

    The sheet is the table set's, or a CSV export ``sheet_file``. With ``continue_run`` the labels go
    into the last published inventory instead of the table set's.

    Side outputs, one folder each under the run: the quality report, the quarantined lines,
    and the targets missing from the inventory. Returns the new inventory snapshot.
    """
    sheet = scan_label_sheet(spark, sheet_file) if sheet_file else _sheet(spark, tables_dir)
    root = out_root or default_output_root(spark)
    inventory = latest_table(spark, f"{root}/resource_inventory", read_table(spark, tables_dir, INVENTORY), continue_run)
    return _run_sheet(sheet, inventory, root, new_run_id())[0]


def _run_sheet(sheet: DataFrame, inventory: DataFrame, root: str, run: str) -> tuple[DataFrame, tuple]:
    """The new inventory, and the run's figures as in ``run_label_files``, counted while the outputs are written."""
    spark = sheet.sparkSession
    lines, missing, updates = Observation(), Observation(), Observation()
    count = F.count(F.lit(1))
    checked = cut_lineage(L.validate_label_rows(sheet))
    write_new_table(checked.observe(lines, count.alias("total"), F.count_if(~F.col("valid")).alias("invalid"))
                    .where(~F.col("valid")).select(*L.CHECK_COLUMNS), f"{root}/label_quarantine/run={run}")
    total, invalid = lines.get["total"], lines.get["invalid"]
    quality = (total, invalid, invalid * 100 / total if total else None)
    write_new_table(spark.createDataFrame([quality], "total bigint, invalid bigint, pct_invalid double"), f"{root}/label_quality_report/run={run}")
    plan = cut_lineage(L.plan_of_validated(checked))
    write_new_table(L.unmatched_label_targets(plan, inventory).observe(missing, count.alias("n")), f"{root}/label_unmatched_targets/run={run}")
    updated = L.label_updates(inventory, plan).observe(updates, F.count_if("changed").alias("n"))
    _, table = publish_snapshot(updated.drop("changed"), f"{root}/resource_inventory", run)
    return table, (*quality, plan.count(), missing.get["n"], updates.get["n"])


def run_label_files(inventory: DataFrame, sheet_files: list[str], header=None, out_root: str | None = None) -> DataFrame:
    """Apply CSV label sheets one after another, each to the inventory that the one before published.

    Every run writes the side outputs of ``apply_label_requests`` and a new inventory snapshot, all below a
    folder of this call. Returns one row per file: ``run`` (from 0), its lines in all, rejected and in
    percent, its targets, those missing from the inventory, and the resources whose labels changed.
    """
    spark = inventory.sparkSession
    root = f"{out_root or default_output_root(spark)}/label_file_runs/{new_run_id()}"
    report = []
    for number, path in enumerate(sheet_files):
        before = latest_table(spark, f"{root}/resource_inventory", inventory, continue_run=True)
        report.append((number, *_run_sheet(scan_label_sheet(spark, path, header), before, root, new_run_id())[1]))
    return spark.createDataFrame(report, "run int, total bigint, invalid bigint, pct_invalid double, targets bigint, "
                                         "unmatched bigint, changed bigint")


TOP_PLANNED_KEY_SQL = f"""(WITH {VALIDATION_CTES} SELECT label_key FROM checked WHERE valid
  GROUP BY label_key ORDER BY count(*) DESC, label_key LIMIT 1)"""

RESOURCES_MISSING_LABEL_SQL = f"""WITH {VALIDATION_CTES}, k AS (SELECT {TOP_PLANNED_KEY_SQL} AS key)
SELECT target_kind, count(*) AS resources,
       count(*) FILTER (WHERE NOT coalesce(list_contains(list_transform(labels, lambda e: e.key),
                                                        (SELECT key FROM k)), false)) AS missing
FROM applied GROUP BY target_kind
"""


def resources_missing_label(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Per resource kind, inventory resources lacking a label key after the update (default
    key: the one requested most often)."""
    sheet = _sheet(spark, tables_dir)
    if key is None:
        key = top_value(L.label_line_validation(sheet).where("valid"), F.col("label_key"))
    applied = L.apply_label_plan(read_table(spark, tables_dir, INVENTORY), L.label_plan(sheet))
    return L.resources_missing_label(applied, key)


TOP_PROJECT_LABEL_KEY_SQL = """(SELECT e.key FROM (SELECT unnest(labels) AS e FROM resource_inventory
  WHERE target_kind = 'project') WHERE e.key IS NOT NULL GROUP BY e.key ORDER BY count(*) DESC, e.key LIMIT 1)"""

COST_BY_PROJECT_LABEL_SQL = f"""
WITH k AS (SELECT {TOP_PROJECT_LABEL_KEY_SQL} AS key),
pv AS (SELECT projectid, list_filter(labels, lambda e: e.key = k.key)[-1].value AS label_value
       FROM resource_inventory, k WHERE target_kind = 'project')
SELECT pv.label_value, b.currency, {money_sql('b.cost')} AS total_cost,
       count(DISTINCT b.project.id) AS projects, count(*) AS rows
FROM billing_export b LEFT JOIN pv ON pv.projectid = b.project.id
WHERE b.project IS NOT NULL GROUP BY ALL
"""


def cost_by_project_label(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Billing cost per value of one label key on each project's inventory record (default
    key: the most common key on project records)."""
    from canopy.functions.common import MONEY

    inventory = read_table(spark, tables_dir, INVENTORY)
    projects = inventory.where(F.col("target_kind") == "project")
    if key is None:
        key = top_value(projects.select(F.explode("labels").alias("e")), F.col("e.key"))
    values = projects.select(F.col("projectid").alias("_pid"),
                             L.label_value(F.col("labels"), key).alias("label_value"))
    billing = read_table(spark, tables_dir, BILLING).where(F.col("project").isNotNull())
    per_project = (billing.groupBy(F.col("project.id").alias("pid"), "currency")
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("cost").cast(MONEY)).alias("cost")))
    j = per_project.join(values, per_project["pid"] == values["_pid"], "left")
    return (j.groupBy("label_value", "currency")
            .agg(F.sum("cost").cast("double").alias("total_cost"),
                 F.count_distinct("pid").alias("projects"),
                 F.sum("rows").alias("rows")))


LABEL_CHANGES_SQL = f"""WITH {VALIDATION_CTES},
old AS (
  SELECT rid, key, arg_max(value, ord) AS value FROM (
    SELECT rid, e.key AS key, e.value AS value, i AS ord
    FROM (SELECT rid, unnest(coalesce(labels, [])) AS e, unnest(range(1, len(coalesce(labels, [])) + 1)) AS i
          FROM j WHERE new_labels IS NOT NULL)
    WHERE e.key IS NOT NULL)
  GROUP BY rid, key),
new AS (SELECT rid, target_kind, projectid, resourceid, sub_resource_id, zone, unnest(new_labels) AS e
        FROM j WHERE new_labels IS NOT NULL)
SELECT n.target_kind, n.projectid, n.resourceid, n.sub_resource_id, n.zone, n.e.key AS label_key,
       o.value AS old_value, n.e.value AS new_value,
       CASE WHEN o.key IS NULL THEN 'added' WHEN o.value = n.e.value THEN 'unchanged' ELSE 'changed' END AS change
FROM new n LEFT JOIN old o ON o.rid = n.rid AND o.key = n.e.key
"""


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every inventory resource a label run touches: each planned key's old and new value
    and whether it is added, changed or unchanged."""
    return L.label_changes(read_table(spark, tables_dir, INVENTORY), L.label_plan(_sheet(spark, tables_dir)))


def suggest_targets(sheet: DataFrame, inventory: DataFrame, edits: int = 2) -> DataFrame:
    """For each target of a sheet that is not in the inventory, the resources it most likely meant."""
    return suggest_label_targets(L.unmatched_label_targets(L.label_plan(sheet), inventory), inventory, edits)


LABEL_INHERITANCE_SHEET_SQL = """
WITH g AS (
  SELECT projectid, key, arg_max(value, ord) AS value FROM (
    SELECT projectid, e.key AS key, coalesce(e.value, chr(0)) AS value, ord FROM (
      SELECT projectid, unnest(labels) AS e, unnest(range(1, len(labels) + 1)) AS ord FROM resource_inventory
      WHERE target_kind = 'project' AND resourceid = projectid AND zone IS NULL AND sub_resource_id IS NULL AND labels IS NOT NULL)
    WHERE e.key IS NOT NULL)
  GROUP BY ALL),
c AS (
  SELECT i.projectid,
         CASE i.target_kind WHEN 'instance' THEN 'compute engine' WHEN 'bucket' THEN 'storage' WHEN 'kv_instance' THEN 'bigtable' ELSE 'bigquery' END AS resource,
         coalesce(i.resourceid, '') AS resourceid, CASE WHEN i.target_kind = 'table' THEN 'table' ELSE '' END AS sub_resource,
         coalesce(i.sub_resource_id, '') AS sub_resource_id, coalesce(i.zone, '') AS zone, g.key, g.value, i.target_kind
  FROM resource_inventory i JOIN g ON g.projectid = i.projectid
  WHERE i.target_kind <> 'project' AND NOT coalesce(list_contains(list_transform(i.labels, lambda e: e.key), g.key), false))
SELECT DISTINCT projectid, resource, resourceid, sub_resource, sub_resource_id, zone, key || ':' || value AS label FROM c
WHERE value <> chr(0) AND NOT contains(key || value, ':')
  AND NOT regexp_matches(concat_ws('|', key, value, projectid, resourceid, sub_resource_id, zone), '(^|\\|)\\s|\\s(\\||$)')
  AND resourceid <> '' AND (target_kind <> 'instance' OR zone <> '') AND (target_kind <> 'table' OR sub_resource_id <> '')
"""


def label_inheritance_sheet(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the label sheet that hands project labels down to the resources that lack them, as CSV files with a
    header, which ``apply_label_requests`` reads; returns its lines."""
    lines = cut_lineage(inheritance_sheet(read_table(spark, tables_dir, INVENTORY)))
    path = f"{out_root or default_output_root(spark)}/label_inheritance_sheet/run={new_run_id()}"
    lines.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return lines
