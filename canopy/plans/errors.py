"""One error table for the hierarchy and label jobs: every item that could not be processed,
with its stage and reason, so a failure never stops the other items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import hierarchy as H
from canopy.operators import labels as L
from canopy.plans.hierarchy import CHAINS_SQL, UNRESOLVED_PROJECTS_SQL
from canopy.plans.labels import VALIDATION_CTES
from canopy.sinks.tables import default_output_root, new_run_id, write_new_table
from canopy.sources.tables import INVENTORY, LABEL_SHEET, NODES, PROJECT_LIST, read_table


def error_table(unresolved: DataFrame, checked: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Union of unresolved projects, rejected sheet lines and plan targets missing from the
    inventory as ``(stage, item_key, reason)``."""
    return (unresolved.select(F.lit("hierarchy").alias("stage"), F.col("projectid").alias("item_key"),
                              "reason")
            .unionByName(checked.where(~F.col("valid")).select(
                F.lit("label_line").alias("stage"), F.col("line_no").cast("string").alias("item_key"),
                F.col("reject_reason").alias("reason")))
            .unionByName(unmatched.select(F.lit("label_target").alias("stage"),
                                          L.error_key(*L.KEY).alias("item_key"), "reason")))


ERROR_ROWS_SQL = f"""
WITH RECURSIVE {CHAINS_SQL}, u AS ({UNRESOLVED_PROJECTS_SQL.split(CHAINS_SQL, 1)[1]}),
{VALIDATION_CTES},
um AS (
  SELECT p.* FROM plan p WHERE NOT EXISTS (
    SELECT 1 FROM inv WHERE p.target_kind = inv.target_kind
      AND p.projectid IS NOT DISTINCT FROM inv.k_p AND p.resourceid IS NOT DISTINCT FROM inv.k_r
      AND p.sub_resource_id IS NOT DISTINCT FROM inv.k_s AND p.zone IS NOT DISTINCT FROM inv.k_z))
SELECT 'hierarchy' AS stage, projectid AS item_key, reason FROM u
UNION ALL
SELECT 'label_line', CAST(line_no AS VARCHAR), reject_reason FROM checked WHERE NOT valid
UNION ALL
SELECT 'label_target', concat_ws('|', coalesce(target_kind, ''), coalesce(projectid, ''),
       coalesce(resourceid, ''), coalesce(sub_resource_id, ''), coalesce(zone, '')), 'not_found' FROM um
"""


def error_rows(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Items the hierarchy and label jobs could not process, written as one table."""
    nodes = read_table(spark, tables_dir, NODES)
    chains = H.walk_chains(nodes)
    unresolved = H.unresolved_projects(H.requested_ids(read_table(spark, tables_dir, PROJECT_LIST)),
                                       nodes, chains)
    sheet = read_table(spark, tables_dir, LABEL_SHEET)
    unmatched = L.unmatched_label_targets(L.label_plan(sheet), read_table(spark, tables_dir, INVENTORY))
    errors = error_table(unresolved, L.label_line_validation(sheet), unmatched)
    root = out_root or default_output_root(spark)
    return write_new_table(errors, f"{root}/error_rows/run={new_run_id()}")
