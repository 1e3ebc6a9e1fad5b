"""Streaming hierarchy refresh: keep the stored hierarchy table current as lookup responses arrive.

Every micro-batch parses its responses, stores the rows they give (or one error row each), and
publishes the next snapshot of the hierarchy table: the last snapshot with the rows of the
batch's projects replaced. Which response counts for a project depends on all responses stored so far
and their ``fetched_at``, not on the order in which they came. A batch that is replayed after a
failure replaces what it had stored and publishes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.operators import hierarchy as H
from canopy.plans.hierarchy import DEFAULT_USER
from canopy.sinks.tables import cut_lineage, latest_table, publish_snapshot
from canopy.sources.tables import HIERARCHY, NODES, RESPONSES, read_table, table_path
from canopy.streaming.common import job_location, read_changes, read_stream, run_to_end, write_changes

JOB = "stream_hierarchy_refresh"
FRESH_SCHEMA = f"projectid string, fetched_at timestamp, organization_name string, folder_structure {H.FOLDER_STRUCTURE}"
ERROR_SCHEMA = "projectid string, fetched_at timestamp, reason string"

STREAM_HIERARCHY_REFRESH_SQL = f"""
WITH parsed AS (
  SELECT row_number() OVER () AS no, projectid, fetched_at,
         CASE WHEN json_valid(response) THEN
           from_json(response, '{{"ancestor": [{{"resourceId": {{"type": "VARCHAR", "id": "VARCHAR"}}}}]}}').ancestor END AS anc
  FROM ancestry_responses),
shaped AS (
  SELECT *, len(anc) AS n FROM parsed
  WHERE len(anc) >= 2 AND anc[1].resourceId.type = 'project' AND anc[1].resourceId.id = projectid
    AND anc[-1].resourceId.type = 'organization'
    AND len(list_filter(anc[2:-2], lambda a: a.resourceId.type IS DISTINCT FROM 'folder')) = 0),
named AS (
  SELECT s.no, s.projectid, s.fetched_at, s.n, s.i, r.node_id AS nid, r.display_name AS nm
  FROM (SELECT *, unnest(range(2, n + 1)) AS i FROM shaped) s LEFT JOIN resource_nodes r ON r.node_id = s.anc[s.i].resourceId.id),
good AS (
  SELECT no, projectid, fetched_at, max(nm) FILTER (WHERE i = n) AS organization_name,
         coalesce(list(struct_pack(folder_name := nm, folder_level := (n - i)::BIGINT) ORDER BY i DESC) FILTER (WHERE i < n), [])
           AS folder_structure
  FROM named GROUP BY no, projectid, fetched_at HAVING count(*) FILTER (WHERE nid IS NULL) = 0),
fresh AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY projectid ORDER BY fetched_at DESC NULLS LAST) = 1)
SELECT * FROM folder_hierarchy h WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.projectid = h.projectid)
UNION ALL
SELECT projectid, organization_name, folder_structure, '{DEFAULT_USER}', fetched_at FROM fresh
"""


def _process_batch(batch: DataFrame, batch_id: int, nodes: DataFrame, first: DataFrame, user: str, out: str) -> None:
    spark = batch.sparkSession
    # Numbered once and stored, so that a response keeps its number in all that follows.
    parsed = cut_lineage(H.parse_ancestry_responses(
        batch.select("projectid", "fetched_at", "response").withColumn("response_no", F.monotonically_increasing_id())))
    resolved, failures = H.resolve_from_responses(parsed, nodes, "response_no")
    origin = parsed.select("response_no", "projectid", "fetched_at")
    fresh_columns = StructType.fromDDL(FRESH_SCHEMA).fieldNames()
    write_changes(origin.join(resolved, "response_no").select(*fresh_columns), batch_id, f"{out}/resolved")
    write_changes(origin.join(failures, "response_no").select("projectid", "fetched_at", "reason"), batch_id, f"{out}/errors")

    stored = read_changes(spark, f"{out}/resolved", StructType.fromDDL(FRESH_SCHEMA))
    touched = stored.where(F.col("batch") == batch_id).select("projectid").distinct()
    latest = (stored.join(touched, "projectid", "left_semi").groupBy("projectid")
              .agg(F.max(F.struct(*fresh_columns[1:])).alias("row")).select("projectid", "row.*"))
    fresh = H.stamp_audit(latest, user, F.col("fetched_at")).drop("fetched_at")
    table = latest_table(spark, f"{out}/folder_hierarchy", first, continue_run=True)
    publish_snapshot(H.upsert_hierarchy(table, fresh), f"{out}/folder_hierarchy")


def failed_responses(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every response so far that gave no hierarchy row, with the reason."""
    out, _ = job_location(spark, JOB, table_path(tables_dir, RESPONSES), out_root)
    return read_changes(spark, f"{out}/errors", StructType.fromDDL(ERROR_SCHEMA)).drop("batch")


def stream_hierarchy_refresh(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER, project_id: str | None = None,
                             out_root: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the ancestry responses that have landed and return the current hierarchy table.

    Each project's row comes from its latest response that resolves, even if a later one fails. With
    ``project_id`` only that project's responses count, in a table and progress of their own.
    """
    source = table_path(tables_dir, RESPONSES)
    out, ck = job_location(spark, JOB, source if project_id is None else f"{source}?{project_id}", out_root, checkpoint)
    nodes, first = read_table(spark, tables_dir, NODES), read_table(spark, tables_dir, HIERARCHY)
    responses = read_stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    if project_id is not None:
        responses = responses.where(F.col("projectid") == project_id)
    query = (responses.writeStream.option("checkpointLocation", ck)
             .foreachBatch(lambda df, batch_id: _process_batch(df, batch_id, nodes, first, user, out))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return latest_table(spark, f"{out}/folder_hierarchy", first, continue_run=True)
