"""Hierarchy jobs: resolve projects through the resource tree, refresh the stored nested
hierarchy table, and report on the tree itself.

The refresh jobs publish a new snapshot of the hierarchy table (the input table is never
written), write one error row per request that could not be resolved, and stamp fresh rows
with an audit user and time. With the same inputs and the same audit parameters a rerun
produces the same table, so a job stopped part-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import costs as C
from canopy.operators import hierarchy as H
from canopy.operators.responses import USED_FIELDS, response_fields
from canopy.plans import costs as cost_jobs
from canopy.plans.costs import SEGS_SQL, money_sql
from canopy.sinks.tables import default_output_root, latest_table, new_run_id, publish_snapshot, write_new_table
from canopy.sources.files import scan_project_ids
from canopy.sources.tables import BILLING, HIERARCHY, HIERARCHY_NEXT, NODES, PROJECT_LIST, RESPONSES, read_table

DEFAULT_USER = "hierarchy-refresh"

# The walk over the tree in DuckDB: one row per (start node, id reached), then the node it is.
CHAINS_SQL = """
walk AS (
  SELECT node_id AS start_id, node_type AS start_type, parent_id AS cur, 1 AS pos,
         [node_id] AS visited, true AS via
  FROM resource_nodes WHERE node_type <> 'organization'
  UNION ALL
  SELECT w.start_id, w.start_type, n.parent_id, w.pos + 1, list_append(w.visited, w.cur),
         w.via AND n.node_type = 'folder'
  FROM walk w JOIN resource_nodes n ON n.node_id = w.cur
  WHERE n.node_type <> 'organization' AND NOT list_contains(w.visited, w.cur)
),
looked AS (
  SELECT w.*, n.node_id AS nid, n.node_type AS ntype, n.display_name AS nname
  FROM walk w LEFT JOIN resource_nodes n ON n.node_id = w.cur
),
steps AS (
  SELECT start_id, start_type, pos, cur AS ancestor_id, ntype AS ancestor_type, nname AS ancestor_name
  FROM looked WHERE nid IS NOT NULL AND NOT list_contains(visited, cur)
),
outcome AS (
  SELECT start_id, start_type,
         CASE WHEN cur IS NULL OR nid IS NULL THEN 'missing_parent'
              WHEN list_contains(visited, cur) THEN 'cycle' ELSE 'resolved' END AS status,
         cur AS org_id, pos - 1 AS depth, via
  FROM looked
  WHERE cur IS NULL OR nid IS NULL OR list_contains(visited, cur) OR ntype = 'organization'
),
resolved AS (
  SELECT start_id AS projectid, org_id, depth FROM outcome
  WHERE start_type = 'project' AND status = 'resolved' AND via
),
rsteps AS (SELECT s.*, r.org_id, r.depth FROM steps s JOIN resolved r ON r.projectid = s.start_id),
fresh AS (
  SELECT start_id AS projectid,
         max(CASE WHEN ancestor_type = 'organization' THEN ancestor_name END) AS organization_name,
         coalesce(list(struct_pack(folder_name := ancestor_name,
                                   folder_level := (depth - pos + 1)::BIGINT) ORDER BY pos DESC)
                  FILTER (WHERE ancestor_type = 'folder'), []) AS folder_structure
  FROM rsteps GROUP BY start_id
),
requested AS (
  SELECT DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS projectid FROM project_list
  WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
)
"""


def _chains(spark: SparkSession, tables_dir: str, requested: DataFrame | None = None) -> tuple[DataFrame, H.Chains]:
    nodes = read_table(spark, tables_dir, NODES)
    return nodes, H.walk_chains(nodes, requested)


PROJECT_ANCESTORS_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT start_id AS projectid, pos::INT AS pos, ancestor_type, ancestor_id FROM rsteps
"""


def project_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every resolved project, leaf first."""
    return H.project_ancestors(_chains(spark, tables_dir)[1])


PROJECT_LINEAGE_PATHS_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT start_id AS projectid, any_value(org_id) AS organization_id,
       max(CASE WHEN ancestor_type = 'organization' THEN ancestor_name END) AS organization_name,
       any_value(depth)::INT AS depth,
       '/' || string_agg(ancestor_id, '/' ORDER BY pos DESC) AS id_path,
       coalesce(string_agg('/' || ancestor_name, '' ORDER BY pos DESC)
                FILTER (WHERE ancestor_type = 'folder'), '') AS name_path
FROM rsteps GROUP BY start_id
"""


def project_lineage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-first id and folder-name paths of every resolved project."""
    return H.lineage_paths(_chains(spark, tables_dir)[1])


UNRESOLVED_PROJECTS_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT q.projectid,
       CASE WHEN o.start_id IS NULL THEN 'not_found'
            WHEN o.status = 'resolved' THEN 'missing_parent' ELSE o.status END AS reason
FROM requested q LEFT JOIN (SELECT * FROM outcome WHERE start_type = 'project') o
  ON o.start_id = q.projectid
WHERE o.start_id IS NULL OR NOT (o.status = 'resolved' AND o.via)
"""


def _requested(spark: SparkSession, tables_dir: str, request_file: str | None = None,
               project_id: str | None = None) -> DataFrame:
    """Requested ids: one given id, a text file of raw lines, or the table set's request lines."""
    if request_file is not None or project_id is not None:
        return scan_project_ids(spark, request_file, project_id)
    return H.requested_ids(read_table(spark, tables_dir, PROJECT_LIST))


def unresolved_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested project ids that cannot be resolved, with the reason."""
    requested = _requested(spark, tables_dir)
    return H.unresolved_projects(requested, *_chains(spark, tables_dir, requested))


BROKEN_TREE_NODES_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT start_id AS node_id, start_type AS node_type, status AS reason FROM outcome
WHERE status <> 'resolved'
"""


def broken_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders and projects whose chain never reaches an organization."""
    return H.broken_tree_nodes(_chains(spark, tables_dir)[1])


FOLDER_DESCENDANT_CLOSURE_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT ancestor_id, ancestor_type, start_id AS descendant_id, start_type AS descendant_type,
       pos::INT AS distance FROM steps
"""


def folder_descendant_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ancestor/descendant pairs of the tree with their distance."""
    return H.folder_descendant_closure(_chains(spark, tables_dir)[1])


FOLDER_SUBTREE_PROJECT_COUNTS_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT n.node_id, n.node_type,
       (SELECT count(*) FROM resource_nodes p WHERE p.node_type = 'project' AND p.parent_id = n.node_id)
         AS direct_projects,
       (SELECT count(DISTINCT s.start_id) FROM steps s
        WHERE s.start_type = 'project' AND s.ancestor_id = n.node_id) AS all_projects
FROM resource_nodes n WHERE n.node_type IN ('organization', 'folder')
"""


def folder_subtree_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects directly in and anywhere below every organization and folder."""
    nodes, chains = _chains(spark, tables_dir)
    return H.folder_subtree_project_counts(nodes, chains)


HIERARCHY_DEPTH_PROFILE_SQL = f"""WITH RECURSIVE {CHAINS_SQL}
SELECT org_id AS organization_id, depth::INT AS depth, count(*) AS projects FROM resolved GROUP BY ALL
"""


def hierarchy_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved projects per organization and folder depth."""
    return H.hierarchy_depth_profile(_chains(spark, tables_dir)[1])


STALE_HIERARCHY_ROWS_SQL = f"""WITH RECURSIVE {CHAINS_SQL},
cur AS (SELECT projectid, organization_name AS current_org,
               list_transform(folder_structure, lambda f: f.folder_name) AS current_folders FROM fresh),
st AS (
  SELECT projectid, create_timestamp, organization_name AS stored_org,
         coalesce((SELECT list(e.folder_name ORDER BY e.folder_level, e.folder_name)
                   FROM (SELECT unnest(folder_structure) AS e) WHERE e.folder_name IS NOT NULL), [])
           AS stored_folders
  FROM folder_hierarchy)
SELECT st.projectid, st.create_timestamp, st.stored_org, cur.current_org, st.stored_folders,
       cur.current_folders
FROM st JOIN cur ON cur.projectid = st.projectid
WHERE st.stored_org IS DISTINCT FROM cur.current_org OR st.stored_folders IS DISTINCT FROM cur.current_folders
"""


def stale_hierarchy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hierarchy rows that no longer match the current resource tree."""
    _, chains = _chains(spark, tables_dir)
    return H.stale_hierarchy_rows(read_table(spark, tables_dir, HIERARCHY), chains)


# ---------------------------------------------------------------- refresh jobs


def _audit_time(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


HIERARCHY_REFRESH_SQL = f"""WITH RECURSIVE {CHAINS_SQL},
up AS (SELECT f.* FROM fresh f JOIN requested q ON q.projectid = f.projectid)
SELECT * FROM folder_hierarchy WHERE projectid NOT IN (SELECT projectid FROM up)
UNION ALL
SELECT projectid, organization_name, folder_structure, '{DEFAULT_USER}' AS create_user,
       (SELECT max(update_time) FROM resource_nodes) AS create_timestamp
FROM up
"""


def hierarchy_refresh(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER, ts=None,
                      out_root: str | None = None, request_file: str | None = None,
                      project_id: str | None = None, continue_run: bool = False) -> DataFrame:
    """Resolve the requested projects through the tree and upsert their hierarchy rows.

    Requests are the table set's request lines, the raw lines of ``request_file``, or ``project_id``.
    With ``continue_run`` the rows go into the last published snapshot instead of the table set's. ``ts``
    defaults to the tree's latest ``update_time``, the moment the resolved names are valid
    for, which also keeps reruns identical. Publishes a new snapshot of the hierarchy table
    and writes the unresolved requests as error rows; returns the new snapshot.
    """
    requested = _requested(spark, tables_dir, request_file, project_id)
    nodes, chains = _chains(spark, tables_dir, requested)
    root = f"{out_root or default_output_root(spark)}"
    stored = latest_table(spark, f"{root}/folder_hierarchy", read_table(spark, tables_dir, HIERARCHY), continue_run)
    ts = ts if ts is not None else _audit_time(nodes, "update_time")
    resolved = H.build_folder_structure(H.resolved_projects(chains))
    fresh = H.stamp_audit(resolved, user, ts)
    run = new_run_id()
    write_new_table(H.unresolved_projects(requested, nodes, chains)
                    .select(F.lit("hierarchy").alias("stage"), F.col("projectid").alias("item_key"),
                            "reason"),
                    f"{root}/hierarchy_refresh_errors/run={run}")
    _, table = publish_snapshot(H.upsert_hierarchy(stored, fresh), f"{root}/folder_hierarchy", run)
    return table


HIERARCHY_REFRESH_CHANGES_SQL = f"""WITH RECURSIVE {CHAINS_SQL},
up AS (SELECT f.* FROM fresh f JOIN requested q ON q.projectid = f.projectid),
st AS (SELECT projectid, count(*) AS n FROM folder_hierarchy GROUP BY projectid),
same AS (
  SELECT u.projectid,
         bool_and(h.organization_name IS NOT DISTINCT FROM u.organization_name
                  AND h.folder_structure IS NOT DISTINCT FROM u.folder_structure) AS all_same
  FROM up u JOIN folder_hierarchy h ON h.projectid = u.projectid GROUP BY u.projectid)
SELECT u.projectid,
       CASE WHEN st.projectid IS NULL THEN 'inserted' WHEN same.all_same THEN 'unchanged' ELSE 'updated' END
         AS change,
       coalesce(st.n, 0) AS stored_rows, u.organization_name AS new_org,
       list_transform(u.folder_structure, lambda f: f.folder_name) AS new_folders
FROM up u LEFT JOIN st ON st.projectid = u.projectid LEFT JOIN same ON same.projectid = u.projectid
"""


def hierarchy_refresh_changes(spark: SparkSession, tables_dir: str, request_file: str | None = None) -> DataFrame:
    """What a hierarchy refresh would do to each requested project that resolves: inserted,
    updated or unchanged, with the stored rows it replaces and the new names."""
    requested = _requested(spark, tables_dir, request_file)
    _, chains = _chains(spark, tables_dir, requested)
    fresh = H.build_folder_structure(H.resolved_projects(chains))
    return H.refresh_changes(read_table(spark, tables_dir, HIERARCHY), fresh)


HIERARCHY_REFRESH_FROM_RESPONSES_SQL = """
WITH latest AS (
  SELECT projectid, arg_max(response, fetched_at) AS response FROM ancestry_responses GROUP BY projectid
),
parsed AS (
  SELECT projectid,
         CASE WHEN json_valid(response) THEN
           from_json(response, '{"ancestor": [{"resourceId": {"type": "VARCHAR", "id": "VARCHAR"}}]}').ancestor
         END AS anc
  FROM latest
),
shaped AS (
  SELECT projectid, anc, len(anc) AS n FROM parsed
  WHERE anc IS NOT NULL AND len(anc) >= 2 AND anc[1].resourceId.type = 'project'
    AND anc[1].resourceId.id = projectid AND anc[-1].resourceId.type = 'organization'
    AND len(list_filter(anc[2:-2], lambda a: a.resourceId.type IS DISTINCT FROM 'folder')) = 0
),
listed AS (
  SELECT projectid, n, i, anc[i].resourceId.type AS t, anc[i].resourceId.id AS id
  FROM (SELECT *, unnest(range(2, n + 1)) AS i FROM shaped)
),
named AS (
  SELECT l.*, r.node_id AS nid, r.display_name AS nm FROM listed l
  LEFT JOIN resource_nodes r ON r.node_id = l.id
),
fresh AS (
  SELECT projectid,
         max(CASE WHEN t = 'organization' THEN nm END) AS organization_name,
         coalesce(list(struct_pack(folder_name := nm, folder_level := (n - i)::BIGINT) ORDER BY i DESC)
                  FILTER (WHERE t = 'folder'), []) AS folder_structure
  FROM named GROUP BY projectid HAVING count(*) FILTER (WHERE nid IS NULL) = 0
),
requested AS (
  SELECT DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS projectid FROM project_list
  WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
),
up AS (SELECT f.* FROM fresh f JOIN requested q ON q.projectid = f.projectid)
SELECT * FROM folder_hierarchy WHERE projectid NOT IN (SELECT projectid FROM up)
UNION ALL
SELECT projectid, organization_name, folder_structure, 'hierarchy-refresh' AS create_user,
       (SELECT max(fetched_at) FROM ancestry_responses) AS create_timestamp
FROM up
"""


def hierarchy_refresh_from_responses(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER,
                                     ts=None, out_root: str | None = None,
                                     request_file: str | None = None, project_id: str | None = None,
                                     continue_run: bool = False) -> DataFrame:
    """Upsert the stored hierarchy from saved ancestry lookup responses, names from the tree.

    The latest response per project counts. Unparsable and error bodies are quarantined with
    their text; requests that do not resolve become error rows. ``ts`` defaults to the latest
    ``fetched_at``. Publishes a new snapshot of the hierarchy table and returns it; ``project_id``
    and ``continue_run`` work as in ``hierarchy_refresh``.
    """
    nodes = read_table(spark, tables_dir, NODES)
    responses = read_table(spark, tables_dir, RESPONSES)
    requested = _requested(spark, tables_dir, request_file, project_id)
    root = f"{out_root or default_output_root(spark)}"
    stored = latest_table(spark, f"{root}/folder_hierarchy", read_table(spark, tables_dir, HIERARCHY), continue_run)
    ts = ts if ts is not None else _audit_time(responses, "fetched_at")
    parsed = H.scan_ancestry_responses(responses)
    resolved, failures = H.resolve_from_responses(parsed, nodes)
    fresh = H.stamp_audit(resolved.join(requested, "projectid", "left_semi"), user, ts)
    run = new_run_id()
    latest = responses.groupBy("projectid").agg(F.max_by("response", "fetched_at").alias("response"))
    write_new_table(parsed.where(F.col("parse_status") != "ok")
                    .join(latest, "projectid").select("projectid", "fetched_at", "parse_status", "response"),
                    f"{root}/ancestry_quarantine/run={run}")
    unresolved = (requested.join(resolved.select("projectid"), "projectid", "left_anti")
                  .join(failures, "projectid", "left")
                  .select(F.lit("hierarchy").alias("stage"), F.col("projectid").alias("item_key"),
                          F.coalesce("reason", F.lit("no_response")).alias("reason")))
    write_new_table(unresolved, f"{root}/hierarchy_refresh_errors/run={run}")
    _, table = publish_snapshot(H.upsert_hierarchy(stored, fresh), f"{root}/folder_hierarchy", run)
    return table


ANCESTRY_RESPONSE_FIELDS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS no, fetched_at, response FROM ancestry_responses),
fields AS (
  SELECT DISTINCT r.no, r.fetched_at, regexp_replace(regexp_replace(t.fullkey, '\\[[0-9]+\\]', '[]', 'g'), '^\\$\\.?', '') AS field,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM r, json_tree(CASE WHEN json_valid(r.response) THEN r.response END) t
  WHERE t.fullkey <> '$'
  UNION ALL
  SELECT no, fetched_at, NULL, 'unparsable' FROM r WHERE NOT json_valid(response))
SELECT field, type, coalesce(field IN ({", ".join(f"'{f}'" for f in USED_FIELDS)}), false) AS used, count(*) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY field, type
"""


def ancestry_response_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that saved ancestry responses hold, with its type, how many hold it and since when.

    Fields with ``used`` false are new or not read by the hierarchy refresh.
    """
    return response_fields(read_table(spark, tables_dir, RESPONSES))


DELETE_PROJECTS_SQL = """
SELECT * FROM folder_hierarchy
WHERE projectid IN (SELECT node_id FROM resource_nodes WHERE node_type = 'project')
"""


def delete_projects(spark: SparkSession, tables_dir: str, ids=None, out_root: str | None = None) -> DataFrame:
    """Remove every stored hierarchy row of the given projects and publish the result.

    ``ids`` is a list or a DataFrame with a ``projectid`` column; by default, the projects
    that no longer exist in the resource tree (retired projects).
    """
    stored = read_table(spark, tables_dir, HIERARCHY)
    if ids is None:
        live = (read_table(spark, tables_dir, NODES).where(F.col("node_type") == "project")
                .select(F.col("node_id").alias("projectid")))
        ids = stored.select("projectid").distinct().join(live, "projectid", "left_anti")
    _, table = publish_snapshot(H.delete_projects(stored, ids),
                                f"{out_root or default_output_root(spark)}/folder_hierarchy_pruned")
    return table


def _entries_sql(table: str) -> str:
    return f"""SELECT DISTINCT projectid, organization_name, coalesce(list_transform(list_sort(list_transform(
  list_filter(folder_structure, lambda e: e.folder_name IS NOT NULL),
  lambda e: {{'l': coalesce(e.folder_level, -9223372036854775808), 'n': e.folder_name}})), lambda e: e.n), []) AS folders FROM {table}"""


HIERARCHY_SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({_entries_sql("folder_hierarchy")}), b AS ({_entries_sql("folder_hierarchy_next")}),
d AS (SELECT 'earlier' AS snapshot, * FROM (FROM a EXCEPT FROM b) UNION ALL SELECT 'later', * FROM (FROM b EXCEPT FROM a))
SELECT projectid, snapshot,
       CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.projectid IS NOT DISTINCT FROM d.projectid) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.projectid IS NOT DISTINCT FROM d.projectid) THEN 'removed'
            ELSE 'changed' END AS change,
       organization_name, folders
FROM d
"""


def hierarchy_snapshot_diff(spark: SparkSession, tables_dir: str, earlier: str = HIERARCHY, later: str = HIERARCHY_NEXT) -> DataFrame:
    """Projects whose organization or folder names differ between two published hierarchy tables."""
    return H.snapshot_diff(read_table(spark, tables_dir, earlier), read_table(spark, tables_dir, later))


HIERARCHY_FOLDER_ROWS_SQL = """
SELECT projectid, organization_name, e.folder_name, e.folder_level
FROM (SELECT projectid, organization_name, unnest(folder_structure) AS e FROM folder_hierarchy)
"""


def hierarchy_folder_rows(spark: SparkSession, tables_dir: str, level: int | None = None) -> DataFrame:
    """One row per folder entry of the stored hierarchy, optionally for one level only."""
    h = read_table(spark, tables_dir, HIERARCHY)
    rows = h.select("projectid", "organization_name", F.inline("folder_structure"))
    if level is not None:
        rows = rows.where(F.col("folder_level") == level)
    return rows.select("projectid", "organization_name", "folder_name", "folder_level")


PIVOT_FOLDER_STRUCTURE_SQL = cost_jobs.PIVOT_FOLDER_STRUCTURE_SQL


def pivot_folder_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hierarchy flattened to one row per organization name and project."""
    return C.pivot_folder_structure(read_table(spark, tables_dir, HIERARCHY))


ORG_COST_WINDOW_SQL = f"""WITH RECURSIVE {CHAINS_SQL},
b AS (SELECT project.id AS pid, project.ancestry_numbers AS path, {SEGS_SQL}[1] AS org, cost
      FROM billing_export
      WHERE project.id IN (SELECT projectid FROM resolved) AND project.ancestry_numbers IS NOT NULL)
SELECT t.total AS total_cost_by_org, p.pid AS projectid, p.org AS org_id, p.path
FROM (SELECT DISTINCT pid, org, path FROM b) p
JOIN (SELECT org, {money_sql('cost')} AS total FROM b GROUP BY org) t ON t.org IS NOT DISTINCT FROM p.org
"""


def org_cost_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization cost totals attached to every billed path of the tree's resolved projects."""
    nodes, chains = _chains(spark, tables_dir)
    return C.org_cost_window(read_table(spark, tables_dir, BILLING), H.lineage_paths(chains))
