"""Dimension jobs: build the wide and long project dimensions from billing paths and the
reports that join usage lines to them.

Parameters a caller leaves out default to the busiest value in the data (see
``canopy.plans.params``); name lists default to every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import dimensions as D
from canopy.operators.hierarchy import stamp_audit
from canopy.plans.costs import SEGS_SQL, money_sql
from canopy.plans.params import top_value
from canopy.sinks.tables import default_output_root, new_run_id, write_new_table
from canopy.sources.tables import BILLING, OVERRIDES, read_table


def wide_sql(min_depth: int = 0) -> str:
    """The wide dimension in DuckDB SQL for paths with at least ``min_depth`` folders."""
    return f"""
WITH p AS (
  SELECT DISTINCT project.id AS id, segs[1] AS org, segs[2] AS l1, segs[3] AS l2, segs[4] AS l3,
         segs[5] AS l4
  FROM (SELECT project, {SEGS_SQL} AS segs FROM billing_export
        WHERE project IS NOT NULL AND project.ancestry_numbers IS NOT NULL)
  WHERE len(segs) - 1 >= {int(min_depth)}),
ov AS (SELECT level, node_id, arg_max(name, seq) AS name FROM name_overrides GROUP BY level, node_id)
SELECT p.id, p.org, o0.name AS org_name,
       p.l1 AS folder_level_1_id, p.l2 AS folder_level_2_id, p.l3 AS folder_level_3_id,
       p.l4 AS folder_level_4_id,
       o1.name AS folder_level_1_name, o2.name AS folder_level_2_name,
       o3.name AS folder_level_3_name, o4.name AS folder_level_4_name
FROM p
LEFT JOIN ov o0 ON o0.level = 0 AND o0.node_id = p.org
LEFT JOIN ov o1 ON o1.level = 1 AND o1.node_id = p.l1
LEFT JOIN ov o2 ON o2.level = 2 AND o2.node_id = p.l2
LEFT JOIN ov o3 ON o3.level = 3 AND o3.node_id = p.l3
LEFT JOIN ov o4 ON o4.level = 4 AND o4.node_id = p.l4
"""


WIDE_DIMENSION_SQL = wide_sql(0)

LONG_DIMENSION_SQL = f"""
WITH w AS ({WIDE_DIMENSION_SQL})
SELECT id AS projectid, org AS organization_id, org_name AS organization_name,
       folder_level_1_id AS folder_id, folder_level_1_name AS folder_name,
       CASE WHEN folder_level_1_id IS NOT NULL THEN '1' END AS level,
       org AS parent_folder_id, org_name AS parent_folder_name FROM w
UNION ALL
SELECT id, org, org_name, folder_level_2_id, folder_level_2_name,
       CASE WHEN folder_level_2_id IS NOT NULL THEN '2' END, folder_level_1_id, folder_level_1_name FROM w
UNION ALL
SELECT id, org, org_name, folder_level_3_id, folder_level_3_name,
       CASE WHEN folder_level_3_id IS NOT NULL THEN '3' END, folder_level_2_id, folder_level_2_name FROM w
UNION ALL
SELECT id, org, org_name, folder_level_4_id, folder_level_4_name,
       CASE WHEN folder_level_4_id IS NOT NULL THEN '4' END, folder_level_3_id, folder_level_3_name FROM w
"""

DIMENSION_BUILD_SQL = LONG_DIMENSION_SQL


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, BILLING), read_table(spark, tables_dir, OVERRIDES)


def _long(spark: SparkSession, tables_dir: str, min_depth: int = 0) -> tuple[DataFrame, DataFrame]:
    billing, overrides = _inputs(spark, tables_dir)
    return billing, D.long_dimension(billing, overrides, min_depth)


def wide_dimension(spark: SparkSession, tables_dir: str, min_depth: int = 0,
                   out_root: str | None = None) -> DataFrame:
    """The wide project dimension, written as a new table."""
    billing, overrides = _inputs(spark, tables_dir)
    wide = D.wide_dimension(billing, overrides, min_depth)
    root = out_root or default_output_root(spark)
    return write_new_table(wide, f"{root}/wide_dimension/run={new_run_id()}")


def dimension_build(spark: SparkSession, tables_dir: str, min_depth: int = 0,
                    out_root: str | None = None, wide_path: str | None = None,
                    long_path: str | None = None) -> DataFrame:
    """Writes the wide dimension and its long form as new tables; returns the long table.

    Either target path may be given; an existing table there is never replaced.
    """
    billing, overrides = _inputs(spark, tables_dir)
    root = f"{out_root or default_output_root(spark)}/dimension_build/run={new_run_id()}"
    wide = write_new_table(D.wide_dimension(billing, overrides, min_depth), wide_path or f"{root}/wide")
    return write_new_table(D.unpivot_levels(wide), long_path or f"{root}/long")


FOLDER_COST_REPORT_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL})
SELECT b.project.id AS project_id, b.project.name AS project_name, b.cost, b.usage_start_time,
       b.usage_end_time, l.organization_name, l.folder_id, l.folder_name, l.level, l.parent_folder_name
FROM billing_export b JOIN l ON l.projectid = b.project.id
WHERE b.project IS NOT NULL
"""


def folder_cost_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Per-level cost report (each usage line once per long row of its project), written as a
    new table. Cost repeats across levels and must not be summed across them."""
    billing, long = _long(spark, tables_dir)
    root = out_root or default_output_root(spark)
    return write_new_table(D.folder_cost_report(billing, long),
                           f"{root}/folder_cost_report/run={new_run_id()}")


def _top_long_name(long: DataFrame) -> str | None:
    return top_value(long, F.col("folder_name"))


TOP_FOLDER_NAME_SQL = f"""(SELECT folder_name FROM ({LONG_DIMENSION_SQL}) WHERE folder_name IS NOT NULL
  GROUP BY folder_name ORDER BY count(*) DESC, folder_name LIMIT 1)"""

COST_FOR_FOLDER_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL}), s AS (SELECT {TOP_FOLDER_NAME_SQL} AS name)
SELECT (SELECT name FROM s) AS folder_name,
       (SELECT {money_sql('b.cost')} FROM billing_export b JOIN l ON l.projectid = b.project.id
        WHERE l.folder_name = (SELECT name FROM s)) AS total_cost
"""


def cost_for_folder(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Total cost of the projects under folders with this name (default: the most common name)."""
    billing, long = _long(spark, tables_dir)
    return D.cost_for_folder(billing, long, name if name is not None else _top_long_name(long))


COST_BY_FOLDER_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL})
SELECT l.folder_name, {money_sql('b.cost')} AS total_cost
FROM billing_export b JOIN l ON l.projectid = b.project.id
WHERE l.folder_name IS NOT NULL GROUP BY l.folder_name
"""


def cost_by_folder(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Cost per folder name for a list of names (default: every name)."""
    billing, long = _long(spark, tables_dir)
    return D.cost_by_folder(billing, long, names)


COST_BY_FOLDER_ID_SQL = f"""
WITH l AS (SELECT folder_id, level, max(folder_name) AS folder_name FROM ({LONG_DIMENSION_SQL}) GROUP BY ALL),
b AS (SELECT project.id AS pid, cost, {SEGS_SQL} AS segs FROM billing_export WHERE project IS NOT NULL),
f AS (SELECT pid, cost, segs[k + 1] AS folder_id, k::VARCHAR AS level FROM b, range(1, 5) AS r(k))
SELECT f.folder_id, f.level, max(l.folder_name) AS folder_name, count(DISTINCT f.pid) AS projects,
       sum(f.cost::DECIMAL(24,6))::DOUBLE AS total_cost
FROM f LEFT JOIN l ON l.folder_id = f.folder_id AND l.level = f.level WHERE f.folder_id IS NOT NULL GROUP BY f.folder_id, f.level
"""


def cost_by_folder_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per folder id and level (folders sharing a name stay apart), with the folder's
    corrected name and its number of billed projects."""
    billing, long = _long(spark, tables_dir)
    return D.cost_by_folder_id(billing, long)


PROJECTS_PER_FOLDER_SQL = f"""
SELECT folder_name, count(DISTINCT projectid) AS projects FROM ({LONG_DIMENSION_SQL})
WHERE folder_name IS NOT NULL GROUP BY folder_name
"""


def projects_per_folder(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Distinct projects under each folder name in a list (default: every name)."""
    _, long = _long(spark, tables_dir)
    return D.projects_per_folder(long, names)


TOP_PARENT_NAME_SQL = f"""(SELECT parent_folder_name FROM ({LONG_DIMENSION_SQL})
  WHERE folder_name IS NOT NULL AND parent_folder_name IS NOT NULL
  GROUP BY parent_folder_name ORDER BY count(*) DESC, parent_folder_name LIMIT 1)"""

CHILD_FOLDERS_SQL = f"""
SELECT DISTINCT folder_name FROM ({LONG_DIMENSION_SQL})
WHERE folder_name IS NOT NULL AND parent_folder_name = {TOP_PARENT_NAME_SQL}
"""


def child_folders(spark: SparkSession, tables_dir: str, parent_name: str | None = None) -> DataFrame:
    """Distinct folder names directly below folders named ``parent_name`` (default: the most
    common parent name)."""
    _, long = _long(spark, tables_dir)
    if parent_name is None:
        parent_name = top_value(long.where(F.col("folder_name").isNotNull()),
                                F.col("parent_folder_name"))
    return D.child_folders(long, parent_name)


PIVOT_LEVEL_NAMES_SQL = f"""
SELECT projectid, organization_name,
       max(CASE WHEN level = '1' THEN folder_name END) AS folder_level_1,
       max(CASE WHEN level = '2' THEN folder_name END) AS folder_level_2,
       max(CASE WHEN level = '3' THEN folder_name END) AS folder_level_3,
       max(CASE WHEN level = '4' THEN folder_name END) AS folder_level_4
FROM ({LONG_DIMENSION_SQL}) GROUP BY projectid, organization_name
"""


def pivot_level_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long dimension back to one row per organization name and project."""
    _, long = _long(spark, tables_dir)
    return D.pivot_levels(long)


COST_LINES_WITH_LEVEL_NAMES_SQL = f"""
WITH w AS ({WIDE_DIMENSION_SQL})
SELECT b.project.id AS project_id, b.cost, b.usage_start_time, w.org_name, w.folder_level_1_name,
       w.folder_level_2_name, w.folder_level_3_name, w.folder_level_4_name
FROM billing_export b JOIN w ON w.id = b.project.id
"""


def cost_lines_with_level_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines with organization and level 1-4 names from the wide dimension."""
    billing, overrides = _inputs(spark, tables_dir)
    return D.cost_lines_with_level_names(billing, D.wide_dimension(billing, overrides))


def _level_join_sql(kind: str) -> str:
    joins = "\n".join(
        f"{kind} JOIN l l{k} ON l{k}.projectid = b.pid AND l{k}.organization_id = b.segs[1] "
        f"AND l{k}.folder_id = b.segs[{k + 1}] AND l{k}.level = '{k}'"
        for k in range(1, 5))
    return joins


COST_LINES_ALL_FOUR_LEVELS_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL}),
b AS (SELECT project.id AS pid, cost, usage_start_time, {SEGS_SQL} AS segs FROM billing_export
      WHERE project IS NOT NULL)
SELECT b.pid AS project_id, b.cost, b.usage_start_time, l1.organization_name,
       l1.folder_name AS level_1_name, l2.folder_name AS level_2_name,
       l3.folder_name AS level_3_name, l4.folder_name AS level_4_name
FROM b {_level_join_sql("INNER")}
WHERE b.segs[5] IS NOT NULL
"""


def cost_lines_all_four_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines of projects at least four levels deep, with each level's name."""
    billing, long = _long(spark, tables_dir)
    return D.cost_lines_all_four_levels(billing, long)


COST_LINES_WITH_LEVELS_LEFT_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL}),
b AS (SELECT project.id AS pid, cost, usage_start_time, {SEGS_SQL} AS segs FROM billing_export
      WHERE project IS NOT NULL)
SELECT b.pid AS project_id, b.cost, b.usage_start_time, b.segs[1] AS organization_id,
       l1.folder_name AS level_1_name, l2.folder_name AS level_2_name,
       l3.folder_name AS level_3_name, l4.folder_name AS level_4_name
FROM b {_level_join_sql("LEFT")}
"""


def cost_lines_with_levels_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every billed usage line with level 1-4 names, NULL where a level has no match."""
    billing, long = _long(spark, tables_dir)
    return D.cost_lines_with_levels_left(billing, long)


COST_LINES_PER_ANCESTOR_FOLDER_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL}),
b AS (SELECT project.id AS pid, cost, usage_start_time, {SEGS_SQL} AS segs FROM billing_export
      WHERE project IS NOT NULL)
SELECT b.pid AS project_id, b.cost, b.usage_start_time, l.folder_id, l.folder_name, l.level,
       l.parent_folder_name
FROM b JOIN l ON l.projectid = b.pid AND l.organization_id = b.segs[1]
  AND list_contains(list_slice(b.segs, 2, 5), l.folder_id)
"""


def cost_lines_per_ancestor_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usage line and each of its ancestor folders in the long dimension."""
    billing, long = _long(spark, tables_dir)
    return D.cost_lines_per_ancestor_folder(billing, long)


LEVEL_SPARSE_COST_LINES_SQL = f"""
WITH l AS ({LONG_DIMENSION_SQL})
SELECT b.project.id AS project_id, b.cost, b.usage_start_time, l.level,
       CASE WHEN l.level = '1' THEN l.folder_name END AS level_1_name,
       CASE WHEN l.level = '2' THEN l.folder_name END AS level_2_name,
       CASE WHEN l.level = '3' THEN l.folder_name END AS level_3_name,
       CASE WHEN l.level = '4' THEN l.folder_name END AS level_4_name
FROM billing_export b JOIN l ON l.projectid = b.project.id
WHERE b.project IS NOT NULL AND l.level IS NOT NULL
"""


def level_sparse_cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines per level with the folder name in its own level's column."""
    billing, long = _long(spark, tables_dir)
    return D.level_sparse_cost_lines(billing, long)


PUBLISH_USER = "dimension-publish"

PUBLISHED_DIMENSION_SQL = f"""
SELECT id AS projectid, org AS organization_id, folder_level_1_id, folder_level_2_id, folder_level_3_id, folder_level_4_id,
       org_name AS organization_name, folder_level_1_name, folder_level_2_name, folder_level_3_name, folder_level_4_name,
       '{PUBLISH_USER}' AS create_user, (SELECT max(export_time) FROM billing_export) AS create_timestamp
FROM ({WIDE_DIMENSION_SQL})
"""


def published_dimension(spark: SparkSession, tables_dir: str, user: str = PUBLISH_USER, ts=None,
                        out_root: str | None = None) -> DataFrame:
    """Publish the wide dimension for other teams, stamped with who published it and when.

    Writes two new tables: the dimension, which is returned, and one with project ids and names only.
    ``ts`` defaults to the latest export in billing, which keeps reruns identical.
    """
    billing, overrides = _inputs(spark, tables_dir)
    ts = ts if ts is not None else billing.agg(F.max("export_time")).first()[0]
    ids, names = [[f"folder_level_{k}_{part}" for k in range(1, D.LEVELS + 1)] for part in ("id", "name")]
    rows = D.wide_dimension(billing, overrides).select(
        F.col("id").alias("projectid"), F.col("org").alias("organization_id"), *ids, F.col("org_name").alias("organization_name"), *names)
    root = f"{out_root or default_output_root(spark)}/published_dimension/run={new_run_id()}"
    table = write_new_table(stamp_audit(rows, user, ts), f"{root}/dimension")
    write_new_table(table.select("projectid", "organization_name", *names, "create_user", "create_timestamp"), f"{root}/names")
    return table
