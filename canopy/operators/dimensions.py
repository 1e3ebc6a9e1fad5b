"""Project folder dimensions derived from billing paths, and the reports that join them.

* wide dimension: one row per (project, org, level 1-4 ids) seen in billing, with names from
  the override table (keyed by level and id, the highest ``seq`` winning);
* long dimension: the wide rows unpivoted to four rows each, carrying each level's parent.

Scale notes: the dimensions are built from a ``distinct`` over billing (partial aggregation
removes repeats inside each task before the shuffle), so they grow with the number of
projects, not with usage lines. Reports that attach several levels resolve them on the small
distinct (project, path) set first and join the usage lines once at the end; AQE broadcasts
that side when its measured size allows and otherwise splits the hot project's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import paths as P
from canopy.functions.common import MONEY
from canopy.operators.joins import sized_side

LEVELS = 4

WIDE_COLUMNS = (["id", "org", "org_name"]
                + [f"folder_level_{k}_id" for k in range(1, LEVELS + 1)]
                + [f"folder_level_{k}_name" for k in range(1, LEVELS + 1)])

LONG_COLUMNS = ["projectid", "organization_id", "organization_name", "folder_id", "folder_name",
                "level", "parent_folder_id", "parent_folder_name"]


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """One name per (level, node_id): the override with the greatest ``seq``."""
    return (overrides.groupBy("level", "node_id")
            .agg(F.max_by("name", "seq").alias("name")))


def wide_dimension_ids(billing: DataFrame, min_depth: int = 0) -> DataFrame:
    """Distinct (id, org, level 1-4 ids) of billed projects whose path has >= min_depth folders."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    rows = (billing.where(F.col("project").isNotNull()
                          & F.col("project.ancestry_numbers").isNotNull())
            .select(F.col("project.id").alias("id"), segs.alias("_segs"))
            .where(P.folder_depth(F.col("_segs")) >= min_depth))
    cols = [F.col("id"), P.org_id(F.col("_segs")).alias("org")]
    cols += [c.alias(f"folder_level_{k}_id")
             for k, c in enumerate(P.level_ids(F.col("_segs"), LEVELS), start=1)]
    return rows.select(*cols).distinct()


def apply_name_overrides(wide_ids: DataFrame, overrides: DataFrame) -> DataFrame:
    """Attach the organization and level 1-4 names to wide rows from the override table.

    An override only applies at its own level: id 5 renamed at level 2 keeps no name at
    level 3. The reduced override table has one row per (level, id); each level is a left
    join against it.
    """
    names = latest_overrides(overrides)
    out = wide_ids
    id_cols = ["org"] + [f"folder_level_{k}_id" for k in range(1, LEVELS + 1)]
    name_cols = ["org_name"] + [f"folder_level_{k}_name" for k in range(1, LEVELS + 1)]
    for level, (id_col, name_col) in enumerate(zip(id_cols, name_cols)):
        lk = names.where(F.col("level") == level).select(
            F.col("node_id").alias(f"_n{level}"), F.col("name").alias(name_col))
        out = out.join(lk, out[id_col] == lk[f"_n{level}"], "left").drop(f"_n{level}")
    return out.select(*WIDE_COLUMNS)


def wide_dimension(billing: DataFrame, overrides: DataFrame, min_depth: int = 0) -> DataFrame:
    """The wide project dimension: ids from billing paths plus corrected names."""
    return apply_name_overrides(wide_dimension_ids(billing, min_depth), overrides)


def project_dimension(wide: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Select and rename wide-dimension columns into a published shape."""
    return wide.select(*[F.col(src).alias(dst) for src, dst in renames.items()])


def unpivot_levels(wide: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Wide to long in one scan: four rows per wide row, each with its parent level.

    ``level`` is the level as text, NULL when that level's folder id is NULL; level 1's parent
    is the organization. Shallow paths give padding rows, which ``drop_empty`` removes.
    """
    entries = []
    for k in range(1, LEVELS + 1):
        fid, fname = F.col(f"folder_level_{k}_id"), F.col(f"folder_level_{k}_name")
        if k == 1:
            pid, pname = F.col("org"), F.col("org_name")
        else:
            pid, pname = F.col(f"folder_level_{k - 1}_id"), F.col(f"folder_level_{k - 1}_name")
        entries.append(F.struct(
            fid.alias("folder_id"), fname.alias("folder_name"),
            F.when(fid.isNotNull(), F.lit(str(k))).alias("level"),
            pid.alias("parent_folder_id"), pname.alias("parent_folder_name")))
    long = wide.select(F.col("id").alias("projectid"), F.col("org").alias("organization_id"),
                       F.col("org_name").alias("organization_name"), F.inline(F.array(*entries)))
    if drop_empty:
        long = long.where(F.col("level").isNotNull())
    return long.select(*LONG_COLUMNS)


def long_dimension(billing: DataFrame, overrides: DataFrame, min_depth: int = 0) -> DataFrame:
    """The long project dimension: the wide dimension unpivoted to four rows per project and path."""
    return unpivot_levels(wide_dimension(billing, overrides, min_depth))


def pivot_levels(long: DataFrame) -> DataFrame:
    """Long to wide: the greatest folder name per level, per organization name and project."""
    aggs = [F.max(F.when(F.col("level") == str(k), F.col("folder_name"))).alias(f"folder_level_{k}")
            for k in range(1, LEVELS + 1)]
    return (long.groupBy("projectid", "organization_name").agg(*aggs)
            .select("projectid", "organization_name",
                    *[f"folder_level_{k}" for k in range(1, LEVELS + 1)]))


def child_folders(long: DataFrame, parent_name: str) -> DataFrame:
    """Distinct names of folders directly below folders (or an organization) named ``parent_name``."""
    return (long.where((F.col("parent_folder_name") == parent_name) & F.col("folder_name").isNotNull())
            .select("folder_name").distinct())


def projects_per_folder(long: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct projects under each folder name (namesakes merge); all names when none given."""
    rows = long.where(F.col("folder_name").isNotNull())
    if names is not None:
        rows = rows.where(F.col("folder_name").isin(list(dict.fromkeys(names))))
    return rows.groupBy("folder_name").agg(F.count_distinct("projectid").alias("projects"))


# ---------------------------------------------------------------- billing joined to dimensions


def _billed(billing: DataFrame) -> DataFrame:
    return billing.where(F.col("project").isNotNull())


def _project_costs(billing: DataFrame) -> DataFrame:
    return (_billed(billing).groupBy(F.col("project.id").alias("_pid"))
            .agg(F.sum(F.col("cost").cast(MONEY)).alias("_cost")))


def cost_by_folder(billing: DataFrame, long: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Cost per folder name: every (usage line, long row with that name) pair counts.

    Usage lines are summed per project before the join, so the join sees one row per
    project; a project with n long rows of that name contributes n times its cost.
    """
    rows = long.where(F.col("folder_name").isNotNull())
    if names is not None:
        rows = rows.where(F.col("folder_name").isin(list(dict.fromkeys(names))))
    per_project = _project_costs(billing)
    pairs = rows.join(per_project, rows["projectid"] == per_project["_pid"])
    return (pairs.groupBy("folder_name")
            .agg(F.sum("_cost").cast("double").alias("total_cost")))


def cost_by_folder_id(billing: DataFrame, long: DataFrame) -> DataFrame:
    """Cost per folder id and level, each usage line counted once, under the folders of its own path.

    A project that moved has its earlier cost under its earlier folders. Names come from the long
    dimension; folders that share a name stay apart. Lines are summed per project and path first.
    """
    segs = P.segments(F.col("path"))
    summed = (_billed(billing).groupBy(F.col("project.id").alias("projectid"), F.col("project.ancestry_numbers").alias("path"))
              .agg(F.sum(F.col("cost").cast(MONEY)).alias("_cost")))
    levels = F.array(*[F.struct(F.lit(str(k)).alias("level"), c.alias("folder_id"))
                       for k, c in enumerate(P.level_ids(segs, LEVELS), start=1)])
    costs = (summed.select("projectid", "_cost", F.inline(levels)).where(F.col("folder_id").isNotNull())
             .groupBy("folder_id", "level")
             .agg(F.count_distinct("projectid").alias("projects"), F.sum("_cost").cast("double").alias("total_cost")))
    names = (long.where(F.col("folder_id").isNotNull()).groupBy("folder_id", "level")
             .agg(F.max("folder_name").alias("folder_name")))
    return costs.join(names, ["folder_id", "level"], "left").select("folder_id", "level", "folder_name", "projects", "total_cost")


def cost_for_folder(billing: DataFrame, long: DataFrame, name: str) -> DataFrame:
    """One row: the folder name and its total cost (NULL when nothing matches)."""
    rows = long.where(F.col("folder_name") == name)
    per_project = _project_costs(billing)
    pairs = rows.join(per_project, rows["projectid"] == per_project["_pid"])
    return (pairs.agg(F.sum("_cost").cast("double").alias("total_cost"))
            .select(F.lit(name).alias("folder_name"), "total_cost"))


def folder_cost_report(billing: DataFrame, long: DataFrame) -> DataFrame:
    """Each usage line repeated for every long row of its project (padding rows included)."""
    b = _billed(billing).select(
        F.col("project.id").alias("project_id"), F.col("project.name").alias("project_name"),
        "cost", "usage_start_time", "usage_end_time")
    d = sized_side(long.select("projectid", "organization_name", "folder_id", "folder_name", "level",
                               "parent_folder_name"))
    return (b.join(d, b["project_id"] == d["projectid"])
            .select("project_id", "project_name", "cost", "usage_start_time", "usage_end_time",
                    "organization_name", "folder_id", "folder_name", "level", "parent_folder_name"))


def cost_lines_with_level_names(billing: DataFrame, wide: DataFrame) -> DataFrame:
    """Usage lines joined to the wide dimension on project id (a project under two paths pairs twice)."""
    b = _billed(billing).select(F.col("project.id").alias("project_id"), "cost", "usage_start_time")
    w = sized_side(wide.select(F.col("id").alias("_id"), "org_name",
                               *[f"folder_level_{k}_name" for k in range(1, LEVELS + 1)]))
    return b.join(w, b["project_id"] == w["_id"]).drop("_id")


def _distinct_paths(billing: DataFrame) -> DataFrame:
    """Distinct (project, path) of billed projects with org and level 1-4 ids."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    cols = [F.col("project.id").alias("_pid"), F.col("project.ancestry_numbers").alias("_path"),
            P.org_id(segs).alias("_org")]
    cols += [c.alias(f"_l{k}") for k, c in enumerate(P.level_ids(segs, LEVELS), start=1)]
    return _billed(billing).select(*cols).distinct()


def _level_matches(paths: DataFrame, long: DataFrame, how: str) -> DataFrame:
    """For each (project, path), one row per combination of long-row matches at levels 1-4."""
    out = paths
    for k in range(1, LEVELS + 1):
        lk = long.where(F.col("level") == str(k)).select(
            F.col("projectid").alias(f"_p{k}"), F.col("organization_id").alias(f"_o{k}"),
            F.col("folder_id").alias(f"_f{k}"), F.col("folder_name").alias(f"level_{k}_name"),
            F.col("organization_name").alias(f"_on{k}"))
        cond = ((out["_pid"] == lk[f"_p{k}"]) & (out["_org"] == lk[f"_o{k}"])
                & (out[f"_l{k}"] == lk[f"_f{k}"]))
        out = out.join(lk, cond, how).drop(f"_p{k}", f"_o{k}", f"_f{k}")
    return out


def cost_lines_all_four_levels(billing: DataFrame, long: DataFrame) -> DataFrame:
    """Usage lines of projects four or more levels deep, with each level's name (inner joins)."""
    paths = _distinct_paths(billing).where(F.col("_l4").isNotNull())
    combos = sized_side(_level_matches(paths, long, "inner"))
    b = _billed(billing).select(F.col("project.id").alias("project_id"),
                                F.col("project.ancestry_numbers").alias("_bpath"),
                                "cost", "usage_start_time")
    j = b.join(combos, (b["project_id"] == combos["_pid"]) & (b["_bpath"] == combos["_path"]))
    return j.select("project_id", "cost", "usage_start_time",
                    F.col("_on1").alias("organization_name"),
                    *[f"level_{k}_name" for k in range(1, LEVELS + 1)])


def cost_lines_with_levels_left(billing: DataFrame, long: DataFrame) -> DataFrame:
    """Every billed usage line with level 1-4 names where the long dimension has them (left joins)."""
    combos = sized_side(_level_matches(_distinct_paths(billing), long, "left"))
    b = _billed(billing).select(F.col("project.id").alias("project_id"),
                                F.col("project.ancestry_numbers").alias("_bpath"),
                                "cost", "usage_start_time")
    j = b.join(combos, b["project_id"].eqNullSafe(combos["_pid"]) & b["_bpath"].eqNullSafe(combos["_path"]))
    return j.select("project_id", "cost", "usage_start_time", F.col("_org").alias("organization_id"),
                    *[f"level_{k}_name" for k in range(1, LEVELS + 1)])


def cost_lines_per_ancestor_folder(billing: DataFrame, long: DataFrame) -> DataFrame:
    """One row per usage line and each long row of its project, org and any of its level ids."""
    paths = _distinct_paths(billing)
    ids = paths.select("_pid", "_path", "_org",
                       F.explode(F.array_distinct(F.array_compact(
                           F.array(*[F.col(f"_l{k}") for k in range(1, LEVELS + 1)])))).alias("_fid"))
    d = long.select("projectid", "organization_id", "folder_id", "folder_name", "level",
                    "parent_folder_name")
    matched = sized_side(ids.join(d, (ids["_pid"] == d["projectid"]) & (ids["_org"] == d["organization_id"])
                                  & (ids["_fid"] == d["folder_id"])))
    b = _billed(billing).select(F.col("project.id").alias("project_id"),
                                F.col("project.ancestry_numbers").alias("_bpath"),
                                "cost", "usage_start_time")
    j = b.join(matched, (b["project_id"] == matched["_pid"]) & (b["_bpath"] == matched["_path"]))
    return j.select("project_id", "cost", "usage_start_time", "folder_id", "folder_name", "level",
                    "parent_folder_name")


def level_sparse_cost_lines(billing: DataFrame, long: DataFrame) -> DataFrame:
    """Usage lines repeated per non-padding long row, the name placed in its own level's column."""
    b = _billed(billing).select(F.col("project.id").alias("project_id"), "cost", "usage_start_time")
    d = sized_side(long.where(F.col("level").isNotNull()).select("projectid", "level", "folder_name"))
    j = b.join(d, b["project_id"] == d["projectid"])
    return j.select("project_id", "cost", "usage_start_time", "level",
                    *[F.when(F.col("level") == str(k), F.col("folder_name")).alias(f"level_{k}_name")
                      for k in range(1, LEVELS + 1)])
