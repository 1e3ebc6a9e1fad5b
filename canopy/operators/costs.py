"""Cost analytics over the billing export.

Every function takes the raw billing export DataFrame (nested ``project``, ``service``,
``sku``, ``invoice`` structs and a ``credits`` array) and returns a DataFrame. Money is summed
exactly (see ``canopy.functions.common.money_sum``) and reported as double.

Scale notes: aggregations rely on Spark's partial (map-side) aggregation, so a hot project or
organization is combined inside each task before the shuffle. Where a report needs both row
detail and a group total (``project_share_of_org_cost``) the total is computed by a separate
aggregate and joined back instead of a window over raw rows, which would put a whole
organization into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import paths as P
from canopy.functions.common import MONEY, credit_total, money_sum, strip_ws, utc_date
from canopy.operators.joins import sized_side

GROSS = " Gross"  # the gross entry's type, with its leading space, as downstream reports expect

LEDGER_COLUMNS = [
    "billing_account_id", "service_id", "sku_id", "usage_start_time", "usage_end_time",
    "project_id", "ancestry_numbers", "cost", "currency", "cost_metric_type", "credit_amount",
    "invoice_month", "cost_type",
]


def _utc(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def _as_date(d: dt.date | str | None) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(d)


# ---------------------------------------------------------------- ledger and report


def cost_credit_ledger(billing: DataFrame) -> DataFrame:
    """Gross rows plus one row per named credit, in a single scan.

    Each usage line yields an entry ``(' Gross', cost, 0)`` followed by ``(name, 0, amount)``
    for every credit whose name is not NULL; ``inline`` turns the entries into rows. Repeated
    lines and repeated credits are all kept, so ``sum(cost)`` equals the billing total.
    """
    entry = "struct<cost_metric_type:string,cost:double,credit_amount:double>"
    gross = F.array(F.struct(F.lit(GROSS).alias("cost_metric_type"),
                             F.col("cost").cast("double").alias("cost"),
                             F.lit(0.0).alias("credit_amount")))
    named = F.transform(
        F.filter(F.coalesce(F.col("credits"), F.array()), lambda c: c["name"].isNotNull()),
        lambda c: F.struct(c["name"].alias("cost_metric_type"), F.lit(0.0).alias("cost"),
                           c["amount"].cast("double").alias("credit_amount")),
    )
    entries = F.concat(gross.cast(f"array<{entry}>"), named.cast(f"array<{entry}>"))
    return (
        billing.select(
            "billing_account_id",
            F.col("service.id").alias("service_id"),
            F.col("sku.id").alias("sku_id"),
            "usage_start_time", "usage_end_time",
            F.col("project.id").alias("project_id"),
            F.col("project.ancestry_numbers").alias("ancestry_numbers"),
            "currency",
            F.col("invoice.month").alias("invoice_month"),
            "cost_type",
            F.inline(entries),
        )
        .select(*LEDGER_COLUMNS)
    )


def pivot_folder_structure(hierarchy: DataFrame,
                           level_names: tuple[str, ...] = ("SVP", "VP", "Sr_Dir", "Dir")) -> DataFrame:
    """Nested hierarchy to one row per (organization_name, projectid) with one name per level.

    The column for level k holds the greatest ``folder_name`` among the group's elements with
    ``folder_level = k``; deeper levels are ignored and a project without folders still gives
    a row. Each stored row is reduced with array functions first, so no explode is needed.
    """
    fs = F.coalesce(F.col("folder_structure"),
                    F.array().cast("array<struct<folder_name:string,folder_level:bigint>>"))
    def at_level(k: int):
        return lambda e: e["folder_level"] == k

    per_row = [
        F.array_max(F.transform(F.filter(fs, at_level(k)), lambda e: e["folder_name"])).alias(name)
        for k, name in enumerate(level_names, start=1)
    ]
    return (
        hierarchy.select("organization_name", "projectid", *per_row)
        .groupBy("organization_name", "projectid")
        .agg(*[F.max(n).alias(n) for n in level_names])
    )


def cost_usage_by_hierarchy(billing: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The cost report: ledger rows left-joined to the pivoted stored hierarchy on project id.

    A project stored under two organization names matches both groups. The pivot has one row
    per project; it is broadcast when its counted size allows, so the usage lines are never
    shuffled, and otherwise both sides are shuffled with skew splitting for the hot project,
    and no task holds more than its part of the pivot.
    """
    ledger = cost_credit_ledger(billing)
    pivot = sized_side(pivot_folder_structure(hierarchy), above="shuffle_hash")
    return ledger.join(pivot, ledger["project_id"] == pivot["projectid"], "left")


# ---------------------------------------------------------------- filters


def filter_by_value(rows: DataFrame, column: str, values) -> DataFrame:
    """Equality or ``IN`` filter on one column, compared exactly."""
    vals = [values] if isinstance(values, str) else list(values)
    return rows.where(F.col(column).isin(vals))


def filter_under_ancestor(billing: DataFrame, node_id: str) -> DataFrame:
    """Rows whose path has ``node_id`` as a whole segment; NULL paths never match."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    return billing.where(F.coalesce(P.is_under(segs, node_id), F.lit(False)))


def filter_usage_dates(billing: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Rows whose usage starts on a UTC date within [date_from, date_to], both inclusive.

    Written as a range on the raw timestamp so Parquet statistics can skip row groups.
    """
    d0, d1 = _as_date(date_from), _as_date(date_to)
    ts = F.col("usage_start_time")
    if d0 is not None:
        billing = billing.where(ts >= F.lit(_utc(d0)))
    if d1 is not None:
        billing = billing.where(ts < F.lit(_utc(d1 + dt.timedelta(days=1))))
    return billing


def filter_path_depth(billing: DataFrame, min_folders: int) -> DataFrame:
    """Rows with a non-NULL path holding at least ``min_folders`` folder segments."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    return billing.where(F.col("project.ancestry_numbers").isNotNull()
                         & (P.folder_depth(segs) >= min_folders))


def path_slice(path, pos: int, length: int):
    """Fixed-offset slice of a path (1-based), for listing or filtering by prefix."""
    return F.substring(F.col(path) if isinstance(path, str) else path, pos, length)


def path_to_levels(billing: DataFrame, levels: int = 4) -> DataFrame:
    """Adds ``org_id`` and ``level_1_id``..``level_<levels>_id`` from the path (NULL past its depth)."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    cols = {"org_id": P.org_id(segs)}
    for k, c in enumerate(P.level_ids(segs, levels), start=1):
        cols[f"level_{k}_id"] = c
    return billing.withColumns(cols)


# ---------------------------------------------------------------- scalar totals


def cost_for_project(billing: DataFrame, project_id: str) -> DataFrame:
    """One row: the project id and its total cost (NULL when it has no rows)."""
    return (billing.where(F.col("project.id") == F.lit(project_id))
            .agg(money_sum("cost").alias("total_cost"))
            .select(F.lit(project_id).alias("projectid"), "total_cost"))


def cost_under_ancestor(billing: DataFrame, node_id: str, date_from=None, date_to=None) -> DataFrame:
    """One row: the node id and the total cost of every row below it, optionally by usage date."""
    rows = filter_usage_dates(filter_under_ancestor(billing, node_id), date_from, date_to)
    return (rows.agg(money_sum("cost").alias("total_cost"))
            .select(F.lit(node_id).alias("node_id"), "total_cost"))


def billing_under_ancestor(billing: DataFrame, node_id: str) -> DataFrame:
    """Usage lines of every project below a node (whole-segment match)."""
    return filter_under_ancestor(billing, node_id).select(
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        "usage_start_time",
        F.col("sku.id").alias("sku_id"),
        "cost", "currency",
        F.col("project.ancestry_numbers").alias("ancestry_numbers"),
    )


def row_count(rows: DataFrame, project_id: str | None = None, column: str = "project.id") -> DataFrame:
    """One row: the number of rows, overall or for one project."""
    if project_id is not None:
        rows = rows.where(F.col(column) == F.lit(project_id))
    return rows.agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of some (possibly nested) columns, e.g. projects, paths, levels."""
    return rows.select(*[F.col(c).alias(c.replace(".", "_")) for c in columns]).distinct()


def order_by_project(rows: DataFrame, column: str = "projectid") -> DataFrame:
    """A report sorted by project id, ascending (a range-partitioned global sort)."""
    return rows.orderBy(F.col(column).asc())


def row_counts_by_project(billing: DataFrame) -> DataFrame:
    """Usage lines per project id, NULL (account-level charges) as its own group."""
    return (billing.groupBy(F.col("project.id").alias("project_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- grouped reports


def _with_path_columns(billing: DataFrame) -> DataFrame:
    segs = P.segments(F.col("project.ancestry_numbers"))
    return billing.withColumns({"_org": P.org_id(segs), "_l1": P.segment(segs, 1)})


def daily_net_cost_by_org(billing: DataFrame) -> DataFrame:
    """Gross, credits and net cost per UTC usage day, organization and currency."""
    b = _with_path_columns(billing)
    return (
        b.groupBy(utc_date("usage_start_time").alias("usage_date"), F.col("_org").alias("org_id"),
                  "currency")
        .agg(F.sum(F.col("cost").cast(MONEY)).alias("_g"), F.sum(credit_total("credits")).alias("_c"))
        .select("usage_date", "org_id", "currency",
                F.col("_g").cast("double").alias("gross"),
                F.col("_c").cast("double").alias("credits"),
                (F.col("_g") + F.col("_c")).cast("double").alias("net"))
    )


def monthly_cost_by_level1_folder(billing: DataFrame) -> DataFrame:
    """Gross, credits and net cost per invoice month, organization, level-1 folder and currency."""
    b = _with_path_columns(billing)
    return (
        b.groupBy(F.col("invoice.month").alias("invoice_month"), F.col("_org").alias("org_id"),
                  F.col("_l1").alias("folder_id"), "currency")
        .agg(F.sum(F.col("cost").cast(MONEY)).alias("_g"), F.sum(credit_total("credits")).alias("_c"))
        .select("invoice_month", "org_id", "folder_id", "currency",
                F.col("_g").cast("double").alias("gross"),
                F.col("_c").cast("double").alias("credits"),
                (F.col("_g") + F.col("_c")).cast("double").alias("net"))
    )


def cost_by_service_and_level1_folder(billing: DataFrame) -> DataFrame:
    """Usage lines and cost per service description, level-1 folder and currency."""
    b = _with_path_columns(billing)
    return (b.groupBy(F.col("service.description").alias("service_description"),
                      F.col("_l1").alias("folder_id"), "currency")
            .agg(F.count(F.lit(1)).alias("rows"), money_sum("cost").alias("total_cost")))


def credit_totals_by_name(billing: DataFrame) -> DataFrame:
    """Credit count and amount per credit name (NULL its own group), invoice month and currency."""
    return (billing.select(F.col("invoice.month").alias("invoice_month"), "currency",
                           F.explode("credits").alias("c"))
            .groupBy(F.col("c.name").alias("credit_name"), "invoice_month", "currency")
            .agg(F.count(F.lit(1)).alias("credits"), money_sum("c.amount").alias("amount")))


def _per_project_totals(billing: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per (project, path, currency) before any join."""
    return (billing.groupBy(F.col("project.id").alias("pid"),
                            F.col("project.ancestry_numbers").alias("path"), "currency")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.col("cost").cast(MONEY)).alias("cost")))


def unattributed_cost(billing: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cost that cannot be attributed to a project of the resource tree, by reason.

    Billing is first reduced to one row per (project, path, currency), so the lookup against
    the project nodes joins a few rows per project instead of every usage line.
    """
    totals = billing.groupBy(
        F.col("project").isNull().alias("no_project"),
        F.col("project.id").alias("pid"),
        F.col("project.ancestry_numbers").isNull().alias("no_path"),
        "currency",
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("cost").cast(MONEY)).alias("cost"))
    known = (nodes.where(F.col("node_type") == "project")
             .select(F.col("node_id").alias("known_id")).distinct())
    joined = totals.join(known, totals["pid"] == known["known_id"], "left")
    status = (F.when(F.col("no_project"), "no_project")
              .when(F.col("no_path"), "no_path")
              .when(F.col("known_id").isNull(), "unknown_project")
              .otherwise("attributed"))
    return (joined.groupBy(status.alias("status"), "currency")
            .agg(F.sum("rows").alias("rows"), F.sum("cost").cast("double").alias("total_cost")))


def late_arriving_rows(billing: DataFrame, late_days: int = 1) -> DataFrame:
    """Per arrival day, usage lines that arrived more than ``late_days`` after usage ended."""
    late = billing.where(F.datediff(F.col("ingest_date"), utc_date("usage_end_time")) > late_days)
    return (late.groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 money_sum("cost").alias("total_cost"),
                 F.min(utc_date("usage_start_time")).alias("earliest_usage_date"),
                 F.count_distinct(F.col("project.id")).alias("projects")))


def split_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that occur once, and the rest, which are the candidates for copies of each other.

    A 128-bit hash of all columns is counted first (a shuffle of 16 bytes per row, combined map-side).
    Two different rows that share a hash by chance are among the candidates, too.
    """
    cols = [F.col(c) for c in rows.columns]
    hashed = rows.withColumns({"_h1": F.xxhash64(F.lit(1), *cols), "_h2": F.xxhash64(F.lit(2), *cols)})
    repeated = sized_side(hashed.groupBy("_h1", "_h2").count().where(F.col("count") >= 2).select("_h1", "_h2"))
    return tuple(hashed.join(repeated, ["_h1", "_h2"], how).drop("_h1", "_h2") for how in ("left_anti", "left_semi"))


def repeated_billing_rows(billing: DataFrame) -> DataFrame:
    """Groups of usage lines equal in every column (nested values included, NULLs equal).

    Exact repeats are rare, so only rows whose hash occurs twice are grouped on all of their columns,
    which keeps the result exact while the full-width shuffle touches only the candidates.
    """
    groups = split_repeats(billing)[1].groupBy(*billing.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("project.id").alias("project_id"), "usage_start_time",
        F.col("sku.id").alias("sku_id"), "cost", "export_time", "copies",
        (F.col("cost").cast(MONEY) * (F.col("copies") - 1).cast("decimal(9,0)")).cast("double").alias("extra_cost"),
    )


def cost_by_billing_label(billing: DataFrame) -> DataFrame:
    """Rows and cost per (label key, label value, currency) as written on usage lines.

    A line that repeats a pair counts once for it.
    """
    pairs = billing.select("currency", "cost", F.explode(F.array_distinct("labels")).alias("l"))
    return (pairs.groupBy(F.col("l.key").alias("label_key"), F.col("l.value").alias("label_value"),
                          "currency")
            .agg(F.count(F.lit(1)).alias("rows"), money_sum("cost").alias("total_cost")))


def billing_label_key_variants(billing: DataFrame) -> DataFrame:
    """Label keys on usage lines that differ only in case or surrounding white space.

    Keys are grouped by their trimmed lower-case form; for every form written in two or more
    ways, one row per spelling with the lines carrying it (a line counts once per spelling)
    and their cost, plus the number of spellings of the form.
    """
    keys = billing.select("cost", F.explode(F.array_distinct(F.transform(
        "labels", lambda e: e["key"]))).alias("label_key")).where(F.col("label_key").isNotNull())
    per_key = (keys.withColumn("normalized_key", F.lower(strip_ws("label_key")))
               .groupBy("normalized_key", "label_key")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("cost").cast(MONEY)).alias("_cost")))
    spellings = (per_key.groupBy(F.col("normalized_key").alias("_nk"))
                 .agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2))
    return (per_key.join(spellings, per_key["normalized_key"] == spellings["_nk"])
            .select("normalized_key", "label_key", "rows", F.col("_cost").cast("double").alias("total_cost"),
                    "variants"))


def projects_per_organization(billing: DataFrame) -> DataFrame:
    """Distinct projects and distinct paths billed under each organization id."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    distinct = (billing.where(F.col("project").isNotNull()
                              & F.col("project.ancestry_numbers").isNotNull())
                .select(P.org_id(segs).alias("org_id"), F.col("project.id").alias("pid"),
                        F.col("project.ancestry_numbers").alias("path"))
                .distinct())
    return distinct.groupBy("org_id").agg(F.count_distinct("pid").alias("projects"),
                                          F.count_distinct("path").alias("paths"))


def project_moves(billing: DataFrame) -> DataFrame:
    """Projects billed under two or more paths, with the usage span and line count of each path."""
    per_path = (billing.where(F.col("project").isNotNull()
                              & F.col("project.ancestry_numbers").isNotNull())
                .groupBy(F.col("project.id").alias("projectid"),
                         F.col("project.ancestry_numbers").alias("ancestry_numbers"))
                .agg(F.min("usage_start_time").alias("first_usage"),
                     F.max("usage_start_time").alias("last_usage"),
                     F.count(F.lit(1)).alias("rows")))
    moved = (per_path.groupBy("projectid").agg(F.count(F.lit(1)).alias("_paths"))
             .where(F.col("_paths") >= 2).select("projectid"))
    return per_path.join(moved, "projectid", "left_semi")


def project_share_of_org_cost(billing: DataFrame) -> DataFrame:
    """Each (project, path) with its cost and its organization's whole cost.

    Both are computed from one per-(project, path) aggregate; the organization totals are a
    second, tiny aggregate joined back on the organization id.
    """
    per_path = (billing.where(F.col("project").isNotNull()
                              & F.col("project.ancestry_numbers").isNotNull())
                .groupBy(F.col("project.id").alias("projectid"),
                         F.col("project.ancestry_numbers").alias("ancestry_numbers"))
                .agg(F.sum(F.col("cost").cast(MONEY)).alias("_cost"))
                .withColumn("org_id", P.org_id(P.segments("ancestry_numbers"))))
    org_totals = (per_path.groupBy(F.col("org_id").alias("_org"))
                  .agg(F.sum("_cost").alias("_org_cost")))
    return (per_path.join(org_totals, per_path["org_id"].eqNullSafe(org_totals["_org"]))
            .select("projectid", "org_id", "ancestry_numbers",
                    F.col("_cost").cast("double").alias("project_cost"),
                    F.col("_org_cost").cast("double").alias("total_cost_by_org")))


def credit_share_by_folder(billing: DataFrame) -> DataFrame:
    """Gross cost, credits and the share of cost they took off, per invoice month, organization,
    level-1 folder and currency; lines without a project, path or folder have NULL ids."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    sums = (billing.groupBy(F.col("invoice.month").alias("invoice_month"), P.org_id(segs).alias("org_id"),
                            P.segment(segs, 1).alias("folder_id"), "currency")
            .agg(F.sum(F.col("cost").cast(MONEY)).alias("_gross"), F.sum(credit_total("credits")).alias("_credits")))
    gross, credits = F.col("_gross").cast("double"), F.col("_credits").cast("double")
    return sums.select("invoice_month", "org_id", "folder_id", "currency", gross.alias("gross"), credits.alias("credits"),
                       F.when(F.col("_gross") != 0, -credits / gross).alias("credit_share"))


def org_cost_window(billing: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Organization total attached to each distinct project and path, restricted to projects
    present in an ancestry table (``projectid`` column), joined as a semi-join so repeated
    ancestry rows cannot inflate it. Usage lines are summed per project and path before the join.

    The total is what ``sum(cost) OVER (PARTITION BY org)`` gives, computed as a per-org
    aggregate joined back: a window over a handful of organizations would put each
    organization's rows into one task, while the aggregate combines them map-side.
    """
    ids = ancestry.select(F.col("projectid").alias("_pid")).distinct()
    summed = (billing.where(F.col("project.ancestry_numbers").isNotNull())
              .groupBy(F.col("project.id").alias("projectid"),
                       F.col("project.ancestry_numbers").alias("path"))
              .agg(F.sum(F.col("cost").cast(MONEY)).alias("_cost")))
    per_path = (summed.join(ids, summed["projectid"] == ids["_pid"], "left_semi")
                .withColumn("org_id", P.org_id(P.segments("path"))))
    totals = sized_side(per_path.groupBy(F.col("org_id").alias("_org"))
                        .agg(F.sum("_cost").alias("_total")))
    return (per_path.join(totals, per_path["org_id"].eqNullSafe(totals["_org"]))
            .select(F.col("_total").cast("double").alias("total_cost_by_org"),
                    "projectid", "org_id", "path"))


# ---------------------------------------------------------------- node rollups


def _path_totals(billing: DataFrame) -> DataFrame:
    """One row per (path, project, currency) with its exact cost; the basis of node rollups."""
    return (billing.where(F.col("project.ancestry_numbers").isNotNull())
            .groupBy(F.col("project.ancestry_numbers").alias("path"),
                     F.col("project.id").alias("pid"), "currency")
            .agg(F.sum(F.col("cost").cast(MONEY)).alias("cost")))


def _rollup_from_totals(totals: DataFrame) -> DataFrame:
    segs = P.segments("path")
    exploded = totals.select(
        "pid", "currency", "cost",
        P.last_segment(segs).alias("_last"),
        F.explode(F.array_distinct(segs)).alias("node_id"),
    )
    return (exploded.groupBy("node_id", "currency")
            .agg(F.sum("cost").alias("subtree"),
                 F.coalesce(F.sum(F.when(F.col("node_id") == F.col("_last"), F.col("cost"))),
                            F.lit(0).cast(MONEY)).alias("direct"),
                 F.count_distinct("pid").alias("projects")))


def folder_cost_rollup(billing: DataFrame) -> DataFrame:
    """Subtree and direct cost and distinct projects for every node id seen in billing paths."""
    r = _rollup_from_totals(_path_totals(billing))
    return r.select("node_id", "currency",
                    F.col("subtree").cast("double").alias("subtree_cost"),
                    F.col("direct").cast("double").alias("direct_cost"), "projects")


def folder_cost_reconciliation(billing: DataFrame) -> DataFrame:
    """Checks subtree cost = direct cost + children's subtree costs for every node and currency.

    A child of X is any id directly following X in some path. Sums are exact decimals, so the
    difference is exactly 0 unless a child appears under two parents.
    """
    totals = _path_totals(billing)
    rollup = _rollup_from_totals(totals)
    segs = P.segments("path")
    n = F.greatest(F.size(segs) - 1, F.lit(0))
    edges = (totals.select(F.explode(F.arrays_zip(F.slice(segs, 1, n).alias("p"),
                                                  F.slice(segs, 2, n).alias("c")))
                           .alias("e"))
             .select(F.col("e.p").alias("parent"), F.col("e.c").alias("child"))
             .where(F.col("child").isNotNull())
             .distinct())
    child_cost = (edges.join(rollup.select(F.col("node_id").alias("child"), "currency",
                                           F.col("subtree").alias("child_subtree")), "child")
                  .groupBy(F.col("parent").alias("node_id"), "currency")
                  .agg(F.sum("child_subtree").alias("children")))
    out = rollup.join(child_cost, ["node_id", "currency"], "left")
    children = F.coalesce(F.col("children"), F.lit(0).cast(MONEY))
    return out.select(
        "node_id", "currency",
        F.col("subtree").cast("double").alias("subtree_cost"),
        F.col("direct").cast("double").alias("direct_cost"),
        children.cast("double").alias("children_cost"),
        (F.col("subtree") - F.col("direct") - children).cast("double").alias("difference"),
    )
