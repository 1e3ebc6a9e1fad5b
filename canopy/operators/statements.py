"""Cost reports at several levels and moments: statements with subtotals, running cost, cost by the tree as it
was at the time of use, and projects that come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import paths as P
from canopy.functions.common import MONEY, credit_total
from canopy.operators.costs import cost_credit_ledger
from canopy.operators.joins import sized_side
from canopy.operators.running import running_totals
from canopy.sinks.tables import cut_lineage

LEVEL_IDS = ["org_id", "folder_1_id", "folder_2_id", "folder_3_id", "folder_4_id", "projectid"]
LEVEL_NAMES = ["SVP", "VP", "Sr_Dir", "Dir"]


def cost_statement(billing: DataFrame, overrides: DataFrame) -> DataFrame:
    """Cost, credits and rows per month and currency, for the whole bill (level 0) and each level below.

    Lines are summed per project and path first; the subtotals of all levels then come from these sums in
    one pass. An id that a line lacks is a value of its own, so every level adds up to the bill, which is
    checked: a difference raises ``ValueError``. ``name`` is the latest override for the level's own id.
    """
    segs = P.segments("project.ancestry_numbers")
    ids = [*[F.get(segs, i).alias(c) for i, c in enumerate(LEVEL_IDS[:5])], F.col("project.id").alias("projectid")]
    lines = billing.select(F.col("invoice.month").alias("invoice_month"), "currency", *ids,
                           F.col("cost").cast(MONEY).alias("cost"), credit_total("credits").alias("credits"))
    sums = lines.groupBy("invoice_month", "currency", *LEVEL_IDS).agg(F.sum("cost").alias("cost"), F.sum("credits").alias("credits"), F.count("*").alias("rows"))
    bill = ["invoice_month", "currency"]
    levels = sums.groupingSets([[*bill, *LEVEL_IDS[:n]] for n in range(len(LEVEL_IDS) + 1)], *bill, *LEVEL_IDS).agg(
        sum(1 - F.grouping(c) for c in LEVEL_IDS).cast("int").alias("level"),
        F.sum("cost").alias("cost"), F.sum("credits").alias("credits"), F.sum("rows").alias("rows"))
    levels = cut_lineage(levels)
    parts = levels.groupBy(*bill, "level").agg(*[F.sum(c).alias(c) for c in ("cost", "credits", "rows")])
    uneven = parts.groupBy(*bill).agg(*[F.count_distinct(c).alias(c) for c in ("cost", "credits", "rows")]).where("cost > 1 or credits > 1 or rows > 1")
    if not uneven.isEmpty():
        raise ValueError(f"levels do not add up to the bill: {uneven.first()}")
    names = sized_side(overrides.groupBy((F.col("level") + 1).alias("_level"), F.col("node_id").alias("_id")).agg(F.max_by("name", "seq").alias("name")))
    own = F.get(F.array(*LEVEL_IDS[:5]), F.col("level") - 1)
    return levels.join(names, (F.col("level") == F.col("_level")) & (own == F.col("_id")), "left").select(
        *bill, "level", *LEVEL_IDS, "name", F.col("cost").cast("double").alias("cost"), F.col("credits").cast("double").alias("credits"), "rows")


def org_running_cost(billing: DataFrame) -> DataFrame:
    """Every usage line with what its organization had cost, in its currency, when the line arrived.

    Lines that arrived at one moment share the total. Costs are summed per moment first; the running sum then
    spreads an organization over many tasks, however many lines it has.
    """
    org = P.org_id(P.segments("project.ancestry_numbers"))
    key = ["org_id", "currency", "export_time"]
    lines = billing.select(org.alias("org_id"), "currency", "export_time", "usage_start_time", F.col("project.id").alias("project_id"),
                           F.col("sku.id").alias("sku_id"), "cost")
    moments = lines.groupBy(*key).agg(F.sum(F.col("cost").cast(MONEY)).cast(MONEY).alias("_amount"))
    totals = running_totals(moments, key[:2], key[2:], {"running_cost": F.col("_amount")})
    side = sized_side(totals.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("running_cost").cast("double")))
    same = F.col("org_id").eqNullSafe(F.col("_org_id"))
    for c in key[1:]:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return lines.join(side, same).select(*lines.columns[:4], "project_id", "sku_id", "cost", "running_cost")


def hierarchy_versions(snapshots: DataFrame) -> DataFrame:
    """Names stored for each project over time: ``projectid, valid_from, valid_to`` (NULL for the present ones),
    ``organization_name`` and one column per folder level.

    Rows of a project with one ``create_timestamp`` are one version; of several names at a level the greatest counts.
    """
    names = [F.max(F.array_max(F.transform(F.filter("folder_structure", lambda e: e["folder_level"] == level), lambda e: e["folder_name"]))).alias(name)
             for level, name in enumerate(LEVEL_NAMES, 1)]
    versions = snapshots.groupBy("projectid", F.col("create_timestamp").alias("valid_from")).agg(F.max("organization_name").alias("organization_name"), *names)
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("projectid").orderBy("valid_from")))


def cost_by_hierarchy_at_usage(billing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The cost and credit ledger, each row with the names that were stored for its project when it was used.

    Versions of a project do not overlap, so a row meets one at most; rows before the first version, and
    rows without a project, stay without names.
    """
    versions = sized_side(hierarchy_versions(snapshots), above="shuffle_hash")
    ledger = cost_credit_ledger(billing)
    used = F.col("usage_start_time")
    holds = (F.col("project_id") == F.col("projectid")) & (F.col("valid_from") <= used) & (F.col("valid_to").isNull() | (used < F.col("valid_to")))
    return ledger.join(versions, holds, "left").select(*ledger.columns, "valid_from", "organization_name", *LEVEL_NAMES)


def node_month_summaries(billing: DataFrame, precision: int = 14) -> DataFrame:
    """One theta sketch of the projects billed per organization or folder and invoice month.

    Sketches can be merged, intersected and subtracted later without the billing lines. With ``2**precision``
    entries an estimate is off by about 1 % of the projects compared; below that many projects it is exact.
    """
    lines = billing.where("project.id is not null and invoice.month is not null").select(
        F.col("project.id").alias("projectid"), F.col("invoice.month").alias("invoice_month"), F.col("project.ancestry_numbers").alias("path")).distinct()
    return (lines.select("projectid", "invoice_month", F.explode(P.segments("path")).alias("node_id"))
            .groupBy("node_id", "invoice_month").agg(F.theta_sketch_agg("projectid", precision).alias("projects")))


def project_churn(summaries: DataFrame) -> DataFrame:
    """From stored summaries: projects per node and month, and how many of them were ``kept`` in the next month or ``stopped``.

    The next month is the next one that any summary has; both counts are NULL for the last.
    """
    months = summaries.select("invoice_month").distinct().withColumn("next_month", F.lead("invoice_month").over(Window.orderBy("invoice_month")))
    later = summaries.select(F.col("node_id").alias("_node"), F.col("invoice_month").alias("_month"), F.col("projects").alias("_later"))
    both = (summaries.join(F.broadcast(months), "invoice_month")  # a row per month
            .join(later, (F.col("node_id") == F.col("_node")) & (F.col("next_month") == F.col("_month")), "left"))
    estimate = F.theta_sketch_estimate
    projects = estimate("projects")
    kept = F.when(F.col("_later").isNull(), 0).otherwise(estimate(F.theta_intersection("projects", F.coalesce("_later", "projects"))))
    stopped = F.when(F.col("_later").isNull(), projects).otherwise(estimate(F.theta_difference("projects", F.coalesce("_later", "projects"))))
    known = F.col("next_month").isNotNull()
    return both.select("node_id", "invoice_month", projects.cast("bigint").alias("projects"),
                       F.when(known, kept).cast("bigint").alias("kept"), F.when(known, stopped).cast("bigint").alias("stopped"))
