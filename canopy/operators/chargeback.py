"""Chargeback over the billing export: who pays for shared charges, what moved folders cost, which
days stand out, and the clean usage table that such reports start from.

Usage lines are summed per project first, in the task that reads them, so everything that is joined or
ranked afterwards has a row per project and period, not per usage line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import paths as P
from canopy.functions.common import MONEY, credit_total, utc_date
from canopy.operators.costs import split_repeats
from canopy.operators.hierarchy import Chains, project_ancestors
from canopy.sinks.tables import cut_lineage

POOL = ["billing_account_id", "invoice_month", "currency"]
#: Sums of one project and day, narrow enough to be multiplied without losing decimals.
DAY_MONEY = "decimal(26,12)"


def _exact_sum(cost: Column) -> Column:
    return F.coalesce(F.sum(cost.cast(MONEY)), F.lit(0).cast(MONEY))


def _same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Equality of columns of two tables (left name to right name), nulls being equal."""
    condition = F.lit(True)
    for a, b in columns.items():
        condition = condition & left[a].eqNullSafe(right[b])
    return condition


def shared_cost_allocation(billing: DataFrame) -> DataFrame:
    """Per account, invoice month and currency (a pool): each project's own cost and its part of the
    charges that belong to no project, in proportion to positive own costs.

    Projects without a positive cost get nothing. If a pool has no other, its shared charges stay in a
    row without a project, so a pool's ``total_cost`` always adds up to what was billed.
    """
    direct = cut_lineage(billing.groupBy(
        "billing_account_id", F.col("invoice.month").alias("invoice_month"), "currency", F.col("project.id").alias("projectid"))
        .agg(_exact_sum(F.col("cost")).alias("direct")))
    own = F.col("projectid").isNotNull()
    pools = direct.groupBy(*[F.col(c).alias(f"_{c}") for c in POOL]).agg(
        F.coalesce(F.sum(F.when(~own, F.col("direct"))), F.lit(0)).alias("shared"),
        F.coalesce(F.sum(F.when(own & (F.col("direct") > 0), F.col("direct"))), F.lit(0)).alias("base"))
    rows = direct.join(pools, _same(direct, pools, {c: f"_{c}" for c in POOL})).where(own | (F.col("base") == 0))
    cost, shared, base = (F.col(c).cast("double") for c in ("direct", "shared", "base"))
    allocated = F.when(~own, shared).when(F.col("direct") > 0, shared * cost / base).otherwise(0.0)
    return rows.select(*POOL, "projectid", F.when(own, cost).otherwise(0.0).alias("direct_cost"),
                       allocated.alias("allocated_cost")).withColumn("total_cost", F.col("direct_cost") + F.col("allocated_cost"))


def unbalanced_pools(allocation: DataFrame, billing: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Pools whose allocated total differs from their billed cost by more than rounding."""
    billed = billing.groupBy("billing_account_id", F.col("invoice.month").alias("invoice_month"), "currency").agg(
        _exact_sum(F.col("cost")).cast("double").alias("billed_cost"), F.sum(F.abs("cost")).alias("_size"))
    given = allocation.groupBy(*[F.col(c).alias(f"_{c}") for c in POOL]).agg(F.sum("total_cost").alias("total_cost"))
    gap = F.abs(F.col("billed_cost") - F.coalesce("total_cost", F.lit(0.0)))
    return (billed.join(given, _same(billed, given, {c: f"_{c}" for c in POOL}), "left")
            .where(gap > tolerance * (1 + F.coalesce("_size", F.lit(0.0)))).select(*POOL, "billed_cost", "total_cost"))


def project_cost_spikes(billing: DataFrame, days: int = 28, factor: float = 3) -> DataFrame:
    """Days on which a project cost more than ``factor`` times its mean day of the ``days`` before.

    Days without usage count as 0. The first ``days`` days of the data have no full history and are left
    out. ``top_service_id`` is the day's most expensive service (ties: the smallest id, no id last).
    """
    lines = billing.where(F.col("project.id").isNotNull()).select(
        F.col("project.id").alias("projectid"), "currency", utc_date("usage_start_time").alias("usage_date"),
        F.col("service.id").alias("service_id"), "cost")
    services = lines.groupBy("projectid", "currency", "usage_date", "service_id").agg(_exact_sum(F.col("cost")).alias("cost"))
    daily = cut_lineage(services.groupBy("projectid", "currency", "usage_date").agg(
        F.sum("cost").cast(DAY_MONEY).alias("cost"),
        F.min(F.struct((-F.col("cost")).alias("cost"), F.col("service_id").isNull().alias("unnamed"), "service_id")).alias("top")))
    first_day = daily.agg(F.min("usage_date").alias("first_day"))  # one row
    before = (Window.partitionBy("projectid", "currency").orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1))
    history = F.coalesce(F.sum("cost").over(before), F.lit(0)).cast(DAY_MONEY)
    return (daily.withColumn("history", history).join(F.broadcast(first_day), F.col("usage_date") >= F.date_add("first_day", days))
            .where((F.col("cost") > 0) & (F.col("cost") * F.lit(Decimal(days)) > F.col("history") * F.lit(Decimal(str(factor)))))
            .select("projectid", "currency", "usage_date", F.col("cost").cast("double").alias("daily_cost"),
                    (F.col("history").cast("double") / days).alias("baseline"), F.col("top.service_id").alias("top_service_id")))


def cost_restated_to_current_tree(billing: DataFrame, nodes: DataFrame, chains: Chains) -> DataFrame:
    """Monthly cost of every organization and folder, by the path on the bill and by today's tree.

    ``billed_cost`` counts a line under the ids of its own path, ``restated_cost`` under the ancestors that
    its project has now. A project that moved thus brings all its months to its present folders.
    """
    sums = cut_lineage(billing.groupBy(
        F.col("project.id").alias("projectid"), F.col("project.ancestry_numbers").alias("path"),
        F.col("invoice.month").alias("invoice_month"), "currency").agg(_exact_sum(F.col("cost")).alias("cost")))
    zero = F.lit(0).cast(MONEY)
    billed = sums.select(F.explode(F.array_distinct(P.segments("path"))).alias("node_id"), "invoice_month", "currency",
                         F.col("cost").alias("billed"), zero.alias("restated"))
    above = project_ancestors(chains).select("projectid", F.col("ancestor_id").alias("node_id")).distinct()
    restated = (sums.groupBy("projectid", "invoice_month", "currency").agg(F.sum("cost").alias("cost")).join(above, "projectid")
                .select("node_id", "invoice_month", "currency", zero.alias("billed"), F.col("cost").alias("restated")))
    names = nodes.groupBy("node_id").agg(F.max("display_name").alias("node_name"))
    return (billed.unionByName(restated).groupBy("node_id", "invoice_month", "currency")
            .agg(F.sum("billed").cast("double").alias("billed_cost"), F.sum("restated").cast("double").alias("restated_cost"))
            .join(names, "node_id", "left")
            .select("node_id", "node_name", "invoice_month", "currency", "billed_cost", "restated_cost"))


def usage_facts(billing: DataFrame) -> DataFrame:
    """One flat row per distinct usage line, with credits netted and the net also in US dollars.

    Lines equal in every column are copies of one line and counted in ``copies``; lines that occur once are not shuffled for
    that, as long as the hashes of the others are few enough to broadcast. The conversion rate is in
    units of the currency per US dollar; a rate of 0 gives no dollar amount.
    """
    once, candidates = split_repeats(billing)
    distinct = once.withColumn("copies", F.lit(1).cast("long")).unionByName(candidates.groupBy(*billing.columns).agg(F.count("*").alias("copies")))
    credits = credit_total("credits")
    net = (F.col("cost").cast(MONEY) + credits).cast("double")
    return distinct.select(
        "billing_account_id", F.col("project.id").alias("project_id"), F.col("project.ancestry_numbers").alias("ancestry_numbers"),
        F.col("service.id").alias("service_id"), F.col("sku.id").alias("sku_id"), "usage_start_time", "usage_end_time",
        utc_date("usage_start_time").alias("usage_date"), F.col("invoice.month").alias("invoice_month"), "cost_type", "currency",
        "cost", credits.cast("double").alias("credits"), net.alias("net_cost"),
        F.try_divide(net, F.col("currency_conversion_rate")).alias("net_cost_usd"), "copies")
