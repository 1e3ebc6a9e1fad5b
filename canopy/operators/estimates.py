"""Approximate aggregates and the cost forecast.

The sketches are Spark's own (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles); they merge map-side, so a hot group costs no more than a cold one.

The forecast is a capped mean of each project's daily cost: days above the project's 90th percentile
count as that percentile, and days without usage as zero. Single expensive days would otherwise
be carried into the next month, where they seldom repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import paths as P
from canopy.functions.common import MONEY, utc_date


FORECAST_SCHEMA = ("project_id string, currency string, forecast_month string, history_days int, "
                   "mean_daily_cost double, naive_cost double, forecast_cost double")


def approx_distinct_projects_by_level1_folder(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct projects per organization and level-1 folder (relative error ``rsd``)."""
    segs = P.segments(F.col("project.ancestry_numbers"))
    rows = billing.where(F.col("project").isNotNull() & F.col("project.ancestry_numbers").isNotNull())
    return (rows.groupBy(P.org_id(segs).alias("org_id"), P.segment(segs, 1).alias("folder_id"))
            .agg(F.approx_count_distinct("project.id", rsd).cast("bigint").alias("projects_estimate")))


def approx_cost_quantiles_by_service(billing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-line cost per service and currency
    (rank error about 1/``accuracy`` of the group size)."""
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    return (billing.groupBy(F.col("service.description").alias("service_description"), "currency")
            .agg(q.alias("_q"))
            .select("service_description", "currency", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def project_cost_forecast(billing: DataFrame, cap_quantile: float = 0.9) -> DataFrame:
    """Next month's cost per project and currency from a capped mean of daily cost.

    The next month is the one after the last usage day. Columns: ``project_id``, ``currency``,
    ``forecast_month`` (``YYYYMM``), ``history_days`` (from the project's first usage day to the last
    usage day in the data), ``mean_daily_cost``, ``naive_cost`` (that mean times the month's days) and
    ``forecast_cost`` (the same with every day capped at the project's ``cap_quantile``, never below zero).
    """
    b = billing.where(F.col("project").isNotNull()).select(
        F.col("project.id").alias("project_id"), "currency", "cost", utc_date("usage_start_time").alias("day"))
    last_day = b.agg(F.max("day")).first()[0]  # one value, used as a literal
    if last_day is None:
        return b.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    m_start = (last_day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    month_days = ((m_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - m_start).days
    daily = (b.groupBy("project_id", "currency", "day")
             .agg(F.sum(F.col("cost").cast(MONEY)).cast("double").alias("y")))
    per_project = daily.groupBy("project_id", "currency").agg(  # at most one entry per calendar day
        F.min("day").alias("d0"), F.percentile("y", cap_quantile).alias("cap"), F.sort_array(F.collect_list("y")).alias("ys"))
    n = F.datediff(F.lit(last_day), "d0") + 1

    def total(day_cost) -> Column:
        return F.aggregate("ys", F.lit(0.0), lambda acc, y: acc + day_cost(y))

    return per_project.select(
        "project_id", "currency", F.lit(m_start.strftime("%Y%m")).alias("forecast_month"), n.cast("int").alias("history_days"),
        (total(lambda y: y) / n).alias("mean_daily_cost"), (total(lambda y: y) / n * month_days).alias("naive_cost"),
        F.greatest(total(lambda y: F.least(y, F.col("cap"))) / n * month_days, F.lit(0.0)).alias("forecast_cost"))
