"""Estimate jobs: approximate distinct counts and quantiles, and the monthly cost forecast.

The reference SQL for the sketches states the exact answer; the estimates are checked to be
within their stated error of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import estimates as E
from canopy.plans.costs import SEGS_SQL
from canopy.sources.tables import BILLING, read_table

EXACT_DISTINCT_PROJECTS_BY_LEVEL1_FOLDER_SQL = f"""
SELECT {SEGS_SQL}[1] AS org_id, {SEGS_SQL}[2] AS folder_id, count(DISTINCT project.id) AS projects_estimate
FROM billing_export WHERE project IS NOT NULL AND project.ancestry_numbers IS NOT NULL
GROUP BY ALL
"""


def approx_distinct_projects_by_level1_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct projects billed per organization and level-1 folder."""
    return E.approx_distinct_projects_by_level1_folder(read_table(spark, tables_dir, BILLING))


def approx_cost_quantiles_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-line cost per service and currency."""
    return E.approx_cost_quantiles_by_service(read_table(spark, tables_dir, BILLING))


def project_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's forecast cost for the next invoice month."""
    return E.project_cost_forecast(read_table(spark, tables_dir, BILLING))
