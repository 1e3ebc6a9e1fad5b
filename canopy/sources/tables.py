"""Reading the input tables.

A table set is a folder holding one Parquet table per name (``<dir>/<name>.parquet``). Every
reader here is lazy: filters and column selections applied later reach the Parquet scan, so a
query that needs two columns of the billing export reads only those two (nested fields
included).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BILLING = "billing_export"
NODES = "resource_nodes"
PROJECT_LIST = "project_list"
RESPONSES = "ancestry_responses"
HIERARCHY = "folder_hierarchy"
HIERARCHY_NEXT = "folder_hierarchy_next"
OVERRIDES = "name_overrides"
LABEL_SHEET = "label_sheet"
INVENTORY = "resource_inventory"
SCORES = "member_scores"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table of a table set."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table of a table set."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_billing_export(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a billing export, optionally selecting (possibly nested) columns such as ``project.id``.

    Selected nested fields are pruned at the scan, so ``columns=["project.id", "cost"]`` reads
    two leaf columns.
    """
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*[F.col(c).alias(c.replace(".", "_")) for c in columns])
    return df


def scan_ingest_day(billing: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows that arrived on one ingestion day.

    On a table written with ``partitionBy("ingest_date")`` this is a partition filter, so only
    that day's folder is listed and read. The ingestion day is not the usage day: late rows
    belong to the day they arrived.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return billing.where(F.col("ingest_date") == F.lit(d))
