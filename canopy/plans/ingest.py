"""Daily billing load into a table partitioned by ingestion date.

The load for day D writes exactly the rows that arrived on D (late rows included, whatever
their usage day) into that day's own folder: partition D is replaced even if no row is left for
it, other days stay as they are, and a rerun after a stop leaves exactly one copy of D.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.plans.params import top_value
from canopy.sinks.tables import default_output_root, write_partition
from canopy.sources.tables import BILLING, read_table, scan_ingest_day

BILLING_INGEST_LOAD_SQL = """
SELECT * FROM billing_export WHERE ingest_date = (
  SELECT ingest_date FROM billing_export GROUP BY ingest_date ORDER BY count(*) DESC, ingest_date LIMIT 1)
"""


def load_ingest_day(billing: DataFrame, target: str, day: dt.date) -> DataFrame:
    """Replace partition ``day`` of the target with that day's rows; returns the partition."""
    write_partition(scan_ingest_day(billing, day), target, "ingest_date", day)
    spark = billing.sparkSession
    return scan_ingest_day(spark.read.schema(billing.schema).parquet(target), day)


def billing_ingest_load(spark: SparkSession, tables_dir: str, day=None, target: str | None = None) -> DataFrame:
    """Load one ingestion day (default: the day with the most rows) into the partitioned
    billing table under the warehouse, or ``target`` when given."""
    billing = read_table(spark, tables_dir, BILLING)
    if day is None:
        day = top_value(billing, F.col("ingest_date"))
    elif isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return load_ingest_day(billing, target or f"{default_output_root(spark)}/billing_export_by_day", day)
