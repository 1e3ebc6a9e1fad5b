"""Streaming billing jobs: continuous ingest and running daily cost per project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.functions.common import MONEY, credit_total, utc_date
from canopy.sources.tables import BILLING, table_path
from canopy.streaming.common import job_location, read_changes, read_stream, run_to_end, write_changes

STREAM_BILLING_INGEST_SQL = "SELECT * FROM billing_export"

STREAM_DAILY_COST_BY_PROJECT_SQL = """
SELECT project.id AS project_id, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
       currency, sum(cost::DECIMAL(24,6))::DOUBLE AS total_cost,
       coalesce(sum(cr), 0)::DOUBLE AS credits, count(*) AS rows
FROM (SELECT *, (SELECT coalesce(sum(x.amount::DECIMAL(24,6)), 0) FROM (SELECT unnest(credits) AS x)) AS cr
      FROM billing_export)
GROUP BY ALL
"""


#: Tasks that write a batch. Up to this number Spark deals rows out without holding them in memory.
WRITERS = 200


def start_billing_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append every newly exported billing file to ``target``, partitioned by ``ingest_date``.

    The file sink commits each micro-batch exactly once through its metadata log, and the
    source's offsets live in ``checkpoint``, so a restart resumes after the last committed
    batch. There is no watermark: late rows are appended to the partition of the day they
    arrived, however late. A task sorts its rows by day to write them, so each batch is dealt
    out evenly by arrival first, however large its files are; that also keeps a day in few files.
    """
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    dealt = stream.repartitionByRange(WRITERS, "ingest_date", "export_time")
    writer = (dealt.writeStream.format("parquet").partitionBy("ingest_date")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def stream_billing_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all billing export files that have landed, then return the ingested table."""
    source = table_path(tables_dir, BILLING)
    out, ck = job_location(spark, "stream_billing_ingest", source, out_root, checkpoint)
    target = f"{out}/table"
    run_to_end(start_billing_ingest(spark, source, target, ck, max_files_per_trigger))
    schema = spark.read.parquet(source).schema
    return spark.read.schema(schema).parquet(target)


DAILY_KEYS = ["project_id", "usage_date", "currency"]
PARTIAL_SCHEMA = ("project_id string, usage_date date, currency string, cost decimal(38,12), credits decimal(38,12), "
                  "rows bigint")


def daily_cost_parts(billing: DataFrame) -> DataFrame:
    """Exact sums per (project, UTC usage day, currency) of the given rows, to be added up later."""
    return (billing.groupBy(F.col("project.id").alias("project_id"), utc_date("usage_start_time").alias("usage_date"), "currency")
            .agg(F.sum(F.col("cost").cast(MONEY)).alias("cost"), F.sum(credit_total("credits")).alias("credits"),
                 F.count(F.lit(1)).alias("rows")))


def current_daily_cost(spark: SparkSession, changelog: str) -> DataFrame:
    """The current daily totals: the sums of all stored parts."""
    parts = read_changes(spark, changelog, StructType.fromDDL(PARTIAL_SCHEMA))
    return parts.groupBy(*DAILY_KEYS).agg(F.sum("cost").cast("double").alias("total_cost"),
                                          F.sum("credits").cast("double").alias("credits"), F.sum("rows").alias("rows"))


def stream_daily_cost_by_project(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-project daily cost current as billing rows stream in; returns the current table.

    Each micro-batch writes the sums of its own rows to a changelog, and the current table adds them
    up. The stream itself keeps no state, so a row may arrive at any time after its day.
    """
    source = table_path(tables_dir, BILLING)
    out, ck = job_location(spark, "stream_daily_cost_by_project", source, out_root, checkpoint)
    changelog = f"{out}/parts"
    schema = spark.read.parquet(source).schema
    query = (read_stream(spark, source, schema, max_files_per_trigger).writeStream
             .option("checkpointLocation", ck)
             .foreachBatch(lambda df, batch_id: write_changes(daily_cost_parts(df), batch_id, changelog))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return current_daily_cost(spark, changelog)
