"""Streaming label requests: apply sheet lines to the inventory as they arrive.

Each micro-batch validates its lines with the batch operators, quarantines the rejected ones,
and stores, per (target, label key), the batch's winning value with its line number. The
current plan keeps, per target and key, the value of the greatest line number over all
batches, so the final inventory equals a batch run over the whole sheet whatever the batch
boundaries were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.functions.common import sorted_kv
from canopy.operators import labels as L
from canopy.plans.labels import APPLY_LABEL_REQUESTS_SQL
from canopy.sources.tables import INVENTORY, LABEL_SHEET, read_table, table_path
from canopy.streaming.common import job_location, read_changes, read_stream, run_to_end, write_changes

JOB = "stream_label_requests"
CHANGE_SCHEMA = ("target_kind string, projectid string, resourceid string, sub_resource_id string, "
                 "zone string, label_key string, label_value string, line_no bigint, n bigint")
QUARANTINE_SCHEMA = ("line_no bigint, resource_type string, valid boolean, reject_reason string, "
                     "label_key string, label_value string")

STREAM_LABEL_REQUESTS_SQL = APPLY_LABEL_REQUESTS_SQL


def _process_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    batch.persist()
    checked = L.validate_label_rows(batch)
    kept = L.label_line_validation(batch).where(~F.col("valid"))
    write_changes(kept, batch_id, f"{out}/quarantine")
    routed = L.route_label_targets(checked.where("valid"))
    winners = (routed.groupBy(*L.KEY, "label_key")
               .agg(F.max_by("label_value", "line_no").alias("label_value"),
                    F.max("line_no").alias("line_no"), F.count(F.lit(1)).alias("n")))
    write_changes(winners.select(*StructType.fromDDL(CHANGE_SCHEMA).fieldNames()), batch_id,
                  f"{out}/plan_changes")
    batch.unpersist()


def current_plan(spark: SparkSession, out: str) -> DataFrame:
    """The label plan over every line consumed so far."""
    changes = read_changes(spark, f"{out}/plan_changes", StructType.fromDDL(CHANGE_SCHEMA))
    per_key = (changes.groupBy(*L.KEY, "label_key")
               .agg(F.max_by("label_value", "line_no").alias("label_value"), F.sum("n").alias("_n")))
    return (per_key.groupBy(*L.KEY)
            .agg(sorted_kv(F.collect_list(F.struct(F.col("label_key").alias("key"),
                                                   F.col("label_value").alias("value"))))
                 .cast(L.LABELS).alias("labels"), F.sum("_n").alias("lines")))


def quarantined_lines(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every sheet line the label stream has rejected so far, with its reason."""
    out, _ = job_location(spark, JOB, table_path(tables_dir, LABEL_SHEET), out_root)
    return read_changes(spark, f"{out}/quarantine", StructType.fromDDL(QUARANTINE_SCHEMA)).drop("batch")


def stream_label_requests(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the sheet lines that have landed and return the inventory with them applied."""
    source = table_path(tables_dir, LABEL_SHEET)
    out, ck = job_location(spark, JOB, source, out_root, checkpoint)
    schema = spark.read.parquet(source).schema
    query = (read_stream(spark, source, schema, max_files_per_trigger).writeStream
             .option("checkpointLocation", ck)
             .foreachBatch(lambda df, batch_id: _process_batch(df, batch_id, out))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return L.apply_label_plan(read_table(spark, tables_dir, INVENTORY), current_plan(spark, out))
