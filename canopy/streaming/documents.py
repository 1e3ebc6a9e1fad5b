"""Streaming member documents: keep each member's JSON document current as score rows arrive.

Each micro-batch writes, per (member, code), the latest complete (seq, value) pair of its own rows to a
changelog, and the documents are folded from the latest of these. ``max`` over the pairs does not
depend on their order, so rows may arrive in any order and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.operators import documents as Doc
from canopy.plans.documents import MEMBER_OFFER_DOCUMENTS_SQL
from canopy.sources.tables import SCORES, table_path
from canopy.streaming.common import job_location, read_changes, read_stream, run_to_end, write_changes

PAIR_SCHEMA = "id_no string, modelCode string, win struct<seq:bigint,R_BB:string>"

STREAM_MEMBER_DOCUMENTS_SQL = MEMBER_OFFER_DOCUMENTS_SQL


def current_documents(spark: SparkSession, changelog: str) -> DataFrame:
    """The current document per member, folded from the latest pair per (member, code)."""
    pairs = read_changes(spark, changelog, StructType.fromDDL(PAIR_SCHEMA))
    return Doc.fold_documents(pairs.groupBy("id_no", "modelCode").agg(F.max("win").alias("win")))


def stream_member_documents(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the score rows that have landed and return the current document per member."""
    source = table_path(tables_dir, SCORES)
    out, ck = job_location(spark, "stream_member_documents", source, out_root, checkpoint)
    changelog = f"{out}/latest_pairs"
    schema = spark.read.parquet(source).schema
    query = (read_stream(spark, source, schema, max_files_per_trigger).writeStream
             .option("checkpointLocation", ck)
             .foreachBatch(lambda df, batch_id: write_changes(Doc.latest_value_per_code(df), batch_id, changelog))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return current_documents(spark, changelog)
