"""Shared pieces of the streaming jobs.

* Sources are Spark file streams over a table folder: each new file is picked up once, in
  the order files land, and the offsets live in the query's checkpoint.
* Keyed results are kept as a *changelog*: every micro-batch writes the rows it changed into
  its own ``batch=<id>`` folder, replacing that folder if the batch is replayed after a
  failure, so a restart never duplicates a batch. The current table is combined from all
  changes when it is read.
* Each job keeps its output and its checkpoint in a folder named after the job and its
  source (under ``spark.sql.streaming.checkpointLocation`` for the checkpoint when the session
  sets it), so rerunning a job resumes it and a different source never shares its progress.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.sinks.tables import default_output_root


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def job_location(spark: SparkSession, job: str, source: str, out_root: str | None = None,
                 checkpoint: str | None = None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job for one source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    out = f"{out_root or default_output_root(spark)}/{job}/{tag}"
    if checkpoint:
        return out, checkpoint
    ck_root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    return out, (f"{ck_root.rstrip('/')}/{job}/{tag}" if ck_root else f"{out}/checkpoint")


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None):
    """A file stream over a table's Parquet files, optionally capped per micro-batch."""
    # By default Spark ignores files dated a week before the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def write_changes(batch: DataFrame, batch_id: int, changelog: str) -> None:
    """Store one micro-batch's changed rows; a replayed batch replaces its own folder."""
    batch.write.mode("overwrite").parquet(f"{changelog}/batch={batch_id}")


def read_changes(spark: SparkSession, changelog: str, schema: StructType) -> DataFrame:
    """All stored changes with their ``batch`` id; empty when nothing was stored yet."""
    full = StructType(list(schema.fields)).add("batch", "long")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(changelog)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(changelog)


def run_to_end(query) -> None:
    """Wait for an available-now query to consume everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
