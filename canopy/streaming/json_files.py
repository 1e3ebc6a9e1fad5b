"""Loading newline-delimited JSON files into one table, each file once.

A file stream keeps track of the files it has read, so a run loads only new ones. Each batch is stored in a
folder of its own and counts once its row in the list of loads is complete; a batch that is repeated after a
stop is either there already or written anew, so nothing is lost or doubled. Fields are detected in every
batch and become columns when they first appear; each step reads the files anew, as text takes far more room than the table. Lines that are not valid, or whose values do not fit
their columns, are set aside with their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canopy.sinks.tables import committed_folders, new_run_id, write_new_table
from canopy.streaming.common import run_to_end

_BROKEN = "_broken"


def _load_batch(lines: DataFrame, batch_id: int, root: str, types: StructType) -> None:
    """Store one batch of ``value, file``; does nothing if a run that was stopped afterwards had stored it."""
    spark = lines.sparkSession
    if committed_folders(spark, f"{root}/loads", f"batch={batch_id}-"):
        return
    run = f"batch={batch_id}-{new_run_id()}"
    present = {r[0] for r in lines.select(F.explode(F.json_object_keys("value"))).distinct().collect()}
    known = {f.name: f for f in types.fields}
    fields = [f for f in types.fields if f.name in present] + [StructField(c, StringType()) for c in sorted(present - set(known))]
    row = F.from_json("value", StructType([*fields, StructField(_BROKEN, StringType())]), {"columnNameOfCorruptRecord": _BROKEN})
    parsed = lines.withColumn("row", row).withColumn("broken", F.json_object_keys("value").isNull() | F.col(f"row.{_BROKEN}").isNotNull())
    write_new_table(parsed.where("not broken").select("file", *[F.col("row")[f.name].alias(f.name) for f in fields]), f"{root}/table/{run}")
    write_new_table(parsed.where("broken").select("file", "value"), f"{root}/broken_lines/{run}")
    write_new_table(parsed.groupBy("file").agg(F.count("*").alias("lines"), F.count_if("broken").alias("broken")), f"{root}/loads/{run}")


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    runs = [path.rsplit("/", 1)[1] for path in committed_folders(spark, f"{root}/loads", "batch=")]
    return spark.read.option("mergeSchema", True).parquet(*[f"{root}/{table}/{run}" for run in runs])


def load_json_files(spark: SparkSession, source: str, root: str, types: StructType, files_at_once: int = 1000) -> DataFrame:
    """Load the files below ``source`` that the table under ``root`` lacks; returns the whole table.

    ``types`` gives the type of known fields; a field that it lacks is kept as text. The column ``file`` names each
    row's source. ``loaded_files`` and ``broken_lines`` read the list of loads and the lines set aside. Blank lines are
    broken lines. Fields whose names differ only in case must not occur.
    """
    lines = (spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_at_once)
             .load(source).select("value", F.col("_metadata.file_path").alias("file")))
    run_to_end(lines.writeStream.foreachBatch(lambda batch, batch_id: _load_batch(batch, batch_id, root, types))
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return _read(spark, root, "table")


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """``file, lines, broken`` of every loaded file."""
    return _read(spark, root, "loads")


def broken_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file, value`` of every line set aside."""
    return _read(spark, root, "broken_lines")
