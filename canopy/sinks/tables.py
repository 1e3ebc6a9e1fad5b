"""Table writers.

Parquet tables cannot be updated in place, and overwriting a path that the same plan reads
destroys it. Every job therefore writes a *new* location and returns a reader over it:

* ``write_new_table``   - create a table, refusing to replace an existing one;
* ``publish_snapshot``  - write the next version of a table into a fresh snapshot folder; a
  folder becomes visible only once Spark's commit has written ``_SUCCESS``, so a job stopped
  part-way never publishes a partial table and a rerun simply writes another snapshot;
* ``write_partition``   - replace exactly one partition, leaving others untouched;
* ``publish_kv_cells``  - key-value cells as a snapshot sorted and range-partitioned by row key;
* ``append_audited``    - append rows stamped with an audit user and time.

Output folders default to ``<spark.sql.warehouse.dir>/canopy``, the cluster's shared table
location; scratch data for lineage cuts goes to the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def default_output_root(spark: SparkSession) -> str:
    """Where jobs write their tables unless told otherwise."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/canopy"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; if none is configured, one under the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or (default_output_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame reliably (``checkpoint``) so iterative plans stay short.

    The data lands in the shared checkpoint folder, so lost executors do not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """A sortable, unique id for one run: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create a Parquet table at ``path``; fails if anything exists there already."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_snapshot(df: DataFrame, table_root: str, snapshot_id: str | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as a new snapshot of the table rooted at ``table_root``.

    Returns the snapshot path and a reader over it. Earlier snapshots stay as they are, so a
    job may read the current snapshot and publish the next one in the same plan.
    """
    path = f"{table_root.rstrip('/')}/snapshot={snapshot_id or new_run_id()}"
    return path, write_new_table(df, path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Paths of the completely written tables below ``root`` whose folder names begin with ``prefix``, in name order."""
    fs, folder, jvm = _fs_and_path(spark, root)
    if not fs.exists(folder):
        return []
    found = (status.getPath() for status in fs.listStatus(folder) if status.isDirectory())
    return sorted(p.toString() for p in found if p.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the latest committed snapshot of a table, or None when there is none."""
    return max(committed_folders(spark, table_root, "snapshot="), default=None)


def latest_table(spark: SparkSession, table_root: str, first: DataFrame, continue_run: bool) -> DataFrame:
    """What a job that publishes snapshots under ``table_root`` starts from: the latest snapshot if
    ``continue_run`` is set and there is one, else ``first``."""
    path = current_snapshot(spark, table_root) if continue_run else None
    return spark.read.parquet(path) if path else first


def write_partition(df: DataFrame, path: str, partition_col: str, value) -> None:
    """Replace one partition of the table at ``path`` by ``df``, also if it has no rows; others stay."""
    (df.drop(partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path.rstrip('/')}/{partition_col}={value}"))


def publish_kv_cells(cells: DataFrame, table_root: str) -> tuple[str, DataFrame]:
    """Publish key-value cells as the cell table's next snapshot, sorted by row key.

    Cells are range-partitioned by row key so each output file covers one key range, the
    layout a key-value store bulk load expects. Each run publishes the complete cell set, so
    a rerun replaces a member's cell instead of duplicating it.
    """
    return publish_snapshot(cells.repartitionByRange("row_key").sortWithinPartitions("row_key"),
                            table_root)


def append_audited(rows: DataFrame, path: str, user, ts) -> DataFrame:
    """Append rows to a table stamped with ``create_user`` and ``create_timestamp``.

    ``user`` and ``ts`` are values or columns (for example ``F.session_user()`` and
    ``F.current_timestamp()``); returns the stamped rows.
    """
    u = F.lit(user) if isinstance(user, str) else user
    t = ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")
    stamped = rows.withColumns({"create_user": u.cast("string"), "create_timestamp": t})
    stamped.write.mode("append").parquet(path)
    return stamped
