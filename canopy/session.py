"""A session with the settings the jobs are designed for.

Adaptive execution re-plans joins from measured sizes and splits skewed partitions (the
hottest project carries about a tenth of all usage lines); the UTC session time zone makes
timestamps print as they are stored. Jobs do not depend on it: every date they derive is
computed in UTC explicitly. Shuffle width and file split size are per-cluster choices, as is
``canopy.broadcast.maxBytes``, the size below which a measured join side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files go as soon as nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "canopy", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the defaults above; ``conf`` entries override them,
    written with underscores for dots (``spark_sql_shuffle_partitions="2000"``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update({k.replace("_", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
