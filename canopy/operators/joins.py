"""Joining usage lines to small derived tables.

Billing grows with usage; the tables it is joined to (dimensions, pivots, lists of ids) grow
with the number of projects. When such a side is small enough, broadcasting it avoids
shuffling the usage lines at all, and a hot project costs nothing extra. Its size is not known
in advance, so ``sized_side`` materializes it once (checkpoint), measures it, and marks it for
broadcast only below a bound in bytes. Above the bound Spark shuffles both sides, with adaptive
execution splitting skewed partitions. By default it sorts both for the join, so a task holds as many
usage lines as its memory takes; ``above="shuffle_hash"`` keeps only the task's part of the side in memory
and lets the lines pass, for sides that have few rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.sinks.tables import cut_lineage

BROADCAST_BYTES_CONF = "canopy.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def broadcast_byte_limit(df: DataFrame) -> int:
    """The session's broadcast bound in bytes (``canopy.broadcast.maxBytes``, default 32 MB)."""
    value = df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def sized_side(df: DataFrame, max_bytes: int | None = None, above: str | None = None) -> DataFrame:
    """The side materialized once, and marked for broadcast if its rows, written as JSON, have at
    most ``max_bytes`` bytes in all; a larger one gets the join hint ``above``, if given."""
    limit = broadcast_byte_limit(df) if max_bytes is None else max_bytes
    side = cut_lineage(df)
    size = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= limit:
        return F.broadcast(side)
    return side.hint(above) if above else side
