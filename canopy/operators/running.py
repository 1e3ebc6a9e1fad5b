"""Running totals over tables in which one key may hold most rows.

A window over a key gathers all its rows in one task. Here rows are sorted into ranges of keys and
order first, so a key with many rows spans many ranges. Each range is summed up by itself, and what
the same key had in earlier ranges is added. A range boundary cuts at most one key, so there are fewer
such carried amounts than ranges, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.sinks.tables import cut_lineage

RANGE = "_range"


def sort_into_ranges(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows``, materialized, with the number of their range in ``_range``; NULLs come first."""
    return cut_lineage(rows.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()))


def add_running_totals(ranged: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Running sums (this row included) of the columns ``totals`` per ``keys``, in ``order``.

    Takes what ``sort_into_ranges`` returned for the same keys and order. Rows equal in all of them are
    counted one after the other in any order. A NULL key is a key of its own; amounts must not be NULL.
    """
    carried = {f"_carried_{name}": F.sum(amount) for name, amount in totals.items()}
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    cut = (ranged.groupBy(*keys, RANGE).agg(*[amount.alias(name) for name, amount in carried.items()])
           .withColumns({name: F.sum(name).over(earlier) for name in carried})
           .where(F.col(next(iter(carried))).isNotNull())
           .withColumnsRenamed({c: f"_cut_{c}" for c in [*keys, RANGE]}))
    same = F.col(RANGE) == F.col(f"_cut_{RANGE}")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_cut_{key}"))
    within = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumns({name: F.sum(amount).over(within) for name, amount in totals.items()})
            .join(F.broadcast(cut), same, "left")
            .withColumns({name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0)) for name in totals})
            .drop(*carried, *[f"_cut_{c}" for c in [*keys, RANGE]]))


def running_totals(rows: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums per ``keys`` in ``order`` added, as ``add_running_totals`` describes."""
    return add_running_totals(sort_into_ranges(rows, keys, order), keys, order, totals).drop(RANGE)
