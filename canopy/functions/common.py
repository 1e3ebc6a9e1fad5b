"""Small column helpers shared by the cost, hierarchy, label and document operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that a total never depends on how rows are partitioned.
# Twelve decimals keep the smallest unit prices exact.
MONEY = "decimal(28,12)"


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, returned as a double; NULL when there are no rows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast("double")


def credit_total(credits: Column | str) -> Column:
    """Per-row sum of every credit amount, named or not, as an exact decimal (0 when none)."""
    arr = F.col(credits) if isinstance(credits, str) else credits
    return F.aggregate(
        F.coalesce(arr, F.array()),
        F.lit(0).cast(MONEY),
        lambda acc, c: (acc + F.coalesce(c["amount"].cast(MONEY), F.lit(0).cast(MONEY))).cast(MONEY),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only drops spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn the empty result into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def sorted_kv(entries: Column) -> Column:
    """Sort an array of ``struct<key, value>`` by key in code-point order."""
    return F.array_sort(entries, lambda a, b: F.when(a["key"] < b["key"], -1)
                        .when(a["key"] > b["key"], 1).otherwise(0))


def last_value_per_key(entries: Column) -> Column:
    """Collapse a ``struct<key, value>`` list so that the later entry wins for a repeated key.

    The result is a map; a NULL list counts as empty.
    """
    arr = F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>"))
    return F.aggregate(
        arr,
        F.create_map().cast("map<string,string>"),
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["key"]),
            F.create_map(e["key"], e["value"]),
        ),
    )
