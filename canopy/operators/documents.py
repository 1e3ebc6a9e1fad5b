"""Per-entity JSON documents for key-value serving.

Score rows ``(id_no, modelCode, R_BB, seq)`` are folded into one JSON object per member id,
``{"<modelCode>": "<R_BB>", ...}``, the row with the greatest ``seq`` winning for a repeated
code. The fold is two aggregations rather than collecting every row of a member: first one
winner per (member, code), combined map-side so a member with many rows never lands whole in
one task, then one small list of (code, value) per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_ENTRIES = "array<struct<key:string,value:string>>"


def key_rows(rows: DataFrame, key: str = "id_no") -> DataFrame:
    """Rows keyed by a non-NULL key; rows without a key are dropped before any shuffle."""
    return rows.where(F.col(key).isNotNull())


def group_rows_by_key(rows: DataFrame, key: str = "id_no", order: str = "seq") -> DataFrame:
    """All rows sharing a key, as one sorted list per key (``rows`` column).

    Meant for inspection and small keyed sets; the document fold below never needs it.
    """
    others = [c for c in rows.columns if c != key]
    return (key_rows(rows, key).groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(order, *[c for c in others if c != order])))
                 .alias("rows")))


def latest_value_per_code(rows: DataFrame) -> DataFrame:
    """One row per (id_no, modelCode) seen; ``win`` is the (seq, R_BB) of the latest complete
    row (ties: greatest R_BB), NULL when no row of the pair has both code and value."""
    complete = F.col("modelCode").isNotNull() & F.col("R_BB").isNotNull()
    return (key_rows(rows).groupBy("id_no", "modelCode")
            .agg(F.max(F.when(complete, F.struct("seq", "R_BB"))).alias("win")))


def fold_documents(per_code: DataFrame) -> DataFrame:
    """Per member: the JSON document (keys sorted by code point, no white space) and its size."""
    entries = F.array_sort(F.collect_list(F.when(F.col("win").isNotNull(), F.struct(
        F.col("modelCode").alias("key"), F.col("win.R_BB").alias("value")))))
    docs = per_code.groupBy("id_no").agg(entries.cast(DOC_ENTRIES).alias("_e"))
    return docs.select("id_no", F.to_json(F.map_from_entries("_e")).alias("document"),
                       F.size("_e").cast("int").alias("codes"))


def member_offer_documents(rows: DataFrame) -> DataFrame:
    """One JSON document per member id: its codes and latest values (``{}`` when none are complete)."""
    return fold_documents(latest_value_per_code(rows))


def kv_cells(docs: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One wide-column cell per member: row key, family, qualifier and value as UTF-8 bytes."""
    return docs.select(F.encode("id_no", "UTF-8").alias("row_key"),
                       F.encode(F.lit(family), "UTF-8").alias("family"),
                       F.encode(F.lit(qualifier), "UTF-8").alias("qualifier"),
                       F.encode("document", "UTF-8").alias("value"))


def approx_distinct_members_by_code(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members per model code (HyperLogLog++, relative error ``rsd``)."""
    return (key_rows(rows).where(F.col("modelCode").isNotNull())
            .groupBy("modelCode")
            .agg(F.approx_count_distinct("id_no", rsd).cast("bigint").alias("members_estimate")))
