"""Existing resources that a label request with a mistyped target most likely meant.

Ids are looked up in an index of *deletions*: two ids are at most D edits apart only if deleting up to D
characters from each can give the same text. So ids meet their near ones in an equi-join on such texts, which are
spread as evenly as the ids, and only those pairs have their distance computed. Ids are compared field by field,
each distinct id once, however many resources carry it; the near ids of a target's fields are then put
together and looked up in the inventory by an equi-join.

An id has hundreds of such texts, which Spark's size estimates do not foresee. So joins to known ids name their method,
or Spark could collect the whole index for a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.joins import sized_side
from canopy.operators.labels import KEY, inventory_keys
from canopy.sinks.tables import cut_lineage

FIELDS = KEY[1:]
#: Fields that a resource is matched on, by its kind.
MATCHED_ON = {
    "project": ["projectid"],
    "instance": ["projectid", "resourceid", "zone"],
    "bucket": ["resourceid"],
    "kv_instance": ["projectid", "resourceid"],
    "dataset": ["projectid", "resourceid"],
    "table": ["projectid", "resourceid", "sub_resource_id"],
}


def _matched(kind: str | Column, field: str) -> Column:
    return (F.col(kind) if isinstance(kind, str) else kind).isin([k for k, fields in MATCHED_ON.items() if field in fields])


def _without(value: Column, places: Column) -> Column:
    """``value`` with the character at the 1-based place deleted; unchanged for place 0."""
    return F.when(places == 0, value).otherwise(F.concat(F.left(value, places - 1), F.substr(value, places + 1)))


def deletions(values: DataFrame, column: str, edits: int) -> DataFrame:
    """A row per ``field`` and value of ``column`` and text left after deleting up to ``edits`` characters, as the
    hash ``left_over`` of field and text."""
    rows = values.withColumns({"_text": F.col(column), "_at": F.lit(0)})
    for _ in range(edits):  # later deletions are never further left, so each set of places comes once
        rows = rows.withColumn("_at", F.explode(F.sequence("_at", F.greatest("_at", F.char_length("_text"))))).withColumn("_text", _without(F.col("_text"), F.col("_at")))
    return rows.select(*values.columns, F.xxhash64("field", "_text").alias("left_over"))


def near_values(asked: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """``field, asked, known, distance``: pairs of ``field, asked`` and ``field, known`` at most ``edits`` apart.

    Distance counts inserted, deleted and replaced characters; case matters. The index holds a hash in place of each
    known value; values with equal hashes are all compared.
    """
    probes = sized_side(deletions(asked, "asked", edits), above="shuffle_hash")
    known = known.withColumn("_known", F.xxhash64("known"))
    index = deletions(known, "known", edits).select("left_over", "_known")
    pairs = index.join(probes, "left_over").select("field", "asked", "_known").distinct()
    return (pairs.join(known.hint("merge"), ["field", "_known"]).select("field", "asked", "known", F.levenshtein("asked", "known", edits).alias("distance"))
            .where("distance >= 0"))


def _distinct_values(rows: DataFrame, name: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias(name)) for f in FIELDS])
    return rows.select(F.inline(cells)).distinct()


def suggest_label_targets(targets: DataFrame, inventory: DataFrame, edits: int = 2) -> DataFrame:
    """For each target (``target_kind`` and key columns), the nearest resources of its kind within ``edits``, ties included.

    A resource's distance is the sum over the fields its kind is matched on. Resources without one of them are
    skipped. A target with nothing near gives one row without a suggestion. Few edits are tried first, and
    only targets that found nothing go on to more.
    """
    keyed = inventory_keys(inventory)
    keys = {"target_kind": "_k_kind", **{f: f"_k_{f}" for f in FIELDS}}
    complete = reduce(lambda a, b: a & b, [F.col(f"_k_{f}").isNotNull() | ~_matched("_k_kind", f) for f in FIELDS])
    # Fields that a kind is not matched on are empty on both sides, so they are equal.
    known = cut_lineage(keyed.where(complete).select(*[F.coalesce(k, F.lit("")).alias(f"suggested_{c}") for c, k in keys.items()]).distinct())
    known_values = cut_lineage(_distinct_values(known.withColumnsRenamed({f"suggested_{f}": f for f in FIELDS}), "known"))
    left = cut_lineage(targets.select(*[F.coalesce(c, F.lit("")).alias(c) for c in KEY]).distinct())
    found = []
    for distance in range(1, edits + 1):
        near = cut_lineage(near_values(_distinct_values(left, "asked"), known_values, distance))
        tried = left.withColumn("distance", F.lit(0))
        for field in FIELDS:
            options = near.where(F.col("field") == field).select(F.col("asked").alias(field), F.col("known").alias(f"suggested_{field}"), F.col("distance").alias("_more"))
            tried = tried.join(options, field).withColumn("distance", F.col("distance") + F.col("_more")).drop("_more").where(F.col("distance") <= distance)
        hits = tried.withColumn("suggested_target_kind", F.col("target_kind")).join(known.hint("merge"), known.columns, "left_semi")
        nearest = F.min("distance").over(Window.partitionBy(*KEY))
        found.append(cut_lineage(hits.withColumn("_nearest", nearest).where("distance = _nearest")))
        left = cut_lineage(left.join(found[-1], KEY, "left_anti"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found, left)

    def cells(prefix: str) -> list[Column]:
        return [F.when(_matched("target_kind", f), F.col(prefix + f)).alias(prefix + f) for f in FIELDS]

    return rows.select("target_kind", *cells(""), *cells("suggested_"), "distance")


def inheritance_sheet(inventory: DataFrame) -> DataFrame:
    """Label sheet lines that give each resource the labels of its project that it lacks.

    Of a repeated key on the project's record the last entry counts. Lines that a label run would reject or read
    differently, such as values with a colon or outer white space, are left out, as they would come back each time.
    """
    from canopy.functions.common import last_value_per_key, strip_ws
    from canopy.operators.labels import CELLS, LABELS, validate_label_rows

    own = F.filter(F.coalesce("labels", F.array().cast(LABELS)), lambda e: e["key"].isNotNull())
    is_record = (F.col("target_kind") == "project") & (F.col("resourceid") == F.col("projectid")) & F.col("zone").isNull() & F.col("sub_resource_id").isNull()
    given = sized_side(inventory.where(is_record & (F.size(own) > 0)).select(F.col("projectid").alias("_project"), last_value_per_key(own).alias("_given")))
    kind = F.col("target_kind")
    resource = (F.when(kind == "instance", "compute engine").when(kind == "bucket", "storage").when(kind == "kv_instance", "bigtable")
                .when(kind.isin("dataset", "table"), "bigquery"))
    lacking = F.map_filter("_given", lambda k, v: ~F.exists(own, lambda e: e["key"] == k))
    cells = inventory.where(kind != "project").join(given, F.col("projectid") == F.col("_project")).select(
        "projectid", resource.alias("resource"), "resourceid", F.when(kind == "table", "table").alias("sub_resource"), "sub_resource_id", "zone",
        F.explode(lacking)).where("value is not null")
    plain = reduce(lambda a, b: a & b, [F.coalesce(strip_ws(c) == F.col(c), F.lit(True)) for c in ("projectid", "resourceid", "sub_resource_id", "zone", "key", "value")])
    lines = cells.where(plain).withColumns({"label": F.concat_ws(":", "key", "value"), "line_no": F.lit(0)})
    return validate_label_rows(lines).where("valid").select(*[F.coalesce(c, F.lit("")).alias(c) for c in CELLS]).distinct()
