"""Bulk label requests: validate a request sheet, group it per target resource, merge the
requested labels into a resource inventory.

A sheet line names a resource by type and ids and carries one ``key:value`` label. Lines are
validated with column expressions (no per-row Python), grouped into one tag set per target
with the later sheet line winning for a repeated key, and merged into the inventory with a
single join on a canonical target key:

=============  ===========================================  ==========================
target kind    sheet type                                   key columns
=============  ===========================================  ==========================
project        project                                      projectid
instance       compute engine                               projectid, resourceid, zone
bucket         storage                                      resourceid
kv_instance    bigtable                                     projectid, resourceid
dataset        bigquery (no sub-resource)                   projectid, resourceid
table          bigquery with sub-resource table or view     projectid, resourceid, sub_resource_id
=============  ===========================================  ==========================

Columns a kind does not use are NULL in the key, and keys are compared null-safely, so one
equi-join handles all six kinds. New values win and no label is ever removed, which makes a
second application of the same sheet a no-op.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.common import blank_to_null, last_value_per_key, sorted_kv, strip_ws
from canopy.operators.joins import sized_side

CELLS = ["projectid", "resource", "resourceid", "sub_resource", "sub_resource_id", "zone", "label"]
KEY = ["target_kind", "projectid", "resourceid", "sub_resource_id", "zone"]
TYPES = ["project", "compute engine", "storage", "bigtable", "bigquery"]
SUB_TYPES = ["table", "view"]
CHECK_COLUMNS = ["line_no", "resource_type", "valid", "reject_reason", "label_key", "label_value"]
LABELS = "array<struct<key:string,value:string>>"


def normalize_label_rows(cells: DataFrame) -> DataFrame:
    """Trim every cell (tabs included) and turn empty cells into NULL; drop all-empty lines.

    Accepts both the seven-cell layout and the five-cell layout
    (``projectid, resource, resourceid, label, zone``); missing cells become NULL.
    """
    present = set(cells.columns)
    cols = [F.col("line_no")] + [
        (blank_to_null(c) if c in present else F.lit(None).cast("string")).alias(c) for c in CELLS]
    rows = cells.select(*cols)
    return rows.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CELLS]))


def validate_label_rows(cells: DataFrame) -> DataFrame:
    """Normalized lines with ``resource_type``, ``sub``, ``valid``, ``reject_reason``,
    ``label_key`` and ``label_value``; the first failing rule gives the reason."""
    rows = normalize_label_rows(cells)
    rtype, sub = F.lower("resource"), F.lower("sub_resource")
    missing = (F.col("projectid").isNull()
               | ((rtype != "project") & F.col("resourceid").isNull())
               | ((rtype == "compute engine") & F.col("zone").isNull())
               | ((rtype == "bigquery") & sub.isNotNull() & F.col("sub_resource_id").isNull()))
    colons = F.length("label") - F.length(F.regexp_replace("label", ":", ""))
    reason = (F.when(rtype.isNull() | ~rtype.isin(TYPES), F.lit("bad_type"))
              .when(missing, F.lit("missing_field"))
              .when((rtype == "bigquery") & sub.isNotNull() & ~sub.isin(SUB_TYPES), F.lit("bad_sub_type"))
              .when(F.col("label").isNull() | (colons != 1), F.lit("bad_label")))
    parts = F.split("label", ":")
    out = rows.withColumns({"resource_type": rtype, "sub": sub, "reject_reason": reason})
    valid = F.col("reject_reason").isNull()
    return out.withColumns({
        "valid": valid,
        "label_key": F.when(valid, strip_ws(F.get(parts, 0))),
        "label_value": F.when(valid, strip_ws(F.get(parts, 1))),
    })


def label_line_validation(cells: DataFrame) -> DataFrame:
    """Per sheet line: type, validity, reason for rejection and the parsed label."""
    return validate_label_rows(cells).select(*CHECK_COLUMNS)


def label_quality_report(validated: DataFrame) -> DataFrame:
    """One row: lines counted, lines rejected, percent rejected (NULL for an empty sheet)."""
    return validated.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(~F.col("valid")).alias("invalid")).select(
        "total", "invalid",
        F.try_divide(F.col("invalid") * 100, F.col("total")).cast("double").alias("pct_invalid"))


def route_label_targets(valid_rows: DataFrame) -> DataFrame:
    """Adds the canonical target key (``target_kind`` plus the key columns it uses)."""
    t, has_sub = F.col("resource_type"), F.col("sub").isNotNull()
    kind = (F.when(t == "project", "project").when(t == "compute engine", "instance")
            .when(t == "storage", "bucket").when(t == "bigtable", "kv_instance")
            .when((t == "bigquery") & has_sub, "table").when(t == "bigquery", "dataset"))
    none = F.lit(None).cast("string")
    return valid_rows.withColumns({
        "target_kind": kind,
        "_projectid": F.when(t != "storage", F.col("projectid")).otherwise(none),
        "_resourceid": F.when(t != "project", F.col("resourceid")).otherwise(none),
        "_sub_resource_id": F.when((t == "bigquery") & has_sub, F.col("sub_resource_id")).otherwise(none),
        "_zone": F.when(t == "compute engine", F.col("zone")).otherwise(none),
    }).drop("projectid", "resourceid", "sub_resource_id", "zone").withColumnsRenamed({
        "_projectid": "projectid", "_resourceid": "resourceid",
        "_sub_resource_id": "sub_resource_id", "_zone": "zone"})


def group_label_maps(routed: DataFrame) -> DataFrame:
    """One tag set per target; the greatest ``line_no`` wins for a repeated key.

    Reduced per (target, key) first, so a target with many lines is combined map-side; the
    second grouping collects one entry per distinct key of a target.
    """
    per_key = (routed.groupBy(*KEY, "label_key")
               .agg(F.max_by("label_value", "line_no").alias("label_value"),
                    F.count(F.lit(1)).alias("_n")))
    return (per_key.groupBy(*KEY)
            .agg(sorted_kv(F.collect_list(F.struct(F.col("label_key").alias("key"),
                                                   F.col("label_value").alias("value"))))
                 .cast(LABELS).alias("labels"),
                 F.sum("_n").alias("lines"))
            .select(*KEY, "labels", "lines"))


def label_plan(cells: DataFrame) -> DataFrame:
    """Valid requests grouped into one sorted tag set per target resource."""
    return plan_of_validated(validate_label_rows(cells))


def plan_of_validated(checked: DataFrame) -> DataFrame:
    """``label_plan`` from what ``validate_label_rows`` returned."""
    return group_label_maps(route_label_targets(checked.where("valid")))


def inventory_keys(inventory: DataFrame) -> DataFrame:
    """Adds ``_k_*`` columns: the inventory row's canonical target key."""
    kind = F.col("target_kind")
    none = F.lit(None).cast("string")
    return inventory.withColumns({
        "_k_kind": kind,
        "_k_projectid": F.when(kind != "bucket", F.col("projectid")).otherwise(none),
        "_k_resourceid": F.when(kind != "project", F.col("resourceid")).otherwise(none),
        "_k_sub_resource_id": F.when(kind == "table", F.col("sub_resource_id")).otherwise(none),
        "_k_zone": F.when(kind == "instance", F.col("zone")).otherwise(none),
    })


def _key_match(inv: DataFrame, plan: DataFrame):
    return ((inv["_k_kind"] == plan["_p_kind"])
            & inv["_k_projectid"].eqNullSafe(plan["_p_projectid"])
            & inv["_k_resourceid"].eqNullSafe(plan["_p_resourceid"])
            & inv["_k_sub_resource_id"].eqNullSafe(plan["_p_sub_resource_id"])
            & inv["_k_zone"].eqNullSafe(plan["_p_zone"]))


def _plan_side(plan: DataFrame) -> DataFrame:
    return plan.select(*[F.col(c).alias(f"_p_{'kind' if c == 'target_kind' else c}") for c in KEY],
                       F.col("labels").alias("_p_labels"))


def merge_labels(old: F.Column, new: F.Column) -> F.Column:
    """Old labels (the later entry winning for a repeated key) updated with new ones, sorted."""
    old_map = last_value_per_key(F.filter(F.coalesce(old, F.array().cast(LABELS)),
                                          lambda e: e["key"].isNotNull()))
    new_map = F.map_from_entries(new)
    merged = F.map_zip_with(old_map, new_map, lambda k, o, n: F.coalesce(n, o))
    return sorted_kv(F.map_entries(merged)).cast(LABELS)


def _with_plan(inventory: DataFrame, plan: DataFrame, how: str) -> DataFrame:
    inv = inventory_keys(inventory)
    p = sized_side(_plan_side(plan))
    return inv.join(p, _key_match(inv, p), how)


def label_updates(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Every inventory row, with labels merged for rows a plan target matches, and ``changed``: whether the
    labels, as a mapping from key to value, are others than before."""
    planned = F.col("_p_kind").isNotNull()
    merged = merge_labels(F.col("labels"), F.col("_p_labels"))
    changed = planned & ~merge_labels(F.col("labels"), F.array().cast(LABELS)).eqNullSafe(merged)
    return _with_plan(inventory, plan, "left").select(
        "target_kind", "projectid", "resourceid", "sub_resource_id", "zone",
        F.when(planned, merged).otherwise(F.col("labels")).alias("labels"), "update_time", changed.alias("changed"))


def apply_label_plan(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Every inventory row, with labels merged for rows a plan target matches."""
    return label_updates(inventory, plan).drop("changed")


def unmatched_label_targets(plan: DataFrame, inventory: DataFrame) -> DataFrame:
    """Plan targets with no inventory resource of the same kind and key."""
    keyed = inventory_keys(inventory)
    # Compressed files make the inventory look small enough to broadcast when it is not.
    inv = keyed.select(*[c for c in keyed.columns if c.startswith("_k_")]).hint("merge")
    p = _plan_side(plan)
    missing = p.join(inv, _key_match(inv, p), "left_anti")
    return missing.select(*[F.col(f"_p_{'kind' if c == 'target_kind' else c}").alias(c) for c in KEY],
                          F.lit("not_found").alias("reason"))


def resources_missing_label(inventory: DataFrame, key: str) -> DataFrame:
    """Per target kind: resources, and how many have no label with this key."""
    has = F.coalesce(F.exists(F.col("labels"), lambda e: e["key"] == key), F.lit(False))
    return inventory.groupBy("target_kind").agg(F.count(F.lit(1)).alias("resources"),
                                                F.count_if(~has).alias("missing"))


def label_value(labels: F.Column, key: str) -> F.Column:
    """Value of ``key`` in a label list, the later entry winning; NULL when absent."""
    vals = F.transform(F.filter(labels, lambda e: e["key"] == key), lambda e: e["value"])
    return F.get(vals, F.size(vals) - 1)


def error_key(*cols) -> F.Column:
    """Composite item key: the columns joined by ``|``, NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def label_changes(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Per matched resource and planned key: the old value, the new value and the change
    (``added``, ``changed`` or ``unchanged``); an audit of what a label run does."""
    j = _with_plan(inventory, plan, "inner")
    old_map = last_value_per_key(F.filter(F.coalesce(F.col("labels"), F.array().cast(LABELS)),
                                          lambda e: e["key"].isNotNull()))
    per_key = j.select("target_kind", "projectid", "resourceid", "sub_resource_id", "zone",
                       old_map.alias("_old"), F.explode("_p_labels").alias("_new"))
    old_value = F.col("_old")[F.col("_new.key")]
    change = (F.when(~F.map_contains_key("_old", F.col("_new.key")), F.lit("added"))
              .when(old_value == F.col("_new.value"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return per_key.select(*KEY, F.col("_new.key").alias("label_key"),
                          F.when(F.map_contains_key("_old", F.col("_new.key")), old_value).alias("old_value"),
                          F.col("_new.value").alias("new_value"), change.alias("change"))
