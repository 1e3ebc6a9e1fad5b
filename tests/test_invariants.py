"""Invariants that hold on any table set, checked on the regular and the dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canopy.functions.common import money_sum
from canopy.operators import costs as C
from canopy.operators import dimensions as D
from canopy.operators import labels as L
from canopy.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_long_dimension_has_four_rows_per_wide_row(spark, tables):
    b, ov = read_table(spark, tables, "billing_export"), read_table(spark, tables, "name_overrides")
    wide = D.wide_dimension(b, ov)
    assert D.unpivot_levels(wide).count() == 4 * wide.count()


def test_every_requested_tag_is_present_after_the_merge(spark, tables):
    sheet, inv = read_table(spark, tables, "label_sheet"), read_table(spark, tables, "resource_inventory")
    plan = L.label_plan(sheet)
    merged = L.apply_label_plan(inv, plan)
    inv_keys = L.inventory_keys(merged).select(
        F.col("_k_kind").alias("target_kind"), F.col("_k_projectid").alias("projectid"),
        F.col("_k_resourceid").alias("resourceid"), F.col("_k_sub_resource_id").alias("sub_resource_id"),
        F.col("_k_zone").alias("zone"), F.explode("labels").alias("have"))
    wanted = plan.select(*L.KEY, F.explode("labels").alias("want"))
    matched = wanted.join(inv_keys, [wanted[c].eqNullSafe(inv_keys[c]) for c in L.KEY])
    missing = matched.groupBy(*[wanted[c] for c in L.KEY], "want").agg(
        F.count_if(F.col("have") == F.col("want")).alias("n")).where("n = 0")
    assert missing.count() == 0
    old_keys = inv.select(F.explode("labels").alias("e")).select("e.key").distinct().count()
    new_keys = merged.select(F.explode("labels").alias("e")).select("e.key").distinct().count()
    assert new_keys >= old_keys


def test_subtree_cost_is_direct_plus_children(spark, tables):
    b = read_table(spark, tables, "billing_export")
    rec = C.folder_cost_reconciliation(b)
    segs = F.array_remove(F.split("project.ancestry_numbers", "/"), "")
    n = F.greatest(F.size(segs) - 1, F.lit(0))
    edges = (b.where(F.col("project.ancestry_numbers").isNotNull())
             .select(F.explode(F.arrays_zip(F.slice(segs, 1, n).alias("p"), F.slice(segs, 2, n).alias("c")))
                     .alias("e"))
             .select(F.col("e.p").alias("parent"), F.col("e.c").alias("child")).distinct())
    shared = edges.groupBy("child").count().where("count > 1").select("child")
    excused = edges.join(shared, "child").select(F.col("parent").alias("node_id")).distinct()
    off = rec.where(F.col("difference") != 0).join(excused, "node_id", "left_anti")
    assert rec.count() > 0 and off.count() == 0


def test_single_project_folder_costs_what_its_project_costs(spark, tables):
    b = read_table(spark, tables, "billing_export")
    rollup = C.folder_cost_rollup(b).where("projects = 1")
    segs = F.array_remove(F.split("project.ancestry_numbers", "/"), "")
    per_node_project = (b.where(F.col("project.ancestry_numbers").isNotNull())
                        .select("currency", "cost", F.col("project.id").alias("pid"),
                                F.explode(F.array_distinct(segs)).alias("node_id"))
                        .groupBy("node_id", "currency", "pid").agg(money_sum("cost").alias("c")))
    joined = rollup.join(per_node_project, ["node_id", "currency"])
    assert joined.count() == rollup.count()
    assert joined.where(F.abs(F.col("c") - F.col("subtree_cost")) > 1e-9).count() == 0


def test_ledger_cost_equals_billing_cost(spark, tables):
    b = read_table(spark, tables, "billing_export")
    ledger_total = C.cost_credit_ledger(b).agg(money_sum("cost")).first()[0]
    assert ledger_total == b.agg(money_sum("cost")).first()[0]
