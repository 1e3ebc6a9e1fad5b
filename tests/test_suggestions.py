"""Suggested label targets against a comparison of all pairs, and inherited labels, on small made-up inventories."""

from __future__ import annotations

import random
from functools import cache

from canopy.operators import labels as L
from canopy.operators import suggestions
from canopy.operators.joins import sized_side
from canopy.operators.suggestions import FIELDS, MATCHED_ON, inheritance_sheet, suggest_label_targets
from tests.builders import INVENTORY_DDL


@cache
def distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)

    def made_up_id():
        return rng.choice(["a", "b"]) + rng.choice(["pp", "pq", "é", ""]) + str(rng.randrange(12))

    def row(kind):
        return {f: made_up_id() if f in MATCHED_ON[kind] else None for f in FIELDS}

    kinds = [*MATCHED_ON] * 8
    inventory = [(k, r := row(k))[0:2] for k in kinds]
    inventory[0][1]["projectid"] = None
    existing = {(k, *r.values()) for k, r in inventory}
    targets = {(k, *row(k).values()) for k in kinds} - existing | {("bucket", None, "nothing like it", None, None)}
    rows = [(k, r["projectid"] or "any", r["resourceid"] or r["projectid"] or "x", r["sub_resource_id"], r["zone"], None, None) if k != "project" or r["projectid"]
            else (k, None, "x", None, None, None, None) for k, r in inventory]
    want = set()
    for target in targets:
        near = [(sum(distance(a, b) for a, b in zip(target[1:], known[1:]) if a is not None), known) for known in existing
                if known[0] == target[0] and all(known[1 + FIELDS.index(f)] is not None for f in MATCHED_ON[known[0]])]
        least = min((d for d, _ in near), default=9)
        want |= {(*target, *known[1:], d) for d, known in near if d == least} if least <= 2 else {(*target, *[None] * 5)}
    asked = spark.createDataFrame(sorted(targets, key=str), "target_kind string, projectid string, resourceid string, sub_resource_id string, zone string")
    got = [tuple(r) for r in suggest_label_targets(asked, spark.createDataFrame(rows, INVENTORY_DDL)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_inventory_and_index_are_not_collected_for_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "sized_side", lambda df, **kwargs: sized_side(df, 0, **kwargs))  # as if many ids were asked for
    asked, known = (spark.createDataFrame([("projectid", "abcdef")], f"field string, {name} string") for name in ("asked", "known"))
    near = suggestions.near_values(asked, known, 2)
    plan = spark.createDataFrame([("project", "p", None, None, None, [])], f"target_kind string, projectid string, resourceid string, sub_resource_id string, zone string, labels {L.LABELS}")
    missing = L.unmatched_label_targets(plan, spark.createDataFrame([], INVENTORY_DDL))
    for rows in (near, missing):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 1


def test_inherited_labels_are_asked_for_once(spark):
    given = [("team", "old"), ("team", "data"), ("env", "prod"), ("note", "a:b"), ("empty", None), (" odd", "x")]
    rows = [("project", "p", "p", None, None, given, None), ("instance", "p", "vm", None, "z1", [("env", "dev")], None), ("bucket", "p", "logs", None, None, None, None),
            ("table", "p", "ds", "t", None, [], None), ("instance", "q", "vm", None, "z1", None, None), ("dataset", "p", " ds", None, None, None, None)]
    inventory = spark.createDataFrame(rows, INVENTORY_DDL)
    sheet = inheritance_sheet(inventory)
    assert sorted(tuple(r) for r in sheet.collect()) == [
        ("p", "bigquery", "ds", "table", "t", "", "env:prod"), ("p", "bigquery", "ds", "table", "t", "", "team:data"),
        ("p", "compute engine", "vm", "", "", "z1", "team:data"),
        ("p", "storage", "logs", "", "", "", "env:prod"), ("p", "storage", "logs", "", "", "", "team:data")]
    numbered = sheet.selectExpr("monotonically_increasing_id() AS line_no", "*")
    assert inheritance_sheet(L.apply_label_plan(inventory, L.label_plan(numbered))).isEmpty()
