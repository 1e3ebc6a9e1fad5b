"""Edge cases of the cost, dimension, hierarchy, label and document operators on small rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from canopy.functions.common import money_sum
from canopy.operators import costs as C
from canopy.operators import dimensions as D
from canopy.operators import documents as Doc
from canopy.operators import hierarchy as H
from canopy.operators import labels as L
from tests.builders import (HIERARCHY_DDL, OVERRIDES_DDL, SCORES_DDL, T0, billing, billing_row, inventory,
                            node, nodes, sheet)


def rows_of(df, *cols):
    """Selected columns of every row, sorted (NULLs first)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is not None, str(x)) for x in t))


# ---------------------------------------------------------------- paths


def test_ancestor_filter_matches_whole_segments_only(spark):
    b = billing(spark, [billing_row("a", "/1/22/"), billing_row("b", "/1/223/"), billing_row("c", None)])
    got = C.filter_under_ancestor(b, "22").select("project.id").collect()
    assert [r[0] for r in got] == ["a"]


def test_levels_are_null_past_the_path_never_empty(spark):
    b = billing(spark, [billing_row("a", "/1/"), billing_row("b", "/1/2"), billing_row("c", "/1/2/"),
                        billing_row("d", None)])
    got = dict(C.path_to_levels(b).select("project.id", "level_1_id").collect())
    assert got == {"a": None, "b": "2", "c": "2", "d": None}


def test_date_range_includes_both_end_days_in_utc(spark):
    late = dt.datetime(2025, 3, 31, 23, 59, tzinfo=dt.timezone.utc)
    after = dt.datetime(2025, 4, 1, 0, 0, tzinfo=dt.timezone.utc)
    b = billing(spark, [billing_row("a", "/1/", 1.0, start=T0), billing_row("a", "/1/", 2.0, start=late),
                        billing_row("a", "/1/", 4.0, start=after)])
    got = C.cost_under_ancestor(b, "1", "2025-03-01", "2025-03-31").collect()[0]
    assert got["total_cost"] == 3.0


# ---------------------------------------------------------------- ledger and report


def test_ledger_keeps_repeated_credits_and_drops_unnamed(spark):
    credits = [("x", -1.0, "t", "i"), ("x", -1.0, "t", "i"), (None, -5.0, "t", "i")]
    b = billing(spark, [billing_row("a", "/1/", 10.0, credits=credits)])
    ledger = C.cost_credit_ledger(b)
    assert ledger.count() == 3
    sums = ledger.agg(F.sum("cost"), F.sum("credit_amount")).collect()[0]
    assert (sums[0], sums[1]) == (10.0, -2.0)
    assert rows_of(ledger, "cost_metric_type") == [(" Gross",), ("x",), ("x",)]


def test_ledger_of_a_row_without_credits_is_the_gross_row(spark):
    b = billing(spark, [billing_row("a", "/1/", 3.0, credits=[])])
    assert rows_of(C.cost_credit_ledger(b), "cost_metric_type", "cost", "credit_amount") == [(" Gross", 3.0, 0.0)]


def test_pivot_keeps_projects_without_folders_and_ignores_level_five(spark):
    h = spark.createDataFrame([
        ("p1", "Org", [], "u", T0),
        ("p2", "Org", [(f"f{k}", k) for k in range(1, 6)], "u", T0),
        ("p3", "Org", [(None, None)], "u", T0),
    ], HIERARCHY_DDL)
    got = {r["projectid"]: tuple(r)[2:] for r in C.pivot_folder_structure(h).collect()}
    assert got == {"p1": (None,) * 4, "p2": ("f1", "f2", "f3", "f4"), "p3": (None,) * 4}


def test_money_sums_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)], "cost double")
    for parts in (1, 2, 3):
        assert df.repartition(parts).agg(money_sum("cost")).collect()[0][0] == 0.6


def test_organization_total_is_attached_to_every_project_of_the_organization(spark):
    b = billing(spark, [billing_row("a", "/1/10/", 1.0), billing_row("b", "/1/20/", 2.0),
                        billing_row("c", "/2/", 5.0)])
    ancestry = spark.createDataFrame([("a",), ("a",), ("b",)], "projectid string")
    got = rows_of(C.org_cost_window(b, ancestry), "projectid", "total_cost_by_org")
    assert got == [("a", 3.0), ("b", 3.0)]


def test_reconciliation_is_exact_for_a_tree(spark):
    b = billing(spark, [billing_row("a", "/1/10/", 0.1), billing_row("b", "/1/10/11/", 0.2),
                        billing_row("c", "/1/", 0.3)])
    diffs = {r["node_id"]: r["difference"] for r in C.folder_cost_reconciliation(b).collect()}
    assert diffs == {"1": 0.0, "10": 0.0, "11": 0.0}


def test_repeated_rows_are_grouped_on_every_column(spark):
    r = billing_row("a", "/1/", 2.0)
    other = billing_row("a", "/1/", 2.0, labels=[("env", "x")])
    got = C.repeated_billing_rows(billing(spark, [r, r, r, other])).collect()
    assert [(g["copies"], g["extra_cost"]) for g in got] == [(3, 4.0)]


# ---------------------------------------------------------------- dimensions


def _overrides(spark, rows):
    return spark.createDataFrame(rows, OVERRIDES_DDL)


def test_override_applies_only_at_its_own_level(spark):
    b = billing(spark, [billing_row("a", "/1/9/5/"), billing_row("b", "/1/5/7/")])
    ov = _overrides(spark, [(2, "5", "five", 1), (0, "1", "org", 1), (0, "1", "org later", 2)])
    wide = {r["id"]: r for r in D.wide_dimension(b, ov).collect()}
    assert wide["a"]["folder_level_2_name"] == "five"
    assert wide["b"]["folder_level_1_name"] is None
    assert wide["a"]["org_name"] == "org later"


def test_unpivot_gives_four_rows_with_padding(spark):
    b = billing(spark, [billing_row("a", "/1/2/3/")])
    long = D.unpivot_levels(D.wide_dimension(b, _overrides(spark, [])))
    assert long.count() == 4
    assert rows_of(long, "level", "parent_folder_id") == [(None, None), (None, "3"), ("1", "1"), ("2", "2")]
    assert D.unpivot_levels(D.wide_dimension(b, _overrides(spark, [])), drop_empty=True).count() == 2


def test_four_level_report_uses_each_levels_own_id(spark):
    b = billing(spark, [billing_row("deep", "/1/a/b/c/d/", 1.0), billing_row("shallow", "/1/a/b/", 2.0)])
    ov = _overrides(spark, [(1, "a", "A", 1), (2, "b", "B", 1), (3, "c", "C", 1), (4, "d", "D", 1)])
    long = D.long_dimension(b, ov)
    inner = D.cost_lines_all_four_levels(b, long).collect()
    assert [(r["project_id"], r["level_4_name"]) for r in inner] == [("deep", "D")]
    left = {r["project_id"]: r for r in D.cost_lines_with_levels_left(b, long).collect()}
    assert (left["shallow"]["level_2_name"], left["shallow"]["level_3_name"]) == ("B", None)
    per_folder = D.cost_lines_per_ancestor_folder(b, long)
    assert per_folder.where("project_id = 'deep'").count() == 4


def test_sparse_levels_put_each_name_in_its_own_column(spark):
    b = billing(spark, [billing_row("deep", "/1/a/b/c/d/", 1.0)])
    ov = _overrides(spark, [(1, "a", "A", 1), (2, "b", "B", 1), (3, "c", "C", 1), (4, "d", "D", 1)])
    got = D.level_sparse_cost_lines(b, D.long_dimension(b, ov)).collect()
    assert len(got) == 4
    for r in got:
        set_cols = [k for k in range(1, 5) if r[f"level_{k}_name"] is not None]
        assert set_cols == [int(r["level"])]


# ---------------------------------------------------------------- hierarchy


def _tree(spark):
    return nodes(spark, [
        node("1", "organization", None, "Org"),
        node("20", "folder", "1", "Twenty"), node("30", "folder", "20", "Thirty"),
        node("p", "project", "30"), node("q", "project", "1"),
        node("lost", "project", "999"),
        node("x", "folder", "y"), node("y", "folder", "x"), node("cyc", "project", "x"),
        node("orphan", "folder", None),
    ])


def test_lineage_is_root_first_with_levels_from_the_organization(spark):
    chains = H.walk_chains(_tree(spark))
    paths = {r["projectid"]: (r["id_path"], r["name_path"], r["depth"]) for r in H.lineage_paths(chains).collect()}
    assert paths == {"p": ("/1/20/30", "/Twenty/Thirty", 2), "q": ("/1", "", 0)}
    fs = {r["projectid"]: r["folder_structure"] for r in
          H.build_folder_structure(H.resolved_projects(chains)).collect()}
    assert [(f["folder_name"], f["folder_level"]) for f in fs["p"]] == [("Twenty", 1), ("Thirty", 2)]
    assert fs["q"] == []


def test_broken_chains_have_one_reason_each(spark):
    chains = H.walk_chains(_tree(spark))
    broken = dict((r["node_id"], r["reason"]) for r in H.broken_tree_nodes(chains).collect())
    assert broken == {"lost": "missing_parent", "x": "cycle", "y": "cycle", "cyc": "cycle",
                      "orphan": "missing_parent"}
    req = spark.createDataFrame([(" p\t",), ("lost",), ("cyc",), ("nope",), ("",)], "line string")
    unresolved = dict((r[0], r[1]) for r in
                      H.unresolved_projects(H.requested_ids(req), _tree(spark), chains).collect())
    assert unresolved == {"lost": "missing_parent", "cyc": "cycle", "nope": "not_found"}


def test_cycle_members_pair_once_at_shortest_distance(spark):
    closure = H.folder_descendant_closure(H.walk_chains(_tree(spark)))
    got = rows_of(closure.where("descendant_id in ('x', 'cyc')"), "descendant_id", "ancestor_id", "distance")
    assert got == [("cyc", "x", 1), ("cyc", "y", 2), ("x", "y", 1)]


def test_long_chains_take_few_rounds_and_only_wanted_projects_are_joined(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(H, "cut_lineage", lambda df, cut=H.cut_lineage: rounds.append(1) or cut(df))
    rows = [node("f0", "organization", None, "Org")] + [node(f"f{i}", "folder", f"f{i - 1}") for i in range(1, 1001)]
    loop = [node(f"c{i}", "folder", f"c{(i + 1) % 60}") for i in range(60)]
    tree = nodes(spark, rows + loop + [node("deep", "project", "f1000"), node("other", "project", "f5"), node("stuck", "project", "c7")])
    chains = H.walk_chains(tree, spark.createDataFrame([("deep",), ("stuck",), ("absent",)], "projectid string"))
    assert len(rounds) <= 13
    assert rows_of(chains.outcome, "start_id", "status", "depth") == [("deep", "resolved", 1000), ("stuck", "cycle", None)]
    steps = rows_of(chains.steps.where("start_id = 'deep'"), "pos", "ancestor_id")
    assert sorted(steps) == [(i, f"f{1001 - i}") for i in range(1, 1002)]
    assert chains.steps.where("start_id = 'stuck'").count() == 60


def test_upsert_replaces_only_resolved_projects(spark):
    stored = spark.createDataFrame([("p", "OLD", [], "u", T0), ("p", "OLD", [], "u", T0),
                                    ("other", "O", [], "u", T0)], HIERARCHY_DDL)
    chains = H.walk_chains(_tree(spark))
    fresh = H.stamp_audit(H.build_folder_structure(H.resolved_projects(chains)).where("projectid = 'p'"),
                          "tester", "2024-01-01 00:00:00")
    out = H.upsert_hierarchy(stored, fresh)
    assert rows_of(out, "projectid", "organization_name") == [("other", "O"), ("p", "Org")]
    again = H.upsert_hierarchy(out, fresh)
    assert rows_of(again, "projectid", "organization_name", "create_user") == \
        rows_of(out, "projectid", "organization_name", "create_user")


def test_refresh_changes_classify_each_project(spark):
    chains = H.walk_chains(_tree(spark))
    fresh = H.build_folder_structure(H.resolved_projects(chains))
    stored = spark.createDataFrame([
        ("p", "Org", [("Twenty", 1), ("Thirty", 2)], "u", T0),
        ("q", "Org", [("Old", 1)], "u", T0), ("q", "Org", [], "u", T0),
    ], HIERARCHY_DDL)
    got = {r["projectid"]: (r["change"], r["stored_rows"]) for r in H.refresh_changes(stored, fresh).collect()}
    assert got == {"p": ("unchanged", 1), "q": ("updated", 2)}
    none_stored = H.refresh_changes(stored.where("projectid = 'zzz'"), fresh).collect()
    assert {r["change"] for r in none_stored} == {"inserted"}


def test_responses_resolve_only_complete_chains(spark):
    tree = _tree(spark)
    body = {"ancestor": [{"resourceId": {"type": "project", "id": "p"}},
                         {"resourceId": {"type": "folder", "id": "30"}},
                         {"resourceId": {"type": "folder", "id": "20"}},
                         {"resourceId": {"type": "organization", "id": "1"}}]}
    unknown = {"ancestor": [{"resourceId": {"type": "project", "id": "q"}},
                            {"resourceId": {"type": "folder", "id": "777"}},
                            {"resourceId": {"type": "organization", "id": "1"}}]}
    # Bodies made up for the test: one good, one naming an unknown folder, one cut off, one error.
    responses = spark.createDataFrame([
        ("p", T0, json.dumps(body)), ("q", T0, json.dumps(unknown)),
        ("r", T0, json.dumps(body)[:40]), ("s", T0, '{"error": {"code": 403, "message": "no", "status": "X"}}'),
    ], "projectid string, fetched_at timestamp, response string")
    resolved, failures = H.resolve_from_responses(H.scan_ancestry_responses(responses), tree)
    got = {r["projectid"]: [(f["folder_name"], f["folder_level"]) for f in r["folder_structure"]]
           for r in resolved.collect()}
    assert got == {"p": [("Twenty", 1), ("Thirty", 2)]}
    assert dict(failures.collect()) == {"q": "unknown_node", "r": "unparsable", "s": "error_response"}


def test_folder_names_with_quotes_and_braces_survive(spark):
    tree = nodes(spark, [node("1", "organization", None, "Org"), node("2", "folder", "1", "it's}, {odd"),
                         node("p", "project", "2")])
    fs = H.build_folder_structure(H.resolved_projects(H.walk_chains(tree))).collect()[0]["folder_structure"]
    assert [(f["folder_name"], f["folder_level"]) for f in fs] == [("it's}, {odd", 1)]


def test_folder_json_keeps_odd_names_and_reads_levels_as_text_or_numbers(spark):
    text = json.dumps([{"folder_name": "it's}, {odd", "folder_level": "1"},
                       {"folder_name": "B", "folder_level": 2}, {"folder_name": "C", "folder_level": "x"}])
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(H.parse_folder_json("t").alias("fs")).first()["fs"]
    assert [(f["folder_name"], f["folder_level"]) for f in got] == [("it's}, {odd", 1), ("B", 2), ("C", None)]


# ---------------------------------------------------------------- labels


def test_label_forms(spark):
    s = sheet(spark, [
        (1, "p", "project", "", "", "", "", "a"),
        (2, "p", "project", "", "", "", "", "a:b:c"),
        (3, "p", "project", "", "", "", "", " a : b "),
        (4, "p", "project", "", "", "", "", "a:"),
        (5, "p", "Project", "", "", "", "", "k:v"),
        (6, "p", "bigquery", "ds", "model", "m1", "", "k:v"),
        (7, "", "", "", "", "", "", ""),
        (8, " ", "\t", None, None, None, None, None),
        (9, "p", "compute engine", "vm", "", "", "", "k:v"),
    ])
    got = {r["line_no"]: (r["reject_reason"], r["label_key"], r["label_value"])
           for r in L.label_line_validation(s).collect()}
    assert got == {1: ("bad_label", None, None), 2: ("bad_label", None, None), 3: (None, "a", "b"),
                   4: (None, "a", ""), 5: (None, "k", "v"), 6: ("bad_sub_type", None, None),
                   9: ("missing_field", None, None)}


def test_empty_sheet_report(spark):
    report = L.label_quality_report(L.label_line_validation(sheet(spark, []))).collect()
    assert [tuple(r) for r in report] == [(0, 0, None)]


def test_later_line_wins_and_merge_is_idempotent(spark):
    s = sheet(spark, [(1, "p", "project", "", "", "", "", "env:a"), (2, "p", "project", "", "", "", "", "env:b")])
    inv = inventory(spark, [("project", "p", "p", None, None, [("env", "old"), ("x", "1")], T0),
                            ("project", "q", "q", None, None, None, T0)])
    plan = L.label_plan(s)
    once = L.apply_label_plan(inv, plan)
    twice = L.apply_label_plan(once, plan)
    for out in (once, twice):
        labels = {r["projectid"]: r["labels"] for r in out.collect()}
        assert [(e["key"], e["value"]) for e in labels["p"]] == [("env", "b"), ("x", "1")]
        assert labels["q"] is None


def test_bucket_listed_under_two_projects_is_one_target(spark):
    s = sheet(spark, [(1, "p1", "storage", "bkt", "", "", "", "k:one"),
                      (2, "p2", "storage", "bkt", "", "", "", "k:two")])
    plan = L.label_plan(s).collect()
    assert len(plan) == 1 and plan[0]["projectid"] is None
    assert [(e["key"], e["value"]) for e in plan[0]["labels"]] == [("k", "two")]


def test_unmatched_targets_and_repeated_old_keys(spark):
    s = sheet(spark, [(1, "p", "bigquery", "ds", "table", "t1", "", "k:v"),
                      (2, "p", "bigquery", "ds", "", "", "", "k:v"),
                      (3, "p", "compute engine", "vm", "", "", "z1", "k:v")])
    inv = inventory(spark, [("table", "p", "ds", "t1", None, [("k", "a"), ("k", "b")], T0),
                            ("instance", "p", "vm", None, "z2", [], T0)])
    plan = L.label_plan(s)
    missing = rows_of(L.unmatched_label_targets(plan, inv), "target_kind")
    assert missing == [("dataset",), ("instance",)]
    merged = {r["target_kind"]: r["labels"] for r in L.apply_label_plan(inv, plan).collect()}
    assert [(e["key"], e["value"]) for e in merged["table"]] == [("k", "v")]
    assert merged["instance"] == []


# ---------------------------------------------------------------- documents


def test_documents_latest_row_wins_and_incomplete_ids_are_empty(spark):
    rows = spark.createDataFrame([
        ("m1", "B", "1", 1), ("m1", "B", "2", 5), ("m1", "A", "0.5", 2), ("m1", "A", None, 9),
        ("m2", None, "3", 1), ("m2", "C", None, 2), (None, "A", "1", 3),
    ], SCORES_DDL)
    docs = {r["id_no"]: (r["document"], r["codes"]) for r in Doc.member_offer_documents(rows).collect()}
    assert docs == {"m1": ('{"A":"0.5","B":"2"}', 2), "m2": ("{}", 0)}
    cells = Doc.kv_cells(Doc.member_offer_documents(rows), "f", "q").collect()
    assert sorted(bytes(c["row_key"]) for c in cells) == [b"m1", b"m2"]


def test_counts_distinct_values_and_order(spark):
    b = billing(spark, [billing_row("b", "/1/"), billing_row("a", "/1/"), billing_row("a", "/1/2/")])
    assert C.row_count(b).collect()[0]["rows"] == 3
    assert C.row_count(b, "a").collect()[0]["rows"] == 2
    assert C.distinct_values(b, ["project.id"]).count() == 2
    assert C.distinct_values(b, ["project.id", "project.ancestry_numbers"]).count() == 3
    ordered = C.order_by_project(C.row_counts_by_project(b), "project_id").collect()
    assert [r["project_id"] for r in ordered] == ["a", "b"]
