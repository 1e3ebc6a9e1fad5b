"""Late files, emptied days, runs that build on each other, and amounts counted once and exactly."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

from canopy.functions.common import money_sum
from canopy.operators import costs as C
from canopy.operators import dimensions as D
from canopy.operators import estimates as E
from canopy.operators import hierarchy as H
from canopy.plans import hierarchy, labels
from canopy.plans.ingest import load_ingest_day
from canopy.streaming.common import read_stream, run_to_end
from tests.builders import HIERARCHY_DDL, INVENTORY_DDL, NODES_DDL, T0, billing, billing_row, node


def test_streams_read_files_dated_before_the_ones_already_seen(spark, scratch):
    folder, out = f"{scratch}/old_files/in", f"{scratch}/old_files/out"

    def run():
        run_to_end(read_stream(spark, folder, spark.range(1).schema).writeStream.format("parquet")
                   .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/data"))

    spark.range(1).coalesce(1).write.parquet(folder)
    run()
    spark.range(5, 6).coalesce(1).write.mode("append").parquet(folder)
    newest = max(Path(folder).glob("part-*.parquet"), key=lambda p: p.stat().st_mtime)
    ten_days_ago = time.time() - 10 * 86400
    os.utime(newest, (ten_days_ago, ten_days_ago))
    run()
    assert sorted(r["id"] for r in spark.read.parquet(f"{out}/data").collect()) == [0, 5]


def test_reloading_a_day_without_rows_empties_it_and_leaves_others(spark, scratch):
    target, one, two = f"{scratch}/emptied_day", dt.date(2025, 3, 2), dt.date(2025, 3, 3)
    rows = billing(spark, [billing_row("a", ingest=one), billing_row("b", ingest=two)])
    load_ingest_day(rows, target, one)
    load_ingest_day(rows, target, two)
    assert load_ingest_day(rows.where("project.id = 'b'"), target, one).count() == 0
    assert [r["project"]["id"] for r in spark.read.parquet(target).collect()] == ["b"]


def test_refreshes_build_on_the_last_snapshot(spark, scratch):
    tables, out = f"{scratch}/refreshes/tables", f"{scratch}/refreshes/out"
    spark.createDataFrame([node("1", "organization", name="Org"), node("p", "project", "1"), node("q", "project", "1")],
                          NODES_DDL).write.parquet(f"{tables}/resource_nodes.parquet")
    spark.createDataFrame([], HIERARCHY_DDL).write.parquet(f"{tables}/folder_hierarchy.parquet")
    for project in ("p", "q"):
        table = hierarchy.hierarchy_refresh(spark, tables, out_root=out, project_id=project, continue_run=True)
    assert sorted((r["projectid"], r["organization_name"]) for r in table.collect()) == [("p", "Org"), ("q", "Org")]


def test_label_sheets_build_on_the_last_inventory(spark, scratch):
    tables, out = f"{scratch}/sheets/tables", f"{scratch}/sheets/out"
    spark.createDataFrame([("project", "p", "p", None, None, None, T0)], INVENTORY_DDL).write.parquet(f"{tables}/resource_inventory.parquet")
    for label in ("env:prod", "team:x"):
        sheet = Path(scratch, f"sheet-{label[:3]}.csv")
        sheet.write_text(f"p,project,,,,,{label}\n")
        table = labels.apply_label_requests(spark, tables, out_root=out, sheet_file=str(sheet), continue_run=True)
    assert {(e["key"], e["value"]) for e in table.first()["labels"]} == {("env", "prod"), ("team", "x")}


def test_amounts_below_a_millionth_add_up(spark):
    rows = billing(spark, [billing_row(cost=0.0000004)] * 10)
    assert rows.select(money_sum("cost")).first()[0] == 0.000004


def test_a_moved_project_counts_once_under_its_folders_of_the_time(spark):
    rows = billing(spark, [billing_row("p", "/1/10/", 3.0), billing_row("p", "/1/20/", 4.0), billing_row("q", "/1/10/", 5.0)])
    long = spark.createDataFrame([("p", "10", "A", "1"), ("p", "20", "B", "1"), ("q", "10", "A", "1")],
                                 "projectid string, folder_id string, folder_name string, level string")
    got = {(r["folder_id"], r["folder_name"], r["projects"], r["total_cost"]) for r in D.cost_by_folder_id(rows, long).collect()}
    assert got == {("10", "A", 2, 8.0), ("20", "B", 1, 4.0)}


def test_lines_without_a_project_id_keep_their_row(spark):
    row = list(billing_row("p", "/1/", 2.0))
    row[5] = (None, "1", "nameless", "/1/")
    long = spark.createDataFrame([], "projectid string, organization_id string, organization_name string, folder_id string, "
                                     "folder_name string, level string, parent_folder_name string")
    got = D.cost_lines_with_levels_left(billing(spark, [tuple(row)]), long).collect()
    assert [(r["project_id"], r["cost"], r["organization_id"]) for r in got] == [(None, 2.0, "1")]


def test_a_response_with_text_around_the_json_is_unparsable(spark):
    body = '{"ancestor": [{"resourceId": {"type": "project", "id": "p"}}]}'
    rows = [("a", T0, body), ("b", T0, body + " oops"), ("c", T0, body[:-3]), ("d", T0, body + "," + body), ("e", T0, None)]
    parsed = H.scan_ancestry_responses(spark.createDataFrame(rows, "projectid string, fetched_at timestamp, response string"))
    assert {r["projectid"]: r["parse_status"] for r in parsed.collect()} == {
        "a": "ok", "b": "unparsable", "c": "unparsable", "d": "unparsable", "e": "unparsable"}


def test_forecast_is_for_the_month_after_the_last_usage_day_and_caps_peaks(spark):
    start = dt.datetime(2025, 6, 11, tzinfo=dt.timezone.utc)
    costs = [10.0] * 19 + [1000.0]
    rows = [billing_row("p", "/1/", c, start=start + dt.timedelta(days=i), month="202507") for i, c in enumerate(costs)]
    got = E.project_cost_forecast(billing(spark, rows)).first()
    assert (got["forecast_month"], got["history_days"], got["mean_daily_cost"]) == ("202507", 20, 59.5)
    assert got["forecast_cost"] == 310.0


def test_snapshot_diff_names_added_removed_and_changed_projects(spark):
    def table(rows):
        return spark.createDataFrame([(p, o, f, "u", T0) for p, o, f in rows], HIERARCHY_DDL)

    earlier = table([("same", "O", [("b", 2), ("a", 1)]), ("gone", "O", []), ("moved", "O", [("a", 1)]), ("moved", "O", [("a", 1)])])
    later = table([("same", "O", [("a", 1), ("b", 2)]), ("new", None, [(None, None)]), ("moved", "O", [("A", 1)])])
    got = {tuple(r[:3]) + (tuple(r["folders"]),) for r in H.snapshot_diff(earlier, later).collect()}
    assert got == {("gone", "earlier", "removed", ()), ("new", "later", "added", ()),
                   ("moved", "earlier", "changed", ("a",)), ("moved", "later", "changed", ("A",))}
    assert H.snapshot_diff(earlier, earlier).isEmpty()


def test_credit_share_is_null_without_cost_and_adds_every_credit(spark):
    credit = [(None, -1.0, "t", "i"), ("n", -1.0, "t", "i")]
    rows = billing(spark, [billing_row("p", "/1/7/", 8.0, credit), billing_row("p", "/1/7/", 2.0), billing_row(None, None, 0.0)])
    got = {(r["org_id"], r["folder_id"], r["gross"], r["credits"], r["credit_share"]) for r in C.credit_share_by_folder(rows).collect()}
    assert got == {("1", "7", 10.0, -2.0, 0.2), (None, None, 0.0, 0.0, None)}


def test_a_label_sheet_applied_twice_changes_nothing_the_second_time(spark, scratch):
    # Made-up sheet: two good lines for one project, a missing bucket, an unknown type, an empty row.
    sheet = Path(scratch, "twice.csv")
    sheet.write_text("projectid,resource,resourceid,sub_resource,sub_resource_id,zone,label\n"
                     "p,project,,,,,env:dev\np,project,,,,,env:prod\np,storage,nowhere,,,,a:b\np,queue,x,,,,a:b\n,,,,,,\n")
    empty = Path(scratch, "empty.csv")
    empty.write_text("projectid,resource,resourceid,sub_resource,sub_resource_id,zone,label\n")
    inventory = spark.createDataFrame([("project", "p", "p", None, None, None, T0)], INVENTORY_DDL)
    runs = labels.run_label_files(inventory, [str(sheet), str(sheet), str(empty)], header="yes", out_root=f"{scratch}/twice")
    assert sorted(tuple(r) for r in runs.collect()) == [(0, 4, 1, 25.0, 2, 1, 1), (1, 4, 1, 25.0, 2, 1, 0), (2, 0, 0, None, 0, 0, 0)]
