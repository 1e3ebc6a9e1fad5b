"""Streaming jobs: files landing in several batches, stops and restarts, any arrival order.

Each test lands a table's rows as several files in a table-set folder, runs the job over
what has landed, lands more, runs again (a restart from the saved progress), and compares the
result with the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from canopy.operators import documents as Doc
from canopy.operators import labels as L
from canopy.streaming.billing import stream_billing_ingest, stream_daily_cost_by_project
from canopy.streaming.documents import stream_member_documents
from canopy.streaming.hierarchy import failed_responses, stream_hierarchy_refresh
from canopy.streaming.labels import quarantined_lines, stream_label_requests
from tests.builders import HIERARCHY_DDL, SCORES_DDL, T0, billing, billing_row, inventory, node, nodes, sheet
from tests.compare import norm


def land_file(df, table_dir, part):
    """Add one more Parquet file to a table folder, as an exporter would."""
    tmp = f"{table_dir}.staging/{part}"
    df.coalesce(1).write.mode("errorifexists").parquet(tmp)
    os.makedirs(table_dir, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            os.rename(os.path.join(tmp, f), os.path.join(table_dir, f"part-{part:03d}-{f}"))


def as_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _billing_batches(spark):
    late = T0 - dt.timedelta(days=20)
    b1 = [billing_row("a", "/1/", 1.0), billing_row("a", "/1/", 1.0), billing_row("b", "/1/2/", 2.5)]
    b2 = [billing_row("a", "/1/", 4.0, credits=[("c", -1.0, "t", "i")]), billing_row(None, None, 7.0)]
    b3 = [billing_row("a", "/1/", 0.5, start=late, ingest=T0.date())]
    return [billing(spark, b) for b in (b1, b2, b3)]


def test_ingest_restarts_without_loss_or_doubles(spark, scratch):
    folder = f"{scratch}/stream_ingest/tables"
    table = f"{folder}/billing_export.parquet"
    out = f"{scratch}/stream_ingest/out"
    batches = _billing_batches(spark)
    for i, b in enumerate(batches[:2]):
        land_file(b, table, i)
    first = stream_billing_ingest(spark, folder, out_root=out, max_files_per_trigger=1)
    assert first.count() == 5
    land_file(batches[2], table, 2)
    final = stream_billing_ingest(spark, folder, out_root=out, max_files_per_trigger=1)
    expected = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert as_rows(final) == as_rows(expected)
    again = stream_billing_ingest(spark, folder, out_root=out)
    assert as_rows(again) == as_rows(expected)


def test_daily_cost_updates_with_late_rows(spark, scratch):
    folder = f"{scratch}/stream_daily/tables"
    table = f"{folder}/billing_export.parquet"
    out = f"{scratch}/stream_daily/out"
    batches = _billing_batches(spark)
    land_file(batches[0], table, 0)
    stream_daily_cost_by_project(spark, folder, out_root=out)
    land_file(batches[1], table, 1)
    land_file(batches[2], table, 2)
    got = {(r["project_id"], r["usage_date"]): (r["total_cost"], r["credits"], r["rows"])
           for r in stream_daily_cost_by_project(spark, folder, out_root=out).collect()}
    day = T0.date()
    assert got[("a", day)] == (6.0, -1.0, 3)
    assert got[("a", day - dt.timedelta(days=20))] == (0.5, 0.0, 1)
    assert got[(None, day)] == (7.0, 0.0, 1)


def test_label_stream_equals_batch_whatever_the_batches(spark, scratch):
    folder = f"{scratch}/stream_labels/tables"
    lines = [
        (5, "p", "project", "", "", "", "", "env:late"),
        (1, "p", "project", "", "", "", "", "env:early"),
        (2, "p", "project", "", "", "", "", "team:x"),
        (3, "p", "queue", "", "", "", "", "env:bad"),
        (4, "p", "storage", "b1", "", "", "", "k:v"),
    ]
    inv = inventory(spark, [("project", "p", "p", None, None, [("env", "old")], T0),
                            ("bucket", "other", "b1", None, None, None, T0)])
    inv.write.parquet(f"{folder}/resource_inventory.parquet")
    table = f"{folder}/label_sheet.parquet"
    land_file(sheet(spark, lines[:1]), table, 0)
    out = f"{scratch}/stream_labels/out"
    stream_label_requests(spark, folder, out_root=out)
    land_file(sheet(spark, lines[1:3]), table, 1)
    land_file(sheet(spark, lines[3:]), table, 2)
    streamed = stream_label_requests(spark, folder, out_root=out)
    batch = L.apply_label_plan(inv, L.label_plan(sheet(spark, lines)))
    assert as_rows(streamed) == as_rows(batch)
    assert [r["line_no"] for r in quarantined_lines(spark, folder, out).collect()] == [3]


def test_member_documents_stream_is_order_independent(spark, scratch):
    folder = f"{scratch}/stream_docs/tables"
    rows = [("m1", "A", "9", 9), ("m1", "A", "1", 1), ("m2", "B", None, 4), (None, "A", "1", 1),
            ("m1", "C", "2", 3), ("m1", "A", "5", 5)]
    table = f"{folder}/member_scores.parquet"
    out = f"{scratch}/stream_docs/out"
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        land_file(spark.createDataFrame(chunk, SCORES_DDL), table, i)
        streamed = stream_member_documents(spark, folder, out_root=out)
    batch = Doc.member_offer_documents(spark.createDataFrame(rows, SCORES_DDL))
    assert as_rows(streamed) == as_rows(batch)
    assert dict((r["id_no"], r["document"]) for r in streamed.collect()) == \
        {"m1": '{"A":"9","C":"2"}', "m2": "{}"}


def test_a_replayed_batch_replaces_its_changes(spark, scratch):
    from pyspark.sql.types import StructType

    from canopy.streaming.common import read_changes, write_changes

    log = f"{scratch}/changelog_replay"
    schema = StructType.fromDDL("k string, v bigint")
    assert read_changes(spark, log, schema).count() == 0
    write_changes(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0, log)
    write_changes(spark.createDataFrame([("a", 2)], schema), 1, log)
    write_changes(spark.createDataFrame([("a", 2)], schema), 1, log)
    changes = read_changes(spark, log, schema)
    assert sorted((r.k, r.v, r.batch) for r in changes.collect()) == [("a", 1, 0), ("a", 2, 1), ("b", 1, 0)]


def test_hierarchy_stream_takes_the_latest_response_that_resolves(spark, scratch):
    def chain(project, *above):
        ids = [("project", project), *(("folder", f) for f in above[:-1]), ("organization", above[-1])]
        return json.dumps({"ancestor": [{"resourceId": {"type": t, "id": i}} for t, i in ids]})

    def at(hour):
        return T0 + dt.timedelta(hours=hour)

    # Made-up lookup responses: moved projects, a broken body, an unknown folder.
    rows = [("p", at(5), chain("p", "3", "2", "1")), ("p", at(9), '{"ancestor": ['), ("q", at(2), chain("q", "99", "1")),
            ("p", at(1), chain("p", "1")), ("new", at(3), chain("new", "1"))]
    for name, order in (("forth", rows), ("back", rows[::-1])):
        folder, out = f"{scratch}/stream_hierarchy/{name}", f"{scratch}/stream_hierarchy/{name}/out"
        nodes(spark, [node("1", "organization"), node("2", "folder", "1"), node("3", "folder", "2")]).write.parquet(f"{folder}/resource_nodes.parquet")
        spark.createDataFrame([("p", "old", [], "u", at(100)), ("p", "older", [], "u", T0), ("q", "kept", [], "u", T0)],
                              HIERARCHY_DDL).write.parquet(f"{folder}/folder_hierarchy.parquet")
        for i, part in enumerate([order[:2], order[2:3], order[3:]]):
            land_file(spark.createDataFrame(part, "projectid string, fetched_at timestamp, response string"),
                      f"{folder}/ancestry_responses.parquet", i)
            table = stream_hierarchy_refresh(spark, folder, user="me", out_root=out)
        got = sorted((r.projectid, r.organization_name, [tuple(f) for f in r.folder_structure], r.create_user) for r in table.collect())
        assert got == [("new", "N1", [], "me"), ("p", "N1", [("N2", 1), ("N3", 2)], "me"), ("q", "kept", [], "u")]
        assert sorted((r.projectid, r.reason) for r in failed_responses(spark, folder, out).collect()) == [
            ("p", "unparsable"), ("q", "unknown_node")]


def test_rows_of_one_file_are_written_by_many_tasks(spark, sf0001, scratch):
    table = stream_billing_ingest(spark, sf0001, out_root=f"{scratch}/dealt")
    tasks = {path.rsplit("/", 1)[1].split("-")[1] for path in table.inputFiles()}
    assert len(tasks) > 20
