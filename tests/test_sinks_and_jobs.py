"""Table writers and the jobs that publish tables: refusal to replace, snapshots, partition
reloads, reruns, and file sources."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canopy.plans import documents, hierarchy, ingest, labels
from canopy.sinks.tables import append_audited, current_snapshot, publish_snapshot, write_new_table
from canopy.sources.files import (SHORT_SHEET_CELLS, is_header, load_ndjson, scan_label_sheet,
                                  scan_project_ids, scan_query_source)
from canopy.sources.tables import scan_ingest_day
from tests.builders import T0, billing, billing_row
from tests.compare import norm


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_new_table_refuses_to_replace(spark, scratch):
    df = spark.range(3)
    path = f"{scratch}/sinks/new_table"
    write_new_table(df, path)
    with pytest.raises(Exception):
        write_new_table(df, path)


def test_snapshots_are_kept_and_the_latest_is_current(spark, scratch):
    root = f"{scratch}/sinks/snap"
    p1, _ = publish_snapshot(spark.range(2), root, "20240101T000000Z-a")
    p2, t2 = publish_snapshot(spark.range(5), root, "20240102T000000Z-b")
    assert current_snapshot(spark, root).endswith("snapshot=20240102T000000Z-b")
    assert spark.read.parquet(p1).count() == 2 and t2.count() == 5


def test_ingest_day_reload_replaces_only_that_day(spark, scratch):
    d1, d2 = dt.date(2025, 3, 2), dt.date(2025, 3, 3)
    b = billing(spark, [billing_row("a", "/1/", 1.0, ingest=d1), billing_row("a", "/1/", 1.0, ingest=d1),
                        billing_row("b", "/1/", 2.0, ingest=d2)])
    target = f"{scratch}/sinks/by_day"
    ingest.load_ingest_day(b, target, d1)
    ingest.load_ingest_day(b, target, d2)
    again = ingest.load_ingest_day(b, target, d1)
    assert again.count() == 2
    whole = spark.read.schema(b.schema).parquet(target)
    assert rows(whole) == rows(b)
    plan = scan_ingest_day(spark.read.parquet(target), d1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_registered_ingest_load_is_the_busiest_day(spark, sf0001, scratch):
    out = ingest.billing_ingest_load(spark, sf0001, target=f"{scratch}/sinks/ingest_job")
    b = spark.read.parquet(f"{sf0001}/billing_export.parquet")
    busiest = b.groupBy("ingest_date").count().orderBy(F.desc("count"), "ingest_date").first()
    assert out.count() == busiest["count"]


def test_cell_export_rerun_replaces_cells(spark, sf0001, scratch):
    out = f"{scratch}/sinks/cells"
    first = documents.entity_documents_export(spark, sf0001, out_root=out)
    second = documents.entity_documents_export(spark, sf0001, out_root=out)
    assert rows(first) == rows(second)
    current = spark.read.parquet(current_snapshot(spark, f"{out}/member_cells"))
    assert current.count() == current.select("row_key").distinct().count() == first.count()


def test_cell_export_from_a_stored_query(spark, sf0001, scratch):
    query = """
    -- the scoring rows, one per line of the source table
    SELECT id_no, modelCode, R_BB, seq
    FROM member_scores
    """
    via_sql = documents.entity_documents_export(spark, sf0001, out_root=f"{scratch}/sinks/q", source_sql=query)
    direct = documents.entity_documents_export(spark, sf0001, out_root=f"{scratch}/sinks/d")
    assert rows(via_sql) == rows(direct)


def test_hierarchy_refresh_rerun_gives_the_same_table(spark, sf0001, scratch):
    a = hierarchy.hierarchy_refresh(spark, sf0001, out_root=f"{scratch}/jobs/h1")
    b = hierarchy.hierarchy_refresh(spark, sf0001, out_root=f"{scratch}/jobs/h1")
    assert rows(a) == rows(b)
    errors = spark.read.parquet(f"{scratch}/jobs/h1/hierarchy_refresh_errors/*")
    assert errors.select("item_key").distinct().count() == errors.count() // 2


def test_label_job_is_idempotent_and_writes_its_side_tables(spark, sf0001, scratch):
    out = f"{scratch}/jobs/labels"
    first = labels.apply_label_requests(spark, sf0001, out_root=out)
    for side in ("label_quality_report", "label_quarantine", "label_unmatched_targets"):
        assert os.path.isdir(f"{out}/{side}")
    from canopy.operators import labels as L

    sheet = spark.read.parquet(f"{sf0001}/label_sheet.parquet")
    reapplied = L.apply_label_plan(first, L.label_plan(sheet))
    assert rows(reapplied) == rows(first)


def test_header_setting():
    assert [is_header(v) for v in ["Yes", " y", "No", None, "", "YES"]] == [True, True, False, False, False, True]


def test_label_sheet_csv_layouts_give_the_same_plan(spark, scratch):
    from canopy.operators import labels as L

    d = f"{scratch}/files/sheets"
    os.makedirs(d)
    # Sheets made up for the test, in the seven-cell and the five-cell layout.
    with open(f"{d}/seven.csv", "w") as f:
        f.write("projectid,resource,resourceid,sub_resource,sub_resource_id,zone,label\n")
        f.write("p1,project,,,,,env:a\n\n")
        f.write("p1,compute engine,vm1,,,zone-1,team:x\n")
        f.write("p1,project,,,,,env:b\n")
    with open(f"{d}/five.csv", "w") as f:
        f.write("p1,project,,env:a,\np1,compute engine,vm1,team:x,zone-1\np1,project,,env:b,\n")
    seven = scan_label_sheet(spark, f"{d}/seven.csv", header="Yes")
    five = scan_label_sheet(spark, f"{d}/five.csv", header=None, layout=SHORT_SHEET_CELLS)
    assert [r["line_no"] for r in seven.orderBy("line_no").collect()] == [1, 2, 3]
    assert rows(L.label_plan(seven)) == rows(L.label_plan(five))
    env = [r for r in L.label_plan(seven).collect() if r["target_kind"] == "project"][0]["labels"]
    assert [(e["key"], e["value"]) for e in env] == [("env", "b")]


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    d = f"{scratch}/files/long_sheet"
    os.makedirs(d)
    with open(f"{d}/sheet.csv", "w") as f:
        for i in range(1, 20001):
            f.write(f"p{i},project,,,,,k:{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = scan_label_sheet(spark, f"{d}/sheet.csv")
        got = [(r["line_no"], r["projectid"]) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == [(i, f"p{i}") for i in range(1, 20001)]


def test_project_id_file(spark, scratch):
    p = f"{scratch}/files/ids.txt"
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "w") as f:
        f.write(" a \n\n\tb\na\n   \nA\n")
    assert sorted(r[0] for r in scan_project_ids(spark, p).collect()) == ["A", "a", "b"]
    assert [r[0] for r in scan_project_ids(spark, project_id=" z ").collect()] == ["z"]


def test_query_source_keeps_line_comments(spark):
    query = "SELECT id -- trailing comment\nFROM t\nWHERE id > 1"
    out = scan_query_source(spark, query, {"t": spark.range(4)})
    assert sorted(r[0] for r in out.collect()) == [2, 3]


def test_ndjson_load_appends(spark, scratch):
    src = f"{scratch}/files/rows.json"
    with open(src, "w") as f:
        f.write('{"projectid": "p", "n": 1}\n{"projectid": "q", "n": 2}\n')
    target = f"{scratch}/files/json_table"
    load_ndjson(spark, src, target)
    load_ndjson(spark, src, target, "projectid string, n bigint")
    assert spark.read.parquet(target).count() == 4


def test_audited_append(spark, scratch):
    target = f"{scratch}/files/audited"
    stamped = append_audited(spark.createDataFrame([("p",)], "projectid string"), target, "tester", T0)
    assert [(r["create_user"], r["projectid"]) for r in stamped.collect()] == [("tester", "p")]
    append_audited(spark.createDataFrame([("q",)], "projectid string"), target,
                   F.session_user(), F.current_timestamp())
    assert spark.read.parquet(target).count() == 2


def test_refresh_from_a_request_file_equals_the_request_table(spark, sf0001, scratch):
    lines = [r["line"] for r in spark.read.parquet(f"{sf0001}/project_list.parquet").collect()]
    path = f"{scratch}/files/requests.txt"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    from_file = hierarchy.hierarchy_refresh(spark, sf0001, out_root=f"{scratch}/jobs/hf", request_file=path)
    from_table = hierarchy.hierarchy_refresh(spark, sf0001, out_root=f"{scratch}/jobs/ht")
    assert rows(from_file) == rows(from_table)
