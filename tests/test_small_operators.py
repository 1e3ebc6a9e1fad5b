"""Building blocks without a job of their own: projections, filters, path slices, grouping
rows by key, name lookups and stored SQL text."""

from __future__ import annotations

from canopy.operators import costs as C
from canopy.operators import dimensions as D
from canopy.operators import documents as Doc
from canopy.operators import hierarchy as H
from canopy.sources.files import read_sql_text
from canopy.sources.tables import scan_billing_export
from tests.builders import OVERRIDES_DDL, SCORES_DDL, billing, billing_row, node, nodes


def test_value_filters_depth_and_slices(spark):
    b = billing(spark, [billing_row("a", "/100/2000/"), billing_row("b", "/100/2000/30000/"),
                        billing_row("c", None)])
    assert C.filter_by_value(b, "project.id", ["a", "c"]).count() == 2
    assert C.filter_by_value(b, "project.id", "b").count() == 1
    assert [r[0] for r in C.filter_path_depth(b, 2).select("project.id").collect()] == ["b"]
    assert C.filter_path_depth(b, 0).count() == 2
    got = sorted(r[0] for r in b.select(C.path_slice("project.ancestry_numbers", 2, 3)).collect()
                 if r[0] is not None)
    assert got == ["100", "100"]


def test_published_dimension_shape(spark):
    b = billing(spark, [billing_row("a", "/1/2/")])
    wide = D.wide_dimension(b, spark.createDataFrame([(1, "2", "Two", 1)], OVERRIDES_DDL))
    shaped = D.project_dimension(wide, {"id": "project_id", "folder_level_1_name": "level_1"})
    assert [tuple(r) for r in shaped.collect()] == [("a", "Two")]


def test_group_rows_by_key_keeps_every_row_in_order(spark):
    rows = spark.createDataFrame([("m", "A", "1", 2), ("m", "B", "2", 1), (None, "A", "3", 1)], SCORES_DDL)
    got = Doc.group_rows_by_key(rows).collect()
    assert len(got) == 1 and [r["seq"] for r in got[0]["rows"]] == [1, 2]
    assert Doc.key_rows(rows).count() == 2


def test_name_lookups(spark):
    tree = nodes(spark, [node("1", "organization", None, "Org"), node("2", "folder", "1", "F")])
    ids = spark.createDataFrame([("1", "2"), ("9", "9")], "org string, folder string")
    out = H.lookup_org_names(H.lookup_folder_names(ids, "folder", tree), "org", tree)
    assert sorted((r["org"], r["organization_name"], r["folder_name"]) for r in out.collect()) == \
        [("1", "Org", "F"), ("9", None, None)]


def test_billing_scan_selects_nested_columns(spark, sf0001):
    df = scan_billing_export(spark, f"{sf0001}/billing_export.parquet", ["project.id", "cost"])
    assert df.columns == ["project_id", "cost"]


def test_stored_sql_text_keeps_newlines(spark, scratch):
    import os

    path = os.path.join(scratch, "query.sql")
    with open(path, "w") as f:
        f.write("SELECT 1 AS x -- one\n, 2 AS y\n")
    text = read_sql_text(spark, path)
    assert text.count("\n") == 2 and [tuple(r) for r in spark.sql(text).collect()] == [(1, 2)]
