"""Build small tables with the production schemas from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

BILLING_DDL = (
    "billing_account_id string, service struct<id:string,description:string>, "
    "sku struct<id:string,description:string>, usage_start_time timestamp, usage_end_time timestamp, "
    "project struct<id:string,number:string,name:string,ancestry_numbers:string>, "
    "labels array<struct<key:string,value:string>>, system_labels array<struct<key:string,value:string>>, "
    "location struct<location:string,country:string,region:string,zone:string>, export_time timestamp, "
    "cost double, currency string, currency_conversion_rate double, "
    "usage struct<amount:double,unit:string,amount_in_pricing_units:double,pricing_unit:string>, "
    "credits array<struct<name:string,amount:double,type:string,id:string>>, invoice struct<month:string>, "
    "cost_type string, ingest_date date")

NODES_DDL = ("node_id string, node_type string, parent_type string, parent_id string, display_name string, "
             "lifecycle_state string, update_time timestamp")

HIERARCHY_DDL = ("projectid string, organization_name string, "
                 "folder_structure array<struct<folder_name:string,folder_level:bigint>>, "
                 "create_user string, create_timestamp timestamp")

SHEET_DDL = ("line_no bigint, projectid string, resource string, resourceid string, sub_resource string, "
             "sub_resource_id string, zone string, label string")

INVENTORY_DDL = ("target_kind string, projectid string, resourceid string, sub_resource_id string, "
                 "zone string, labels array<struct<key:string,value:string>>, update_time timestamp")

SCORES_DDL = "id_no string, modelCode string, R_BB string, seq bigint"

OVERRIDES_DDL = "level int, node_id string, name string, seq bigint"

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 10, tzinfo=UTC)


def billing_row(project_id="p1", path="/1/", cost=1.0, credits=None, start=T0, currency="USD",
                labels=None, ingest=None, project_name=None, month="202503", service="Compute"):
    project = None if project_id is None else (project_id, "1", project_name or project_id, path)
    return (
        "acct", ("svc", service), ("sku", "sku desc"), start, start + dt.timedelta(hours=1), project,
        labels or [], [], (None, None, None, None), start + dt.timedelta(hours=2), cost, currency, 1.0,
        (1.0, "h", 1.0, "h"), credits if credits is not None else [], (month,), "regular",
        ingest or (start + dt.timedelta(days=1)).date(),
    )


def billing(spark, rows):
    return spark.createDataFrame(rows, BILLING_DDL)


def node(node_id, node_type, parent_id=None, name=None):
    parent_type = None if parent_id is None else "folder"
    return (node_id, node_type, parent_type, parent_id, name or f"N{node_id}", "ACTIVE", T0)


def nodes(spark, rows):
    return spark.createDataFrame(rows, NODES_DDL)


def sheet(spark, rows):
    """Rows of (line_no, projectid, resource, resourceid, sub_resource, sub_resource_id, zone, label)."""
    return spark.createDataFrame(rows, SHEET_DDL)


def inventory(spark, rows):
    return spark.createDataFrame(rows, INVENTORY_DDL)


def write_table_set(spark, folder, **tables):
    """Write DataFrames as a table set folder (``<folder>/<name>.parquet``)."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
