"""Field report over ancestry responses; the bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

from canopy.operators.responses import response_fields

DDL = "projectid string, fetched_at timestamp, response string"


def test_unknown_fields_survive_and_broken_bodies_are_counted(spark):
    days = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    bodies = ['{"ancestor": [{"resourceId": {"type": "project", "id": "p"}, "etag": "x"}, {"etag": 7}]}', '{"ancestor": [], "next.page": null}', '{"ancestor": [], "next.page": null}',
              '{"a": 1} tail', '{"a": 1, "a": 2}', "", "[1], [2]", "5", None]
    got = {(r["field"], r["type"]): (r["used"], r["responses"], r["first_seen"].day, r["last_seen"].day)
           for r in response_fields(spark.createDataFrame([("p", d, b) for d, b in zip(days, bodies)], DDL)).collect()}
    assert got == {
        (None, "unparsable"): (False, 4, 4, 7), ("ancestor", "array"): (True, 3, 1, 3), ("ancestor[]", "object"): (True, 1, 1, 1),
        ("ancestor[].resourceId", "object"): (True, 1, 1, 1), ("ancestor[].resourceId.type", "string"): (True, 1, 1, 1),
        ("ancestor[].resourceId.id", "string"): (True, 1, 1, 1), ("ancestor[].etag", "string"): (False, 1, 1, 1),
        ("ancestor[].etag", "number"): (False, 1, 1, 1), ("next.page", "null"): (False, 2, 2, 3)}
    assert response_fields(spark.createDataFrame([], DDL)).isEmpty()
