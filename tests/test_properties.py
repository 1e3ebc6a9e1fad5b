"""Spark results against direct Python versions of the same rules on generated rows.

Each example is a whole table of generated rows (awkward spacing, case variants, colons,
NULLs, repeats), checked in one Spark job, so a few examples cover many odd rows.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canopy.functions import paths as P
from canopy.operators import documents as Doc
from canopy.operators import labels as L
from tests.builders import SCORES_DDL, sheet

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

cell = st.one_of(st.none(), st.sampled_from(["", " ", "\t", "p1", " p1 ", "P1", "vm", "z", "t1"]))
resource = st.one_of(st.none(), st.sampled_from(
    ["project", " Project", "compute engine", "storage", "bigtable", "bigquery", "BigQuery ", "queue", ""]))
sub = st.one_of(st.none(), st.sampled_from(["", "table", "View", "model", " "]))
label = st.one_of(st.none(), st.sampled_from(["env:a", " env : b ", "a", "a:b:c", "a:", ":v", "", "Env:c"]))
line = st.tuples(cell, resource, cell, sub, cell, cell, label)


def strip(v):
    if v is None:
        return None
    v = v.strip(" \t\n\r\f\v")
    return v or None


def expected_validation(rows):
    out = {}
    for n, cells in enumerate(rows, start=1):
        projectid, res, resourceid, sub_res, sub_id, zone, lab = (strip(c) for c in cells)
        if all(c is None for c in (projectid, res, resourceid, sub_res, sub_id, zone, lab)):
            continue
        rtype = res.lower() if res else None
        sb = sub_res.lower() if sub_res else None
        if rtype not in ("project", "compute engine", "storage", "bigtable", "bigquery"):
            reason = "bad_type"
        elif (projectid is None or (rtype != "project" and resourceid is None)
              or (rtype == "compute engine" and zone is None)
              or (rtype == "bigquery" and sb is not None and sub_id is None)):
            reason = "missing_field"
        elif rtype == "bigquery" and sb is not None and sb not in ("table", "view"):
            reason = "bad_sub_type"
        elif lab is None or lab.count(":") != 1:
            reason = "bad_label"
        else:
            reason = None
        if reason is None:
            k, v = lab.split(":")
            out[n] = (rtype, True, None, k.strip(" \t"), v.strip(" \t"))
        else:
            out[n] = (rtype, False, reason, None, None)
    return out


@SETTINGS
@given(st.lists(line, min_size=1, max_size=120))
def test_validation_matches_direct_rules(spark, rows):
    df = sheet(spark, [(n, *cells) for n, cells in enumerate(rows, start=1)])
    got = {r["line_no"]: (r["resource_type"], r["valid"], r["reject_reason"], r["label_key"], r["label_value"])
           for r in L.label_line_validation(df).collect()}
    assert got == expected_validation(rows)


score = st.tuples(st.one_of(st.none(), st.sampled_from(["m1", "m2", "M1", "m1 "])),
                  st.one_of(st.none(), st.sampled_from(["A", "a", "B ", "C"])),
                  st.one_of(st.none(), st.sampled_from(["1", "0.5", "12", "2.00"])),
                  st.integers(min_value=0, max_value=5))


def expected_documents(rows):
    best: dict[str, dict[str, tuple[int, str]]] = {}
    for id_no, code, value, seq in rows:
        if id_no is None:
            continue
        codes = best.setdefault(id_no, {})
        if code is not None and value is not None:
            if code not in codes or (seq, value) > codes[code]:
                codes[code] = (seq, value)
    return {i: (json.dumps({k: v for k, (_, v) in sorted(c.items())}, separators=(",", ":"),
                           ensure_ascii=False), len(c)) for i, c in best.items()}


@SETTINGS
@given(st.lists(score, min_size=1, max_size=150))
def test_documents_match_direct_fold(spark, rows):
    df = spark.createDataFrame(rows, SCORES_DDL)
    got = {r["id_no"]: (r["document"], r["codes"]) for r in Doc.member_offer_documents(df).collect()}
    assert got == expected_documents(rows)


path = st.one_of(st.none(), st.lists(st.sampled_from(["1", "22", "223", "3"]), max_size=6).map(
    lambda segs: "/" + "".join(s + "/" for s in segs)))


@SETTINGS
@given(st.lists(path, min_size=1, max_size=60))
def test_segments_match_split(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(P.segments("p")).collect()]
    assert got == [None if p is None else [s for s in p.split("/") if s] for p in paths]
    under = [r[0] for r in df.select(P.is_under(P.segments("p"), "22")).collect()]
    assert under == [None if p is None else "22" in [s for s in p.split("/") if s] for p in paths]
