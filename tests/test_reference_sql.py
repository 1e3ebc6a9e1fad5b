"""Every job with reference SQL returns exactly the rows its SQL states.

Jobs and their SQL sit side by side in the job modules: job ``name`` is checked against the
constant ``NAME_SQL`` of the same module. Both the regular table set and the dirty one (NULLs,
repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from tests.compare import assert_same, duck

MODULES = [
    "canopy.plans.costs", "canopy.plans.dimensions", "canopy.plans.hierarchy", "canopy.plans.labels",
    "canopy.plans.documents", "canopy.plans.errors", "canopy.plans.ingest", "canopy.plans.chargeback",
    "canopy.plans.statements",
    "canopy.streaming.billing", "canopy.streaming.labels", "canopy.streaming.documents",
    "canopy.streaming.hierarchy",
]


def job_sql_pairs():
    pairs = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod_name or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                pairs.append(pytest.param(fn, sql, id=name))
    return pairs


PAIRS = job_sql_pairs()


def test_every_job_module_has_reference_sql():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_sql_on_sf001(spark, sf001, scratch, job, sql):
    kwargs = {"out_root": os.path.join(scratch, "sf001", job.__name__)} \
        if "out_root" in inspect.signature(job).parameters else {}
    assert_same(job(spark, sf001, **kwargs), duck(sf001), sql)


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_sql_on_dirty_tables(spark, odd, scratch, job, sql):
    kwargs = {"out_root": os.path.join(scratch, "odd", job.__name__)} \
        if "out_root" in inspect.signature(job).parameters else {}
    assert_same(job(spark, odd, **kwargs), duck(odd), sql)
