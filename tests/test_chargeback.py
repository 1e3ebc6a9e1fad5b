"""Chargeback reports on a few usage lines, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from canopy.operators import chargeback as B
from canopy.operators.hierarchy import walk_chains
from tests.builders import T0, billing, billing_row, node, nodes


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_shared_charges_follow_positive_cost(spark):
    rows = [billing_row("a", cost=30.0), billing_row("b", cost=10.0), billing_row("refunded", cost=-5.0),
            billing_row(None, cost=8.0), billing_row(None, cost=5.0, month="202504"), billing_row("b", cost=0.0, month="202504")]
    lines = billing(spark, rows)
    got = _by(B.shared_cost_allocation(lines), "invoice_month", "projectid")
    assert {k: (r.direct_cost, r.allocated_cost, r.total_cost) for k, r in got.items()} == {
        ("202503", "a"): (30.0, 6.0, 36.0), ("202503", "b"): (10.0, 2.0, 12.0), ("202503", "refunded"): (-5.0, 0.0, -5.0),
        ("202504", "b"): (0.0, 0.0, 0.0), ("202504", None): (0.0, 5.0, 5.0)}
    table = B.shared_cost_allocation(lines)
    assert B.unbalanced_pools(table, lines).count() == 0
    assert B.unbalanced_pools(table.where("projectid is null or projectid <> 'a'"), lines).count() == 1


def test_spikes_need_a_full_history_and_compare_with_it(spark):
    def day(n, cost, project="a", service="Compute"):
        row = list(billing_row(project, cost=cost, start=T0 + dt.timedelta(days=n), service=service))
        row[1] = (service, service)
        return tuple(row)

    lines = billing(spark, [day(0, 4.0), day(1, 4.0), day(2, 6.0), day(3, 9.0), day(3, 7.0, service="Disk"), day(3, 9.0, service="Bus"),
                            day(1, 100.0, "early"), day(9, 0.5, "quiet"), day(9, 0.0, "free")])
    got = _by(B.project_cost_spikes(lines, days=2, factor=3), "projectid", "usage_date")
    first = T0.date()
    assert set(got) == {("a", first + dt.timedelta(days=3)), ("quiet", first + dt.timedelta(days=9))}
    spike = got["a", first + dt.timedelta(days=3)]
    assert (spike.daily_cost, spike.baseline, spike.top_service_id) == (25.0, 5.0, "Bus")


def test_a_moved_project_brings_its_months_along(spark):
    tree = nodes(spark, [node("1", "organization"), node("2", "folder", "1"), node("3", "folder", "1"), node("p", "project", "3"),
                         node("lost", "project", "99")])
    lines = billing(spark, [billing_row("p", "/1/2/", 5.0), billing_row("p", "/1/3/", 2.0, month="202504"),
                            billing_row("p", None, 1.0), billing_row("lost", "/1/2/", 4.0)])
    got = _by(B.cost_restated_to_current_tree(lines, tree, walk_chains(tree)), "node_id", "invoice_month")
    assert {k: (r.billed_cost, r.restated_cost) for k, r in got.items()} == {
        ("1", "202503"): (9.0, 6.0), ("2", "202503"): (9.0, 0.0), ("3", "202503"): (0.0, 6.0),
        ("1", "202504"): (2.0, 2.0), ("3", "202504"): (2.0, 2.0)}


def test_usage_facts_count_copies_and_net_credits(spark):
    line = billing_row("a", "/1/", 10.0, credits=[("c", -1.0, "t", "i"), (None, -1.0, "t", "i")])
    other = list(billing_row("a", "/1/", 10.0))
    other[12] = 0.0  # no usable conversion rate
    got = B.usage_facts(billing(spark, [line, line, tuple(other), billing_row(None, cost=3.0)])).collect()
    assert sorted((r.copies, r.credits, r.net_cost, r.net_cost_usd) for r in got if r.project_id) == [(1, 0.0, 10.0, None), (2, -2.0, 8.0, 8.0)]
    assert [(r.project_id, r.ancestry_numbers, r.net_cost) for r in got if not r.project_id] == [(None, None, 3.0)]


@pytest.mark.parametrize("report", [B.shared_cost_allocation, B.project_cost_spikes, B.usage_facts])
def test_an_empty_export_gives_no_rows(spark, report):
    assert report(billing(spark, [])).count() == 0
