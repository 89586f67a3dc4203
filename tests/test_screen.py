"""The screen's funnel with touched and untouched controls, and filters that reach the scans."""

from __future__ import annotations

import pytest

from memberlens import jobs
from memberlens.functions import filters as flt
from memberlens.plans.screen import AtBounds, screen_funnel
from memberlens.plans.segments import SegmentFilters
from helpers import D, ledger_df, lines_df, members_df


@pytest.fixture
def tables(spark):
    members = members_df(spark, [{"customer_id": c, "membership_rank": r, "age": a} for c, r, a in
                                 [("A", "gold", 20), ("B", "gold", None), ("C", "silver", 60), ("D", "regular", 70)]])
    lines = lines_df(spark, [{"customer_id": c, "transaction_date": D(d), "quantity": q} for c, d, q in
                             [("A", "2025-01-01", 1), ("B", "2025-03-01", 2), ("A", "2025-02-01", 5)]])
    return members, lines, ledger_df(spark, [{"customer_id": "A", "event_type": "redeem", "event_date": D("2025-01-01"), "point_id": "1"}])


def funnel(tables, **settings):
    return [(r["active_filters"], r["members_left"]) for r in screen_funnel(*tables, SegmentFilters(**settings)).orderBy("stage").collect()]


def test_untouched_controls_stop_nobody(tables):
    ranks = flt.in_list("membership_rank", "gold", "silver")
    assert funnel(tables) == [(0, 4)] * 4
    assert funnel(tables, members=(ranks, flt.in_list("gender"), AtBounds("age")), lines=(AtBounds("transaction_date"),),
                  ledger=(flt.date_between("event_date", "2025-01-01", None),)) == [(0, 4), (1, 3), (0, 3), (0, 3)]


def test_a_range_equal_to_its_bounds_is_untouched(tables):
    ranks = flt.in_list("membership_rank", "gold", "silver")
    assert funnel(tables, members=(ranks, flt.between("age", 20, 60)))[1] == (1, 3)  # the bounds under the rank filter
    assert funnel(tables, members=(ranks, flt.between("age", 20, 70)))[1] == (2, 2)
    assert funnel(tables, lines=(flt.date_between("transaction_date", "2025-01-01", "2025-03-01"),))[2] == (0, 4)
    assert funnel(tables, lines=(flt.date_between("transaction_date", "2025-01-02", "2025-03-01"),))[2] == (1, 2)
    assert funnel(tables, lines=(flt.between("quantity", 2, 5),), ledger=(flt.in_list("event_type", "redeem"),)) == [(0, 4), (0, 4), (1, 2), (1, 1)]


@pytest.mark.parametrize("name", ["facet_values", "facet_numeric_range", "facet_date_range", "segment_keys"])
def test_facet_filters_reach_the_scan(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo" in pushed or "In(" in pushed
