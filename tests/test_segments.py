"""Segments, funnels, facets and list matching on hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import D, ledger_df, lines_df, members_df
from memberlens.functions import filters as flt
from memberlens.plans import facets, matching, metrics, segments
from memberlens.plans.segments import SegmentFilters


@pytest.fixture()
def tables(spark):
    members = members_df(spark, [
        {"customer_id": "C1", "customer_name": "a", "membership_rank": "gold", "total_points": 10},
        {"customer_id": "C2", "customer_name": "b", "membership_rank": "gold", "total_points": 20},
        {"customer_id": "C3", "customer_name": "c", "membership_rank": "silver", "total_points": 99},
    ])
    lines = lines_df(spark, [
        {"customer_id": "C1", "channel_type": "store", "product_category": "food", "total_amount": 100,
         "transaction_date": D("2024-01-01")},
        {"customer_id": "C1", "channel_type": "online", "product_category": "books", "total_amount": 900,
         "transaction_date": D("2024-02-01")},
        {"customer_id": "C2", "channel_type": "online", "product_category": "food", "total_amount": 300,
         "transaction_date": D("2024-03-01")},
        {"customer_id": "C9", "channel_type": "online", "product_category": "food", "total_amount": 500,
         "transaction_date": D("2024-04-01")},
    ])
    ledger = ledger_df(spark, [])
    return members, lines, ledger


def _ids(df):
    return sorted(r.customer_id for r in df.collect())


def test_same_row_rule_and_orphans(tables):
    m, l, g = tables
    f = SegmentFilters(lines=(flt.in_list("channel_type", "online"), flt.in_list("product_category", "food")))
    assert _ids(segments.segment_intersect(m, l, g, f)) == ["C2"]


def test_no_filter_keeps_everyone(tables):
    assert _ids(segments.segment_intersect(*tables, SegmentFilters())) == ["C1", "C2", "C3"]


def test_full_range_is_dropped_only_with_bounds(tables):
    m, l, g = tables
    cond = (flt.between("total_amount", 100, 900),)
    assert flt.active(cond, {"total_amount": (100, 900)}) == []
    assert _ids(segments.segment_intersect(m, l, g, SegmentFilters(lines=tuple(
        flt.active(cond, {"total_amount": (100, 900)}))))) == ["C1", "C2", "C3"]
    assert _ids(segments.segment_intersect(m, l, g, SegmentFilters(lines=cond))) == ["C1", "C2"]


def test_empty_stage_counts_zero_onwards(tables):
    f = SegmentFilters(members=(flt.in_list("membership_rank", "platinum"),))
    rows = segments.segment_funnel(*tables, f).orderBy("stage").collect()
    assert [r.members_left for r in rows] == [3, 0, 0, 0]
    assert [r.dropped for r in rows] == [0, 3, 0, 0]
    water = segments.segment_waterfall(*tables, f).orderBy("step").collect()
    assert [r.value for r in water] == [3, -3, 0, 0, 0]
    assert water[0].value + sum(r.value for r in water[1:4]) == water[4].value


def test_facets_ignore_their_own_column(tables):
    _, l, _ = tables
    conds = (flt.in_list("channel_type", "store"),)
    assert sorted(r.value for r in facets.facet_values(l, "channel_type", conds).collect()) == ["online", "store"]
    assert [r.value for r in facets.facet_values(l, "product_category", conds).collect()] == ["food"]


def test_range_facet_ignores_dates_and_date_facet_ignores_ranges(tables):
    _, l, _ = tables
    jan = (flt.date_between("transaction_date", "2024-01-01", "2024-01-31"),)
    r = facets.facet_numeric_range(l, "total_amount", jan).first()
    assert (r.min_value, r.max_value) == (100, 900)
    one = (flt.between("total_amount", 100, 100),)
    d = facets.facet_date_range(l, "transaction_date", one).first()
    assert (d.min_date, d.max_date) == (D("2024-01-01"), D("2024-04-01"))


def test_facets_when_nothing_matches(tables):
    _, l, _ = tables
    none = (flt.in_list("channel_type", "utility"),)
    r = facets.facet_numeric_range(l, "total_amount", none).first()
    assert (r.min_value, r.max_value) == (0, 0)
    d = facets.facet_date_range(l, "transaction_date", none).first()
    assert (d.min_date, d.max_date) == (None, None)


def test_panel_equals_single_facets(spark, small_dir):
    from memberlens.sources.tables import Tables

    t = Tables(spark, small_dir)
    f = segments.DEFAULT_FILTERS
    panel = facets.facet_panel({"members": t.members, "pos_lines": t.pos_lines, "point_ledger": t.point_ledger},
                               {"members": f.members, "pos_lines": f.lines, "point_ledger": f.ledger})
    vals = sorted(r.value for r in panel.filter((F.col("table_name") == "pos_lines")
                                                & (F.col("column_name") == "channel_type")).collect())
    single = sorted(r.value for r in facets.facet_values(t.pos_lines, "channel_type", f.lines).collect())
    assert vals == single
    rng = panel.filter(F.col("column_name") == "total_amount").first()
    one = facets.facet_numeric_range(t.pos_lines, "total_amount", f.lines).first()
    assert (int(rng.min_value), int(rng.max_value)) == (one.min_value, one.max_value)


def test_preview_is_smallest_ids_and_top_k_is_true_top(tables):
    m, l, g = tables
    seg = segments.segment_intersect(m, l, g, SegmentFilters())
    assert [r.customer_id for r in segments.segment_preview(m, seg, 2).orderBy("position").collect()] == ["C2", "C1"]
    assert [r.customer_id for r in segments.segment_top_k(m, seg, "total_points", 2).orderBy("position").collect()] \
        == ["C3", "C2"]


def test_sales_by_rank_keeps_non_buyers(tables):
    m, l, _ = tables
    got = {r.membership_rank: (r.members, r.sales) for r in metrics.sales_by_rank(m, l).collect()}
    assert got == {"gold": (2, 1300), "silver": (1, None)}


def test_upper_median(spark):
    led = ledger_df(spark, [{"point_id": f"P{i}", "customer_id": f"m{i}", "event_date": D("2024-01-01"),
                             "balance_after": b} for i, b in enumerate([1, 2, 3, 4])])
    r = metrics.closing_balance_stats(led).first()
    assert (r.members, r.mean_balance, r.median_balance, r.max_balance) == (4, 2.5, 3, 4)


def test_funnel_never_rises_and_ends_at_the_segment(spark, small_dir):
    from memberlens.sources.tables import Tables

    t = Tables(spark, small_dir)
    rows = segments.segment_funnel(t.members, t.pos_lines, t.point_ledger).orderBy("stage").collect()
    left = [r.members_left for r in rows]
    assert left == sorted(left, reverse=True)
    assert left[-1] == segments.segment_intersect(t.members, t.pos_lines, t.point_ledger).count()


@pytest.mark.parametrize("sql", [
    "SELECT 1; DROP TABLE members", "DROP TABLE members",
    "WITH q AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM q",
    "FROM (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT a"])
def test_supplied_sql_must_be_one_query(spark, scratch_dir, sql):
    import os

    target = os.path.join(scratch_dir, "written")
    with pytest.raises(ValueError):
        segments.single_query(spark, sql.format(target))
    assert not os.path.exists(target)


def test_supplied_sql_runs_as_written(spark):
    assert segments.single_query(spark, "SELECT 'a--b;' AS x -- a remark").first()[0] == "a--b;"
    assert segments.single_query(spark, "SELECT 1 AS x;").first()[0] == 1


def test_filters_reach_the_scan(spark, small_dir):
    from memberlens import jobs

    for job in (jobs.segment_keys, jobs.segment_intersect):
        plan = job(spark, small_dir)._jdf.queryExecution().toString()
        assert any("PushedFilters: [" in line and "PushedFilters: []" not in line and ("In(" in line or "GreaterThan" in line or "EqualTo" in line)
                   for line in plan.splitlines()), job.__name__
