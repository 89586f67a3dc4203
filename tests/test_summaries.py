"""Stored audiences and buyer summaries, approximate metrics and statements, against exact counts."""

from __future__ import annotations

import datetime as _dt

import pytest

from memberlens import jobs
from memberlens.functions import filters as flt
from memberlens.plans import audiences, disclosure, overlap, statements
from memberlens.plans.segments import SegmentFilters, segment_intersect
from helpers import D, ledger_df, lines_df, members_df
from sqlcheck import duckdb_rows


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    tables = jobs.Tables(spark, small_dir)
    path = str(tmp_path_factory.mktemp("audiences") / "stored")
    audiences.store_audiences({name: tables.get(name) for name in ("members", "pos_lines", "point_ledger")}, path)
    return tables, path


@pytest.mark.parametrize("filters", [
    SegmentFilters(),
    SegmentFilters(members=(flt.in_list("membership_rank", "gold", "silver"), flt.in_list("app_usage_flag", 1))),
    SegmentFilters(members=(flt.in_list("gender", "nobody"),)),
    SegmentFilters(members=(flt.in_list("membership_rank", "gold"),), lines=(flt.in_list("channel_type", "online", "app"),),
                   ledger=(flt.in_list("event_type", "redeem"),)),
])
def test_stored_segments_equal_scans(spark, stored, filters):
    tables, path = stored
    scanned = segment_intersect(tables.members, tables.pos_lines, tables.point_ledger, filters)
    found = audiences.stored_segment(spark, path, filters)
    assert sorted(found.collect()) == sorted(scanned.collect())


def test_stored_segments_refuse_what_bitmaps_cannot_tell(spark, stored):
    for filters in (SegmentFilters(members=(flt.between("age", 20, 30),)),
                    SegmentFilters(lines=(flt.in_list("channel_type", "online"), flt.in_list("payment_method", "cash")))):
        with pytest.raises(ValueError, match="list filters"):
            audiences.stored_segment(spark, stored[1], filters)


def buyers(months, a, b):
    return len(months[a] | months[b]), len(months[a] & months[b])


def test_month_overlap_is_close_and_grows_by_loads(spark, small_dir, tmp_path):
    lines = jobs.Tables(spark, small_dir).pos_lines
    months: dict = {}
    for day, member in lines.select("transaction_date", "customer_id").distinct().collect():
        months.setdefault(day.replace(day=1), set()).add(member)
    cut = lines.selectExpr("percentile_approx(loaded_at, 0.5)").first()[0]
    path = str(tmp_path / "summaries")
    overlap.add_loads(lines.where(lines.loaded_at <= cut), path)
    first = spark.read.parquet(path).count()
    overlap.add_loads(lines, path)
    overlap.add_loads(lines, path)
    assert spark.read.parquet(path).count() < first + 2 * len(months)
    found = overlap.month_overlap(spark, path).collect()
    assert len(found) == len(months) * (len(months) + 1) // 2
    for r in found:
        either, both = buyers(months, r["month_a"], r["month_b"])
        assert abs(r["buyers_either"] - either) <= 0.03 * either and abs(r["buyers_both"] - both) <= 0.03 * either


def test_overlap_of_many_buyers(spark, tmp_path):
    many = spark.range(300_000).selectExpr("concat('M', id % 200000) as customer_id", "timestamp'2025-03-01' as loaded_at",
                                           "if(id < 200000, date'2025-01-05', date'2025-02-05') as transaction_date")
    overlap.add_loads(many, str(tmp_path / "many"))
    found = {(r[0].month, r[1].month): r[2:] for r in overlap.month_overlap(spark, str(tmp_path / "many")).collect()}
    assert found[1, 2] == (pytest.approx(200_000, rel=0.03), pytest.approx(100_000, abs=6_000))
    assert found[1, 1][0] == found[1, 1][1] and found[2, 2] == (pytest.approx(100_000, rel=0.03),) * 2


def test_approximate_metrics_are_near_exact_ones(spark, small_dir):
    _, exact = duckdb_rows(small_dir, "SELECT partner_name, count(DISTINCT customer_id) FROM pos_lines GROUP BY 1")
    found = dict(map(tuple, jobs.approx_partner_buyers(spark, small_dir).collect()))
    assert found.keys() == dict(exact).keys()
    assert all(abs(found[partner] - n) <= 0.03 * n for partner, n in exact)
    balances = sorted(r["balance"] for r in jobs.latest_balance(spark, small_dir).collect())
    for r in jobs.approx_balance_quantiles(spark, small_dir).collect():
        below = sum(b < r["balance"] for b in balances) / len(balances)
        upto = sum(b <= r["balance"] for b in balances) / len(balances)
        assert below - 0.01 <= r["quantile"] <= upto + 0.01


def test_statement_forgives_what_the_balance_lacks(spark):
    rows = [("1", "2025-01-03", 10), ("2", "2025-01-03", -30), ("3", "2025-01-20", 5), ("4", "2025-03-01", None), ("5", "2025-03-02", -2)]
    ledger = ledger_df(spark, [{"customer_id": "A", "point_id": i, "event_date": D(d), "points": p} for i, d, p in rows + rows[:2]])
    found = statements.member_point_statement(ledger, members_df(spark, [{"customer_id": "B", "customer_name": "b"}]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [
        ("A", None, D("2025-01-01"), 0, 15, 30, 20, 5), ("A", None, D("2025-03-01"), 5, 0, 2, 0, 3)]


def test_scorecard_keeps_lines_and_points_apart(spark):
    day = _dt.date(2025, 1, 5)
    lines = lines_df(spark, [{"customer_id": c, "transaction_date": day, "total_amount": 100} for c in "AAB"])
    ledger = ledger_df(spark, [{"customer_id": "A", "point_id": str(i), "event_date": day, "points": p} for i, p in enumerate([7, -3, 1])])
    members = members_df(spark, [{"customer_id": "A", "membership_rank": "gold"}])
    found = statements.monthly_rank_scorecard(members, lines, ledger).collect()
    assert set(map(tuple, found)) == {(D("2025-01-01"), "gold", 200, 1, 8, 3), (D("2025-01-01"), None, 100, 1, 0, 0)}


def test_small_groups_are_merged_and_never_shown(spark):
    people = [("f", 31, "X")] * 3 + [("f", 35, "Y")] * 2 + [("f", 52, "X")] + [("m", 40, None)] * 1 + [(None, None, "X")] * 1
    members = members_df(spark, [{"customer_id": f"M{i}", "gender": g, "age": a, "prefecture": p} for i, (g, a, p) in enumerate(people)])
    lines = lines_df(spark, [{"customer_id": f"M{i}", "partner_name": name, "total_amount": 10} for i in range(9) for name in ("shop", " shop ")]
                     + [{"customer_id": "M0", "partner_name": "kiosk", "total_amount": 5}])
    found = disclosure.partner_audience(lines, members, min_group=2)
    assert set(map(tuple, found.collect())) == {("shop", 3, "f", 30, "X", 3, 60), ("shop", 3, "f", 30, "Y", 2, 40), ("shop", 0, None, None, None, 3, 60)}
