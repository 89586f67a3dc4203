"""Structured metric queries over the declared model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlens.plans import metrics, semantic
from memberlens.sources.tables import Tables


def _tables(spark, folder):
    t = Tables(spark, folder)
    return t, semantic.prepared_tables(t.members, t.pos_lines, t.point_ledger)


def test_monthly_sales_from_the_model(spark, small_dir):
    t, tables = _tables(spark, small_dir)
    got = semantic.metric_query(tables, ["pos_lines.transaction_date@month"], [("sales", "pos_lines.total_amount", "sum")])
    want = metrics.monthly_sales(t.pos_lines)
    assert {r.transaction_date: r.sales for r in got.collect()} == {r.month: r.sales for r in want.collect()}


def test_a_filter_that_cannot_apply_is_an_error(spark, small_dir):
    _, tables = _tables(spark, small_dir)
    for column in ("pos_lines.channel_type", "nowhere.channel_type"):
        with pytest.raises(ValueError):
            semantic.metric_query(tables, ["members.membership_rank"], [("points", "members.total_points", "sum")],
                                  [(column, lambda c: c == "store")])


def test_member_facts_are_not_repeated_per_line(spark, small_dir):
    t, tables = _tables(spark, small_dir)
    got = semantic.metric_query(tables, ["members.membership_rank"],
                                [("points", "members.total_points", "sum"), ("sales", "pos_lines.total_amount", "sum")])
    want = t.members.groupBy("membership_rank").agg(F.sum("total_points").alias("points"))
    # Lines of members missing from the member table form a null-rank group without member points.
    assert {r.membership_rank: r.points for r in got.collect() if r.points is not None} == \
        {r.membership_rank: r.points for r in want.collect()}


def test_filters_and_averages(spark, small_dir):
    _, tables = _tables(spark, small_dir)
    got = semantic.metric_query(
        tables, ["pos_lines.channel_type"], [("avg_amount", "pos_lines.total_amount", "avg"),
                                             ("n", "pos_lines.transaction_id", "count")],
        filters=[("members.membership_rank", lambda c: c == "gold")])
    assert got.count() > 0 and all(r.n > 0 for r in got.collect())


def test_fan_out_is_rejected(spark, small_dir):
    _, tables = _tables(spark, small_dir)
    with pytest.raises(ValueError):
        semantic.metric_query(tables, ["pos_lines.channel_type"], [("p", "members.total_points", "sum")])
    with pytest.raises(ValueError):
        semantic.metric_query(tables, ["members.email"], [("s", "pos_lines.total_amount", "sum")])
