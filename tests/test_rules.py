"""Point rules on hand-worked members and lines."""

from __future__ import annotations

import pytest
from helpers import D, lines_df
from memberlens.plans import metrics


def test_priced_and_metered_points(spark):
    partners = spark.createDataFrame([("P", "priced", 50), ("M", "metered", 50), ("T", "task", None)],
                                     "partner_name string, pricing string, basis_points int")
    amounts = [("P", 0), ("P", 199), ("P", 399), ("P", 400), ("M", 199), ("M", 3000), ("T", 500)]
    # Recorded points of -1 never match, so every priced or metered line is listed with its expected points.
    lines = lines_df(spark, [{"partner_name": p, "total_amount": a, "points_earned": -1, "customer_id": "c",
                              "transaction_date": D("2024-01-01")} for p, a in amounts])
    got = [(r.partner_name, r.total_amount, r.expected_points)
           for r in metrics.line_points_audit(lines, partners).orderBy("transaction_id").collect()]
    assert got == [("P", 0, 1), ("P", 199, 1), ("P", 399, 1), ("P", 400, 2), ("M", 199, 0), ("M", 3000, 15)]


def test_a_differing_copy_settles_column_by_column(spark):
    from memberlens.operators.dedup import current_lines

    # Two copies of one line loaded together, each lacking a value; and a later one.
    lines = lines_df(spark, [
        {"transaction_id": "T1", "loaded_at": _day(1), "total_amount": None, "partner_name": "B"},
        {"transaction_id": "T1", "loaded_at": _day(1), "total_amount": 300, "partner_name": None},
        {"transaction_id": "T1", "loaded_at": _day(2), "total_amount": 100, "partner_name": "A"}])
    for columns in (["total_amount"], ["partner_name", "total_amount"], None):
        assert current_lines(lines, columns).first()["total_amount"] == 300


def _day(number):
    import datetime
    return datetime.datetime(2024, 1, number)
