"""Posting runs can be repeated, and erasure leaves totals right and no way back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.operators.balance import floored_running_balance, plain_floored_balance
from memberlens.plans import erasure, posting
from memberlens.sources.tables import Tables


def test_posting_again_gives_the_same_rows(spark, odd_dir):
    t, cutoff = Tables(spark, odd_dir), "2025-12-31"
    first = jobs.ledger_posting_run(spark, odd_dir)
    whole = posting.continued_ledger(t.point_ledger, first, cutoff)
    again = posting.post_after(whole, t.pos_lines, t.line_returns, cutoff)
    assert first.count() > 0
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    old = t.point_ledger.where(F.col("event_date") <= cutoff)
    assert whole.where(F.col("event_date") <= cutoff).exceptAll(old).count() == 0


def test_balances_go_on_from_an_opening_balance(spark):
    moves = {"a": [-30, 50, None, -200, 10], "b": [-30, 5], "c": [-5, 7]}
    start = {"a": 100, "b": -10}
    events = spark.createDataFrame([(k, i // 2, i, p) for k, points in moves.items() for i, p in enumerate(points)],
                                   "k string, day int, i int, points long")
    opening = spark.createDataFrame(list(start.items()), "k string, balance long")
    rows = floored_running_balance(events, "k", "day", [F.col("i")], opening=opening).collect()
    for k, points in moves.items():
        # The loop starts at 0, so the opening balance joins the first move.
        first = (points[0] or 0) + start.get(k, 0)
        assert [r["balance_after"] for r in sorted(rows, key=lambda r: r["i"]) if r["k"] == k] == plain_floored_balance([first, *points[1:]])


def test_erased_tables(spark, odd_dir, scratch_dir):
    t, path = Tables(spark, odd_dir), os.path.join(scratch_dir, "erased")
    jobs.withdrawn_member_erasure(spark, odd_dir, path)
    new = {name: spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in erasure.ERASED_TABLES}
    withdrawn = {r[0] for r in t.members.where("membership_status = 'withdrawn'").select("customer_id").collect()}
    assert withdrawn
    substitutes = {r[0] for r in new["members"].where("membership_status = 'withdrawn'").select("customer_id").collect()}
    assert len(substitutes) == len(withdrawn)
    for name, table in new.items():
        old = t.get(name)
        assert table.schema.names == old.schema.names
        ids = {r[0] for r in table.select("customer_id").distinct().collect()}
        assert not ids & withdrawn
        kept = old.where(~F.col("customer_id").isin(*withdrawn))
        assert table.where(~F.col("customer_id").isin(*substitutes)).exceptAll(kept).count() == 0
        assert {i for i in ids if i.startswith("erased-")} <= substitutes
    for name in erasure.MASTER_TABLES:
        gone = new[name].where(F.col("customer_id").isin(*substitutes))
        assert [tuple(r) for r in gone.select("customer_name", *erasure.PERSONAL_COLUMNS).distinct().collect()] == [("erased", None, None, None, None)]
    for name, column in (("pos_lines", "total_amount"), ("pos_lines", "points_earned"), ("point_ledger", "points")):
        assert new[name].agg(F.sum(column)).first() == t.get(name).agg(F.sum(column)).first()
    # Another run uses another key.
    others = {r["substitute"] for r in erasure.substitutes(t.members).collect()}
    assert not others & substitutes
