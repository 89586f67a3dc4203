"""The floored running balance, gapless numbering and the ledger posting rules."""

from __future__ import annotations

import datetime as _dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import D
from memberlens.operators.balance import floored_running_balance, latest_balance, plain_floored_balance
from memberlens.operators.sequence import with_sequence


def _events(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, event_date date, seq int, points bigint")


def test_floor_is_not_a_plain_running_sum(spark):
    ev = _events(spark, [("m", D("2024-01-01"), 1, 10), ("m", D("2024-01-02"), 1, -30), ("m", D("2024-01-03"), 1, 5)])
    out = floored_running_balance(ev, "customer_id", "event_date", [F.col("seq")]).orderBy("event_date")
    assert [r.balance_after for r in out.collect()] == [10, 0, 5]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6), st.integers(-60, 60)), min_size=1, max_size=60))
def test_scan_equals_plain_loop(spark, events):
    rows = [(f"m{m}", _dt.date(2024, 1, 1) + _dt.timedelta(days=d), i, p) for i, (m, d, p) in enumerate(events)]
    df = _events(spark, rows).repartition(5)
    got = {(r.customer_id, r.seq): r.balance_after
           for r in floored_running_balance(df, "customer_id", "event_date", [F.col("seq")]).collect()}
    want = {}
    for member in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == member), key=lambda r: (r[1], r[2]))
        for r, b in zip(mine, plain_floored_balance([r[3] for r in mine])):
            want[(member, r[2])] = b
    assert got == want


def test_sequence_is_gapless_for_any_partitioning(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), i) for i in range(700)]
    base = spark.createDataFrame(rows, "k int, i int")
    results = []
    for parts in (1, 3, 11):
        out = with_sequence(base.repartition(parts), [F.col("k"), F.col("i")], "seq")
        results.append(sorted((r.k, r.i, r.seq) for r in out.collect()))
    assert sorted(s for _, _, s in results[0]) == list(range(1, 701))
    assert results[0] == results[1] == results[2]
    ordered = sorted(rows)
    assert [(k, i) for k, i, _ in sorted(results[0], key=lambda x: x[2])] == ordered


def test_latest_balance_respects_as_of_and_ignores_null_balances(spark):
    led = spark.createDataFrame([
        ("P1", "m", D("2024-01-01"), 5), ("P2", "m", D("2024-02-01"), None), ("P3", "m", D("2024-03-01"), 7),
        ("P4", "n", D("2024-05-01"), 1),
    ], "point_id string, customer_id string, event_date date, balance_after bigint")
    got = {r.customer_id: (r.last_event_date, r.balance) for r in latest_balance(led, D("2024-02-15")).collect()}
    assert got == {"m": (D("2024-01-01"), 5)}


def test_day_end_balances_equal_the_last_event_of_each_day(spark):
    from memberlens.operators.balance import day_end_balances

    random.seed(7)
    rows = [(f"m{random.randint(0, 3)}", _dt.date(2024, 1, 1) + _dt.timedelta(days=random.randint(0, 9)), i,
             random.randint(-50, 50)) for i in range(300)]
    ev = _events(spark, rows)
    got = {(r.customer_id, r.event_date): r.balance
           for r in day_end_balances(ev, "customer_id", "event_date", [F.col("seq")]).collect()}
    want = {}
    for member in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == member), key=lambda r: (r[1], r[2]))
        for r, b in zip(mine, plain_floored_balance([r[3] for r in mine])):
            want[(member, r[1])] = b
    assert got == want
