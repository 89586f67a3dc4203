"""Streaming jobs: exact first arrival, restart without loss or doubles, balances by event order."""

from __future__ import annotations

import datetime as _dt
import os

from helpers import D, lines_df
from memberlens.operators.balance import latest_balance
from memberlens.streaming import ledger as ledger_stream


def _loads(spark):
    """Made-up loads of receipt lines: a re-sent copy, an exact repeat and a late first copy."""
    t0 = _dt.datetime(2024, 1, 2)
    base = {"customer_id": "c", "receipt_id": "R1", "transaction_date": D("2024-01-01"), "channel_type": "store",
            "total_amount": 100, "points_earned": 1, "points_used": 0}
    first = [dict(base, transaction_id="T1", loaded_at=t0, source_file="f1"),
             dict(base, transaction_id="T2", loaded_at=t0, source_file="f1"),
             dict(base, transaction_id="T2", loaded_at=t0, source_file="f1")]
    second = [dict(base, transaction_id="T1", total_amount=999, loaded_at=t0 + _dt.timedelta(days=1),
                   source_file="f2"),
              dict(base, transaction_id="T3", transaction_date=D("2023-12-01"), loaded_at=t0 + _dt.timedelta(days=1),
                   source_file="f2")]
    return lines_df(spark, first), lines_df(spark, second)


def test_member_balance_stream_uses_event_order(spark, scratch_dir):
    rows = [("P3", "m", D("2024-03-01"), 30), ("P1", "m", D("2024-01-01"), 10), ("P3", "m", D("2024-03-01"), 30),
            ("P2", "m", D("2024-02-01"), None), ("P9", "n", D("2024-01-05"), 4)]
    df = spark.createDataFrame(rows, "point_id string, customer_id string, event_date date, balance_after bigint")
    src = os.path.join(scratch_dir, "src")
    df.repartition(3).write.parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    table = os.path.join(scratch_dir, "balances")
    ledger_stream.start_balance_stream(stream, os.path.join(scratch_dir, "cp"), table, 4).awaitTermination()
    got = sorted(tuple(r) for r in ledger_stream.member_balances(spark, table).collect())
    want = sorted(tuple(r) for r in latest_balance(df).collect())
    assert got == want == [("m", D("2024-03-01"), 30), ("n", D("2024-01-05"), 4)]


def test_balances_are_remembered_in_their_table_only(spark, scratch_dir):
    """Every batch reads its rows once, and a touched bucket is one file again."""
    src, table, cp = (os.path.join(scratch_dir, x) for x in ("src", "balances", "cp"))
    schema = "point_id string, customer_id string, event_date date, balance_after bigint"
    for day, balance in ((2, 20), (3, 30), (1, 10)):
        rows = [(f"P{day}-{i}", f"m{i}", D(f"2024-01-0{day}"), balance + i) for i in range(40)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        ledger_stream.start_balance_stream(stream, cp, table, 2).awaitTermination()
    assert {tuple(r) for r in ledger_stream.member_balances(spark, table).collect()} == {(f"m{i}", D("2024-01-03"), 30 + i) for i in range(40)}
    assert not os.path.exists(os.path.join(cp, "state"))
    assert len(spark.read.parquet(table).inputFiles()) == 2
