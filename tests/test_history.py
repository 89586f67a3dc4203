"""Lapsing points, as-of joins, baskets and campaigns on hand-made rows."""

from __future__ import annotations

import datetime as _dt
import random

from memberlens.operators.asof import as_of
from memberlens.plans import baskets, history, lapses
from memberlens.schemas import MEMBER_FIELDS
from helpers import D, ledger_df, lines_df


def queue_lapses(events):
    """(day, points) that lapse, moving single points through a plain queue."""
    days = sorted({e[0] for e in events} | {max(e[0], e[2]) for e in events if e[1] > 0 and e[2]})
    queue, found = [], {}
    for day in days:
        queue += [(e[0], e[2] or _dt.date.max) for e in events if e[0] == day and e[1] > 0 for _ in range(e[1])]
        queue.sort()
        for _ in range(-sum(e[1] for e in events if e[0] == day and e[1] < 0)):
            queue = queue[1:]
        gone = [q for q in queue if max(q) <= day]
        queue = [q for q in queue if max(q) > day]
        if gone:
            found[day] = len(gone)
    return found


def test_lapses_equal_a_plain_queue(spark):
    rng, rows, expected = random.Random(6), [], {}
    for member in range(40):
        events = []
        for _ in range(rng.randrange(1, 40)):
            day = D("2025-01-01") + _dt.timedelta(days=rng.randrange(60))
            end = rng.choice([None, day + _dt.timedelta(days=rng.randrange(-3, 40))])
            events.append((day, rng.choice([0, 5, 3, 8, -4, -7, -20]), end))
        expected |= {(f"M{member}", day): points for day, points in queue_lapses(events).items()}
        rows += [{"customer_id": f"M{member}", "point_id": f"{member}-{i}", "event_date": day, "points": points, "expiration_date": end}
                 for i, (day, points, end) in enumerate(events)]
    ledger = ledger_df(spark, rows + rows[:30])
    found = {}
    for r in lapses.lapsing_lots(ledger).collect():
        found[r["customer_id"], r["lapse_date"]] = found.get((r["customer_id"], r["lapse_date"]), 0) + r["points"]
    assert found == expected
    report = {(r[0], r[1]): r[2] for r in lapses.expiring_points_fifo(ledger, D("2025-02-10")).collect()}
    sums = {}
    for (member, day), points in expected.items():
        if day >= D("2025-02-10"):
            for key in (member, None):
                sums[key, day.replace(day=1)] = sums.get((key, day.replace(day=1)), 0) + points
    assert report == sums


def test_redemption_takes_the_oldest_grant(spark):
    rows = [(100, "2024-07-10", "2025-07-10"), (50, "2024-08-01", "2025-08-01"), (-120, "2025-07-01", None), (None, "2025-07-01", None)]
    ledger = ledger_df(spark, [{"customer_id": "A", "point_id": str(i), "points": p, "event_date": D(d), "expiration_date": e and D(e)}
                               for i, (p, d, e) in enumerate(rows)])
    assert set(map(tuple, lapses.expiring_points_fifo(ledger).collect())) == {("A", D("2025-08-01"), 30), (None, D("2025-08-01"), 30)}
    assert lapses.expiring_points_fifo(ledger.limit(0)).count() == 0


def test_latest_version_on_or_before_the_event(spark):
    versions = spark.createDataFrame([("a", 2, "x"), ("a", 5, None), ("b", 1, "y"), (None, 1, "z")], "k string, since int, v string")
    events = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("a", 5), ("a", 9), ("b", 1), ("c", 3), (None, 3)], "k string, at int")
    found = as_of(events, versions, "k", "at", "since", ["v"])
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("a", 1, None), ("a", 2, "x"), ("a", 4, "x"), ("a", 5, None), ("a", 9, None), ("b", 1, "y"), ("c", 3, None), (None, 3, None)]))


def history_df(spark, rows):
    names = [f.name for f in MEMBER_FIELDS if f.name in ("customer_id", "membership_rank", "membership_status")]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", load_date date")


def test_periods_end_where_the_next_begins(spark):
    days = [D(f"20{y}-04-01") for y in range(18, 24)]
    ranks = ["gold", " Gold", None, None, "gold", "silver"]
    rows = [("A", rank, "active", day) for rank, day in zip(ranks, days, strict=True)]
    found = history.master_periods(history_df(spark, rows + rows[2:4] + [("B", "gold", None, days[1]), ("B", "gold", None, days[4])]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("A", days[0], days[2], "gold", "active"), ("A", days[2], days[4], None, "active"), ("A", days[4], days[5], "gold", "active"),
        ("A", days[5], None, "silver", "active"), ("B", days[1], None, "gold", None)]


def test_products_of_sliced_receipts(spark):
    rows = [{"receipt_id": "R1", "product_name": p} for p in "abcdefg"] + [{"receipt_id": r, "product_name": p} for r, p in ("2a", "2b", "2b", "3a", "4z")]
    whole, sliced = (sorted(map(tuple, baskets.basket_affinity(lines_df(spark, rows), size).collect())) for size in (500, 3))
    assert whole == sliced and len(whole) == 21
    assert whole[0] == ("a", "b", 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))
