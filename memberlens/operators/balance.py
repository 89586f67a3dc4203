"""Floored running balances and point-in-time balances.

The ledger rule is ``balance = max(0, previous balance + points)`` starting at 0,
so a debit larger than the balance is forgiven rather than carried.  With the
plain prefix sum ``S`` that is Lindley's recursion, whose closed form is

    balance_i = S_i - min(0, min_{j <= i} S_j)

Prefix sums and prefix minimums compose across chunks, so the scan is split in
two levels: every (member, day) chunk is scanned in its own window partition and
the per-day totals and lows are then carried across the member's days.  A member
with a huge share of all events (a shared guest card) is therefore spread over
as many tasks as it has active days; the per-member day table is bounded by
the calendar, not by the event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.sequence import running_total, with_sequence
from memberlens.session import checkpoint_dir


def floored_running_balance(events: DataFrame, key: str, day: str, order: list,
                            points: str = "points", out: str = "balance_after",
                            position: str | None = None, opening: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the floored running balance per ``key`` in (``day``, *order*) order.

    ``order`` lists the within-day sort columns (or Columns); it should make
    the order total for a deterministic result.  Null points count as 0.
    ``opening`` has the ``balance`` that a ``key`` starts with, if it isn't 0.

    With ``position``, also add the event's 1-based position in the global
    order (``key``, ``day``, *order*): the events of all smaller keys, plus
    the key's events on earlier days, plus the position within the day.  Only
    the per-key event counts (one row per key) are sequenced globally, so no
    event-level sort of the whole table is needed.
    """
    pts = F.coalesce(F.col(points), F.lit(0)).cast("long")
    in_day = (Window.partitionBy(key, day).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (events.withColumn("_pts", pts)
               .withColumn("_run", F.sum("_pts").over(in_day))
               .withColumn("_run_low", F.min("_run").over(in_day)))
    if position:
        scanned = scanned.withColumn("_in_day", F.row_number().over(Window.partitionBy(key, day).orderBy(*order)))
        # The scanned events feed the day table, the key offsets and the final join:
        # write them once to the shared checkpoint folder instead of recomputing the
        # upstream shuffles for each use.
        checkpoint_dir(events.sparkSession)
        scanned = scanned.checkpoint(eager=True)
    days = scanned.groupBy(key, day).agg(F.sum("_pts").alias("_day_total"), F.min("_run").alias("_day_low"),
                                          F.count(F.lit(1)).alias("_day_n"))
    start = F.lit(0)
    if opening is not None:
        days = days.join(opening.select(key, F.col("balance").alias("_opening")), key, "left")
        start = F.coalesce("_opening", F.lit(0))
    before = (Window.partitionBy(key).orderBy(day)
              .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_prior", (F.coalesce(F.sum("_day_total").over(before), F.lit(0)) + start).cast("long"))
    days = days.withColumn("_low_before",
                           F.coalesce(F.min(F.col("_prior") + F.col("_day_low")).over(before), F.lit(0)))
    carry = ["_prior", "_low_before"]
    if position:
        days = days.withColumn("_prior_n", F.coalesce(F.sum("_day_n").over(before), F.lit(0)).cast("long"))
        per_key = days.groupBy(key).agg(F.sum("_day_n").alias("_key_n"))
        offsets = running_total(with_sequence(per_key, [F.col(key)], "_key_seq"), "_key_seq", "_key_n")
        days = (days.join(offsets.select(key, F.col("_lo").alias("_key_start")), key)
                .withColumn("_start", F.col("_key_start") + F.col("_prior_n")))
        carry.append("_start")
    joined = scanned.join(days.select(key, day, *carry), [key, day])
    s_total = F.col("_prior") + F.col("_run")
    low = F.least(F.lit(0).cast("long"), F.col("_low_before"), F.col("_prior") + F.col("_run_low"))
    result = joined.withColumn(out, (s_total - low).cast("long"))
    if position:
        result = result.withColumn(position, F.col("_start") + F.col("_in_day")).drop("_start", "_in_day")
    return result.drop("_pts", "_run", "_run_low", "_prior", "_low_before")


def day_end_balances(events: DataFrame, key: str, day: str, order: list, points: str = "points",
                     out: str = "balance") -> DataFrame:
    """``key, day, out``: the floored balance after each key's last event of each day.

    Uses only the per-day table of the two-level scan -- the day's total and
    lowest running sum plus the carry from earlier days -- so no event-level
    result is joined back:
    ``close = prior + total - min(0, low_before, prior + day_low)``.
    """
    pts = F.coalesce(F.col(points), F.lit(0)).cast("long")
    in_day = (Window.partitionBy(key, day).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = events.withColumn("_pts", pts).withColumn("_run", F.sum("_pts").over(in_day))
    days = scanned.groupBy(key, day).agg(F.sum("_pts").alias("_day_total"), F.min("_run").alias("_day_low"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prior", F.coalesce(F.sum("_day_total").over(before), F.lit(0)).cast("long"))
    days = days.withColumn("_low_before",
                           F.coalesce(F.min(F.col("_prior") + F.col("_day_low")).over(before), F.lit(0)))
    low = F.least(F.lit(0).cast("long"), F.col("_low_before"), F.col("_prior") + F.col("_day_low"))
    close = F.col("_prior") + F.col("_day_total") - low
    return days.select(key, day, close.cast("long").alias(out))


def plain_floored_balance(points_in_order) -> list:
    """Reference loop of the floored balance rule, for checking the scan."""
    balance, out = 0, []
    for p in points_in_order:
        balance = max(0, balance + (p or 0))
        out.append(balance)
    return out


def latest_balance(ledger: DataFrame, as_of=None, key: str = "customer_id") -> DataFrame:
    """Each member's balance after their last event on or before ``as_of``.

    Last means greatest (event_date, point_id).  Rows with a null balance are
    ignored.  Implemented as a ``max_by`` aggregate, which combines partially on
    the map side, so a hot member costs no more than a cold one.
    """
    rows = ledger.filter(F.col("balance_after").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("event_date") <= F.lit(as_of).cast("date"))
    last = F.max_by(F.struct("event_date", "balance_after"), F.struct("event_date", "point_id"))
    return (rows.groupBy(key).agg(last.alias("_last"))
            .select(key, F.col("_last.event_date").alias("last_event_date"),
                    F.col("_last.balance_after").alias("balance")))
