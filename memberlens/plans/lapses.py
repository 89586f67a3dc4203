"""Which granted points really lapse when redemptions use up the oldest grants first."""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import distinct_ledger

NEVER = 2 ** 31 - 1


def lapsing_lots(ledger: DataFrame) -> DataFrame:
    """What is left of each member's grants when they lapse: customer_id, lapse_date and points (above 0).

    Positive events are grants, negative ones debits.  Within a day grants come
    first, then debits, then lapses.  A debit takes from the grants that have not
    lapsed, by earliest event_date, then earliest expiration_date (none last); what
    exceeds them is forgiven.  A grant lapses at the end of its expiration_date, or of
    its event_date if that is later; without expiration_date it never does.

    Events are summed up per member and day before they are put in order, so the
    length of a member's queue is bounded by the days, however many events there are.
    """
    debit = F.col("points") < 0
    expires = F.when(debit, 0).otherwise(F.coalesce(F.unix_date("expiration_date"), F.lit(NEVER)))
    days = (distinct_ledger(ledger, "customer_id", "event_date", "points", "expiration_date").where("points != 0")
            .groupBy("customer_id", F.unix_date("event_date").alias("day"), debit.alias("debit"), expires.alias("expires"))
            .agg(F.abs(F.sum("points")).alias("points")))
    queues = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("day", "debit", "expires", "points"))).alias("events"))

    @F.pandas_udf("day array<int>, points array<long>")
    def unused(day: pd.Series, debit: pd.Series, expires: pd.Series, points: pd.Series) -> pd.DataFrame:
        found = []
        for events in zip(day, debit, expires, points, strict=True):
            lapse, left, oldest = [], [], 0
            for today, is_debit, end, amount in zip(*(column.tolist() for column in events), strict=True):
                if not is_debit:
                    lapse.append(max(today, end))
                    left.append(amount)
                    continue
                at = oldest
                while amount and at < len(left):
                    if lapse[at] >= today:
                        used = min(amount, left[at])
                        left[at] -= used
                        amount -= used
                    if at == oldest and (not left[at] or lapse[at] < today):
                        oldest += 1  # used up or lapsed for good
                    at += 1
            kept = [(end, rest) for end, rest in zip(lapse, left, strict=True) if rest and end < NEVER]
            found.append(([end for end, _ in kept], [rest for _, rest in kept]))
        return pd.DataFrame(found, columns=["day", "points"])

    return (queues.select("customer_id", unused("events.day", "events.debit", "events.expires", "events.points").alias("lots"))
            .select("customer_id", F.explode(F.arrays_zip("lots.day", "lots.points")).alias("lot"))
            .select("customer_id", F.date_from_unix_date("lot.day").alias("lapse_date"), F.col("lot.points").alias("points")))


def expiring_points_fifo(ledger: DataFrame, from_date=_dt.date(2025, 6, 1)) -> DataFrame:
    """Points that lapse per member and month on or after ``from_date``, and per month in total (null customer_id)."""
    month = F.trunc("lapse_date", "month").alias("month")
    members = (lapsing_lots(ledger).where(F.col("lapse_date") >= F.lit(from_date))
               .groupBy("customer_id", month).agg(F.sum("points").alias("points")))
    return members.groupingSets([["customer_id", "month"], ["month"]], "customer_id", "month").agg(F.sum("points").alias("points"))
