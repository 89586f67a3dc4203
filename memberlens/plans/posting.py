"""Posting runs: continue a posted ledger after a cut-off date.

A run replaces what the ledger holds after the cut-off and leaves everything up
to it untouched, so it can be repeated.  Only the new rows are written: the
ledger after the run is the old one up to the cut-off, read where it lies, and
these rows (:func:`continued_ledger`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.balance import floored_running_balance, latest_balance
from memberlens.operators.dedup import distinct_ledger
from memberlens.operators.sequence import format_id
from memberlens.plans import ledger as rules
from memberlens.plans.sql_common import latest_balance_cte
from memberlens.schemas import EVENT_PRIORITY, LEDGER_COLUMNS

ID_PREFIX, ID_DIGITS = "PT", 11


def events_after(ledger: DataFrame, lines: DataFrame, returns: DataFrame, cutoff) -> DataFrame:
    """Unnumbered events dated after ``cutoff``: of lines, of return reports, and the ledger's own.

    The ledger's own events are those without a line, such as bonuses and expiries.
    They keep their ``point_id`` as ``old_id``, which settles their order.
    """
    later = F.col("event_date") > F.lit(cutoff)
    earned = rules.expiration_dates(rules.line_events(lines).where(later))
    reversed_ = rules.return_adjustments(returns, lines).where(later)
    own = distinct_ledger(ledger.where(later & F.col("transaction_id").isNull())).withColumnRenamed("point_id", "old_id")
    return (earned.unionByName(reversed_, allowMissingColumns=True).unionByName(own, allowMissingColumns=True)
            .drop("balance_after", "priority"))


def post_after(ledger: DataFrame, lines: DataFrame, returns: DataFrame, cutoff) -> DataFrame:
    """The ledger rows after ``cutoff``, posted anew.

    Each member's balance goes on from the last one posted by the cut-off, and the
    numbering from the highest ``point_id`` of that time, without gaps.
    """
    number = F.substring("point_id", len(ID_PREFIX) + 1, 30).try_cast("long")
    highest = ledger.where(F.col("event_date") <= F.lit(cutoff)).agg(F.max(number)).first()[0] or 0
    priority = F.coalesce(*[F.when(F.col("event_type") == kind, place) for kind, place in EVENT_PRIORITY.items()],
                          F.lit(len(EVENT_PRIORITY)))
    # Longer numbers are higher ones.
    order = [priority, F.col("transaction_id").asc_nulls_first(), F.length("old_id"), F.col("old_id")]
    posted = floored_running_balance(events_after(ledger, lines, returns, cutoff), "customer_id", "event_date", order,
                                     position="place", opening=latest_balance(ledger, cutoff))
    return (posted.withColumn("number", F.col("place") + F.lit(highest))
            .withColumn("point_id", format_id(ID_PREFIX, "number", ID_DIGITS)).select(*LEDGER_COLUMNS))


def continued_ledger(ledger: DataFrame, posted: DataFrame, cutoff) -> DataFrame:
    """The whole ledger after a run: the old rows up to ``cutoff`` as they are, then the posted ones."""
    return ledger.where(F.col("event_date") <= F.lit(cutoff)).unionByName(posted)


LEDGER_POSTING_RUN_SQL = f"""WITH RECURSIVE {latest_balance_cte('2025-12-31')},
events AS (
  SELECT customer_id, event_date, event_type, points, source_type, source_detail, transaction_id, expiration_date, note,
         CAST(NULL AS VARCHAR) AS old_id
  FROM ({rules.POINT_LEDGER_BUILD_SQL})
  UNION ALL
  SELECT customer_id, event_date, event_type, points, source_type, source_detail, transaction_id, CAST(NULL AS DATE), note, CAST(NULL AS VARCHAR)
  FROM ({rules.RETURN_ADJUSTMENT_SQL})
  UNION ALL
  SELECT customer_id, event_date, event_type, points, source_type, source_detail, transaction_id, expiration_date, note, point_id
  FROM (SELECT DISTINCT * FROM point_ledger) WHERE transaction_id IS NULL),
ranked AS (SELECT *, coalesce(nullif(list_position(['earn', 'bonus', 'adjust', 'redeem', 'expire'], event_type), 0), 6) AS priority
           FROM events WHERE event_date > DATE '2025-12-31'),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_date, priority, transaction_id NULLS FIRST, old_id) AS k,
         row_number() OVER (ORDER BY customer_id, event_date, priority, transaction_id NULLS FIRST, old_id) AS place
  FROM ranked),
posted AS (
  SELECT n.customer_id, n.k, greatest(0, coalesce(c.balance, 0) + coalesce(n.points, 0)) AS balance
  FROM numbered n LEFT JOIN closing c USING (customer_id) WHERE n.k = 1
  UNION ALL
  SELECT n.customer_id, n.k, greatest(0, p.balance + coalesce(n.points, 0))
  FROM posted p JOIN numbered n ON n.customer_id = p.customer_id AND n.k = p.k + 1)
SELECT printf('PT%011d', n.place + (SELECT coalesce(max(CAST(substr(point_id, 3) AS BIGINT)), 0) FROM point_ledger
                                    WHERE event_date <= DATE '2025-12-31')) AS point_id,
       n.customer_id, n.event_date, n.event_type, n.points, CAST(p.balance AS BIGINT) AS balance_after, n.source_type,
       n.source_detail, n.transaction_id, n.expiration_date, n.note
FROM numbered n JOIN posted p ON p.customer_id = n.customer_id AND p.k = n.k"""
