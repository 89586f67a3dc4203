"""What the successive loads of the member master tell: rank periods, and ranks at the time of purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.asof import as_of
from memberlens.operators.dedup import current_lines
from memberlens.plans.sql_common import current_lines_cte

RANK_SALES_COLUMNS = ["customer_id", "transaction_date", "total_amount"]


def _label(column: str) -> Column:
    """Labels differ between loads in letter case and surrounding spaces only."""
    return F.lower(F.trim(column)).alias(column)


def loads(history: DataFrame, *labels: str) -> DataFrame:
    """One row per member and load with the given labels; repeated rows are copies."""
    return history.select("customer_id", "load_date", *map(_label, labels)).distinct()


def master_periods(history: DataFrame) -> DataFrame:
    """Periods in which a member's rank and status stayed the same, from load to load.

    ``valid_to`` is the start of the member's next period, null for the last.  Null is
    a value of its own; a load without the member changes nothing.
    """
    by_load = Window.partitionBy("customer_id").orderBy("load_date")
    values = F.struct("membership_rank", "membership_status")
    before = F.lag(values).over(by_load)
    starts = (loads(history, "membership_rank", "membership_status")
              .withColumn("_starts", before.isNull() | ~before.eqNullSafe(values)).where("_starts"))
    return starts.select("customer_id", F.col("load_date").alias("valid_from"), F.lead("load_date").over(by_load).alias("valid_to"),
                         "membership_rank", "membership_status")


_LOADS_SQL = """loads AS (SELECT DISTINCT customer_id, load_date, lower(trim(membership_rank)) AS membership_rank,
                         lower(trim(membership_status)) AS membership_status FROM members_history)"""

MASTER_PERIODS_SQL = f"""WITH {_LOADS_SQL},
marked AS (SELECT *, row_number() OVER w = 1 OR membership_rank IS DISTINCT FROM lag(membership_rank) OVER w
                  OR membership_status IS DISTINCT FROM lag(membership_status) OVER w AS starts
           FROM loads WINDOW w AS (PARTITION BY customer_id ORDER BY load_date))
SELECT customer_id, load_date AS valid_from, lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS valid_to,
       membership_rank, membership_status
FROM marked WHERE starts"""


def sales_by_rank_at_purchase(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Buyers, lines and sales by the rank that a member held on the day of purchase.

    The rank is that of the latest load on or before the day, null if there is none.
    Lines are summed up per member and day before they meet the loads, so that a card
    with a large share of all lines costs a row a day.
    """
    days = (current_lines(lines, RANK_SALES_COLUMNS).groupBy("customer_id", "transaction_date")
            .agg(F.count("*").alias("lines"), F.sum("total_amount").alias("sales")))
    ranked = as_of(days, loads(history, "membership_rank"), "customer_id", "transaction_date", "load_date", ["membership_rank"])
    return (ranked.groupBy("membership_rank", "customer_id").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
            .groupBy("membership_rank").agg(F.count("*").alias("buyers"), F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))


SALES_BY_RANK_AT_PURCHASE_SQL = f"""WITH {current_lines_cte(RANK_SALES_COLUMNS)}, {_LOADS_SQL}
SELECT h.membership_rank, count(DISTINCT l.customer_id) AS buyers, count(*) AS lines, CAST(sum(l.total_amount) AS BIGINT) AS sales
FROM current_lines l ASOF LEFT JOIN loads h ON l.customer_id = h.customer_id AND l.transaction_date >= h.load_date
GROUP BY 1"""
