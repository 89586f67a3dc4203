"""Monthly statements: each member's points, and sales beside points by membership rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.balance import day_end_balances
from memberlens.operators.dedup import current_lines, distinct_ledger
from memberlens.plans.sql_common import DISTINCT_LEDGER_CTE, current_lines_cte

SALES_COLUMNS = ["customer_id", "transaction_date", "total_amount"]


def _month(column: str):
    return F.trunc(column, "month").alias("month")


def _moved(sign: int):
    """Points above (1) or below (-1) zero, summed up as a positive number."""
    points = F.col("points") * sign
    return F.coalesce(F.sum(F.when(points > 0, points)), F.lit(0)).cast("long")


def member_point_statement(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Opening and closing balance, points in and out, and forgiven debits per member and month with events.

    Balances are recomputed with a floor at zero.  What a debit takes beyond the balance is
    forgiven, so opening + in - out + forgiven = closing.
    """
    events = distinct_ledger(ledger, "customer_id", "event_date", "points")
    closing = (day_end_balances(events, "customer_id", "event_date", ["point_id"]).groupBy("customer_id", _month("event_date"))
               .agg(F.max_by("balance", "event_date").alias("closing_balance")))
    moved = events.groupBy("customer_id", _month("event_date")).agg(_moved(1).alias("points_in"), _moved(-1).alias("points_out"))
    before = F.lag("closing_balance", 1, 0).over(Window.partitionBy("customer_id").orderBy("month"))
    forgiven = F.col("closing_balance") - F.col("opening_balance") - F.col("points_in") + F.col("points_out")
    return (closing.withColumn("opening_balance", before).join(moved, ["customer_id", "month"])
            .join(members.select("customer_id", "customer_name"), "customer_id", "left")
            .select("customer_id", "customer_name", "month", "opening_balance", "points_in", "points_out", forgiven.alias("forgiven"),
                    "closing_balance"))


MEMBER_POINT_STATEMENT_SQL = f"""WITH {DISTINCT_LEDGER_CTE},
summed AS (SELECT *, coalesce(points, 0) AS moved, sum(moved) OVER (PARTITION BY customer_id ORDER BY event_date, point_id) AS total FROM ledger),
balances AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY customer_id ORDER BY event_date, point_id)) AS balance FROM summed),
months AS (
  SELECT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS month, last(balance ORDER BY event_date, point_id) AS closing,
         coalesce(sum(moved) FILTER (WHERE moved > 0), 0) AS gained, -coalesce(sum(moved) FILTER (WHERE moved < 0), 0) AS spent
  FROM balances GROUP BY 1, 2),
opened AS (SELECT *, lag(closing, 1, 0) OVER (PARTITION BY customer_id ORDER BY month) AS opening FROM months)
SELECT o.customer_id, m.customer_name, month, CAST(opening AS BIGINT) AS opening_balance, CAST(gained AS BIGINT) AS points_in,
       CAST(spent AS BIGINT) AS points_out, CAST(closing - opening - gained + spent AS BIGINT) AS forgiven, CAST(closing AS BIGINT) AS closing_balance
FROM opened o LEFT JOIN members m USING (customer_id)"""


def monthly_rank_scorecard(members: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sales, buyers, and points granted and taken per month and current membership rank (null: unknown member or no rank).

    Lines and ledger are summed up by member and month and then stacked, so neither repeats the other's rows.
    """
    none = F.lit(0).cast("long")
    sales = (current_lines(lines, SALES_COLUMNS).groupBy("customer_id", _month("transaction_date"))
             .agg(F.coalesce(F.sum("total_amount"), none).alias("sales"))
             .select("*", F.lit(1).cast("long").alias("buyers"), none.alias("points_granted"), none.alias("points_taken")))
    points = (distinct_ledger(ledger, "customer_id", "event_date", "points").groupBy("customer_id", _month("event_date"))
              .agg(_moved(1).alias("points_granted"), _moved(-1).alias("points_taken"))
              .select("*", none.alias("sales"), none.alias("buyers")))
    return (sales.unionByName(points).join(members.select("customer_id", "membership_rank"), "customer_id", "left")
            .groupBy("month", "membership_rank")
            .agg(*[F.sum(c).alias(c) for c in ("sales", "buyers", "points_granted", "points_taken")]))


MONTHLY_RANK_SCORECARD_SQL = f"""WITH {current_lines_cte(SALES_COLUMNS)}, {DISTINCT_LEDGER_CTE},
facts AS (
  SELECT customer_id, transaction_date AS day, total_amount AS sales, customer_id AS buyer, 0 AS points FROM current_lines
  UNION ALL SELECT customer_id, event_date, 0, NULL, points FROM ledger)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, membership_rank, CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales,
       count(DISTINCT buyer) AS buyers, CAST(coalesce(sum(points) FILTER (WHERE points > 0), 0) AS BIGINT) AS points_granted,
       CAST(-coalesce(sum(points) FILTER (WHERE points < 0), 0) AS BIGINT) AS points_taken
FROM facts LEFT JOIN members USING (customer_id) GROUP BY 1, 2"""
