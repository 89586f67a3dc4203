"""Receipt lines against what they should have cost, earned and posted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines, distinct_ledger
from memberlens.plans.metrics import POSTING_CUTOFF, line_points
from memberlens.plans.sql_common import DISTINCT_LEDGER_CTE, current_lines_cte

PRICED_COLUMNS = ["partner_name", "unit_price", "quantity", "total_amount", "points_earned"]
POSTED_COLUMNS = ["transaction_date", "points_earned", "points_used"]


def pricing_reconciliation(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Lines whose amount or points are not what price, quantity and the partner's rate make due, per partner.

    Points are due on the amount due, not on the recorded one.  Lines without a price or
    a rate, and lines of partners that give points by task, are left out.
    """
    current = (current_lines(lines, PRICED_COLUMNS).where("unit_price is not null")
               .withColumnsRenamed({"total_amount": "amount", "points_earned": "points"})
               .withColumns({"total_amount": F.col("unit_price") * F.coalesce("quantity", F.lit(1)), "points_earned": F.lit(None).cast("long")}))
    due = line_points(current, partners).where("pricing != 'task' and basis_points is not null")

    def compare(recorded: str, expected: str) -> list:
        difference = F.coalesce(recorded, F.lit(0)) - F.col(expected)
        return [F.count_if(~F.col(recorded).eqNullSafe(F.col(expected))), F.sum(difference).cast("long")]

    names = ["wrong_amounts", "amount_difference", "wrong_points", "points_difference"]
    found = [*compare("amount", "total_amount"), *compare("points", "expected_points")]
    return due.groupBy("partner_name").agg(F.count("*").alias("lines"), *[c.alias(n) for c, n in zip(found, names, strict=True)])


PRICING_RECONCILIATION_SQL = f"""WITH {current_lines_cte(PRICED_COLUMNS)},
due AS (
  SELECT partner_name, total_amount, points_earned, unit_price * coalesce(quantity, 1) AS amount,
         greatest(CAST(floor(amount * basis_points / 10000.0) AS BIGINT), CASE WHEN pricing = 'priced' THEN 1 END) AS points
  FROM current_lines JOIN partners USING (partner_name)
  WHERE pricing <> 'task' AND unit_price IS NOT NULL AND basis_points IS NOT NULL)
SELECT partner_name, count(*) AS lines, count(*) FILTER (WHERE total_amount IS DISTINCT FROM amount) AS wrong_amounts,
       CAST(sum(coalesce(total_amount, 0) - amount) AS BIGINT) AS amount_difference,
       count(*) FILTER (WHERE points_earned IS DISTINCT FROM points) AS wrong_points,
       CAST(sum(coalesce(points_earned, 0) - points) AS BIGINT) AS points_difference
FROM due GROUP BY 1"""


def line_posting_gaps(lines: DataFrame, ledger: DataFrame, cutoff=POSTING_CUTOFF) -> DataFrame:
    """Lines whose earned or redeemed points differ from those posted for them, up to ``cutoff``; what is missing counts as 0."""
    recorded = (current_lines(lines, POSTED_COLUMNS).where(F.col("transaction_date") <= F.lit(cutoff))
                .select("transaction_id", F.col("points_earned").alias("line_earned"), F.col("points_used").alias("line_used")))
    earned, redeemed = F.col("event_type") == "earn", F.col("event_type") == "redeem"
    posted = (distinct_ledger(ledger.where((F.col("event_date") <= F.lit(cutoff)) & (earned | redeemed) & F.col("transaction_id").isNotNull()),
                              "transaction_id", "event_type", "points")
              .groupBy("transaction_id")
              .agg(F.sum(F.when(earned, F.col("points"))).alias("posted_earned"), F.sum(F.when(redeemed, -F.col("points"))).alias("posted_used")))
    return (recorded.join(posted, "transaction_id", "full")
            .select("transaction_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                        for c in ("line_earned", "posted_earned", "line_used", "posted_used")])
            .where("line_earned != posted_earned or line_used != posted_used"))


LINE_POSTING_GAPS_SQL = f"""WITH {current_lines_cte(POSTED_COLUMNS)}, {DISTINCT_LEDGER_CTE},
moves AS (
  SELECT transaction_id, points_earned AS le, 0 AS pe, points_used AS lu, 0 AS pu FROM current_lines WHERE transaction_date <= DATE '{POSTING_CUTOFF}'
  UNION ALL
  SELECT transaction_id, 0, CASE event_type WHEN 'earn' THEN points END, 0, CASE event_type WHEN 'redeem' THEN -points END FROM ledger
  WHERE event_date <= DATE '{POSTING_CUTOFF}' AND event_type IN ('earn', 'redeem') AND transaction_id IS NOT NULL)
SELECT transaction_id, CAST(coalesce(sum(le), 0) AS BIGINT) AS line_earned, CAST(coalesce(sum(pe), 0) AS BIGINT) AS posted_earned,
       CAST(coalesce(sum(lu), 0) AS BIGINT) AS line_used, CAST(coalesce(sum(pu), 0) AS BIGINT) AS posted_used
FROM moves GROUP BY 1 HAVING line_earned <> posted_earned OR line_used <> posted_used"""
