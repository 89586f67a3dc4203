"""What point campaigns bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines
from memberlens.plans.ledger import CAMPAIGN_BONUS_SQL, REFERENCE_DATE, activity_window, campaign_bonus, eligible_members
from memberlens.plans.sql_common import current_lines_cte

SALES_COLUMNS = ["customer_id", "transaction_date", "total_amount"]


def campaign_uplift(campaigns: DataFrame, members: DataFrame, lines: DataFrame, days: int = 30, as_of=REFERENCE_DATE) -> DataFrame:
    """Buyers and sales among the members that a campaign paid, in the ``days`` before and from the payment on.

    Lines are read once for all campaigns and summed up per member and day.  A day
    then meets the campaigns (a fixed table of about a hundred, broadcast) that paid
    the member and whose period holds it; it counts for each of them.
    """
    daily = (current_lines(lines, SALES_COLUMNS).groupBy("customer_id", "transaction_date")
             .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("sales")))
    paid = activity_window(eligible_members(members), as_of).select("customer_id", "membership_rank", "window_start", "window_end")
    rules = F.broadcast(campaigns.select("campaign_id", "event_date", F.col("membership_rank").alias("_rank")))
    since = F.datediff("transaction_date", "event_date")
    after = F.col("since") >= 0
    per_member = (daily.join(paid, "customer_id")
                  .join(rules, (F.col("membership_rank") == F.col("_rank")) & F.col("event_date").between(F.col("window_start"), F.col("window_end"))
                        & since.between(-days, days - 1))
                  .select("campaign_id", "customer_id", "sales", since.alias("since"))
                  .groupBy("campaign_id", "customer_id")
                  .agg(F.count_if(~after).alias("days_before"), F.sum(F.when(~after, F.col("sales"))).alias("sales_before"),
                       F.count_if(after).alias("days_after"), F.sum(F.when(after, F.col("sales"))).alias("sales_after")))
    sums = per_member.groupBy("campaign_id").agg(
        F.count_if(F.col("days_before") > 0).alias("buyers_before"), F.sum("sales_before").alias("sales_before"),
        F.count_if(F.col("days_after") > 0).alias("buyers_after"), F.sum("sales_after").alias("sales_after"))
    counts = campaign_bonus(members, campaigns, as_of).groupBy("campaign_id").agg(F.count("*").alias("members_paid"))
    found = ["members_paid", "buyers_before", "sales_before", "buyers_after", "sales_after"]
    return (campaigns.select("campaign_id").join(counts, "campaign_id", "left").join(sums, "campaign_id", "left")
            .select("campaign_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found]))


def _period_sql(condition: str) -> str:
    return f"count(DISTINCT l.customer_id) FILTER (WHERE {condition}), CAST(coalesce(sum(l.total_amount) FILTER (WHERE {condition}), 0) AS BIGINT)"


CAMPAIGN_UPLIFT_SQL = f"""WITH {current_lines_cte(SALES_COLUMNS)}, paid AS ({CAMPAIGN_BONUS_SQL}),
found(campaign_id, buyers_before, sales_before, buyers_after, sales_after) AS (
  SELECT p.campaign_id, {_period_sql("l.transaction_date BETWEEN p.event_date - 30 AND p.event_date - 1")},
         {_period_sql("l.transaction_date BETWEEN p.event_date AND p.event_date + 29")}
  FROM paid p JOIN current_lines l USING (customer_id) GROUP BY 1)
SELECT c.campaign_id, (SELECT count(*) FROM paid p WHERE p.campaign_id = c.campaign_id) AS members_paid,
       coalesce(buyers_before, 0) AS buyers_before, coalesce(sales_before, 0) AS sales_before,
       coalesce(buyers_after, 0) AS buyers_after, coalesce(sales_after, 0) AS sales_after
FROM campaigns c LEFT JOIN found USING (campaign_id)"""
