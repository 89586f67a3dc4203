"""Member activity over time: enrolment-cohort retention and monthly active and new buyers.

Lines are first reduced to distinct (member, month) pairs -- a map-side
combined aggregate -- so a member with a huge share of the lines costs one
row per active month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines
from memberlens.plans.sql_common import current_lines_cte

ACTIVITY_COLUMNS = ["customer_id", "transaction_date"]


def active_months(lines: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, month)`` pairs with at least one current line."""
    return (current_lines(lines, ACTIVITY_COLUMNS)
            .select("customer_id", F.trunc("transaction_date", "MM").alias("month")).distinct())


def cohort_retention(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of each enrolment-month cohort buying in each later month.

    One row per (cohort_month, months_since) with at least one active member:
    cohort_members (members enrolled that month), active_members (those with a
    line in the month ``months_since`` after enrolment; purchases before the
    enrolment month are ignored) and retention = active / cohort members.
    """
    cohorts = (members.filter(F.col("enrollment_date").isNotNull())
               .select("customer_id", F.trunc("enrollment_date", "MM").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_members"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    activity = (active_months(lines).join(cohorts, "customer_id")
                .withColumn("months_since", since.cast("int")).filter(F.col("months_since") >= 0))
    counts = activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_members"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_members", "active_members",
                    (F.col("active_members") / F.col("cohort_members")).cast("double").alias("retention")))


COHORT_RETENTION_SQL = f"""WITH {current_lines_cte(ACTIVITY_COLUMNS)},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM current_lines),
coh AS (SELECT customer_id, CAST(date_trunc('month', enrollment_date) AS DATE) AS cohort_month
        FROM members WHERE enrollment_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_members FROM coh GROUP BY 1),
j AS (SELECT c.cohort_month,
             CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
               AS months_since
      FROM act a JOIN coh c USING (customer_id))
SELECT j.cohort_month, j.months_since, s.cohort_members, count(*) AS active_members,
       count(*) * 1.0 / s.cohort_members AS retention
FROM j JOIN sizes s USING (cohort_month) WHERE j.months_since >= 0
GROUP BY j.cohort_month, j.months_since, s.cohort_members"""


def monthly_active_buyers(lines: DataFrame) -> DataFrame:
    """Per month with lines: buyers active that month, of whom new (first month ever) and returning."""
    act = active_months(lines)
    first = act.groupBy("customer_id").agg(F.min("month").alias("_first"))
    flagged = act.join(first, "customer_id").withColumn("_new", F.col("month") == F.col("_first"))
    return (flagged.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_buyers"), F.count_if("_new").alias("new_buyers"))
            .withColumn("returning_buyers", F.col("active_buyers") - F.col("new_buyers")))


MONTHLY_ACTIVE_BUYERS_SQL = f"""WITH {current_lines_cte(ACTIVITY_COLUMNS)},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM current_lines),
f AS (SELECT customer_id, min(month) AS first_month FROM act GROUP BY 1)
SELECT a.month, count(*) AS active_buyers, count(*) FILTER (WHERE a.month = f.first_month) AS new_buyers,
       count(*) - count(*) FILTER (WHERE a.month = f.first_month) AS returning_buyers
FROM act a JOIN f USING (customer_id) GROUP BY 1"""


RANK_ORDER = ("regular", "silver", "gold", "platinum")


def rank_migration(history: DataFrame, from_load, to_load) -> DataFrame:
    """Members whose rank differs between two loads of the member master, with the direction of the move.

    Ranks are compared in lower case without surrounding spaces; unknown and missing ones give no row.
    """
    rank = F.lower(F.trim("membership_rank"))

    def at(load, name: str) -> DataFrame:
        return (history.filter((F.col("load_date") == F.lit(load)) & rank.isin(*RANK_ORDER))
                .groupBy("customer_id").agg(F.min(rank).alias(name)))

    place = F.array(*map(F.lit, RANK_ORDER))
    up = F.array_position(place, F.col("to_rank")) > F.array_position(place, F.col("from_rank"))
    return (at(from_load, "from_rank").join(at(to_load, "to_rank"), "customer_id").filter("from_rank != to_rank")
            .select("customer_id", "from_rank", "to_rank", F.when(up, "up").otherwise("down").alias("direction")))


RANK_MIGRATION_SQL = """WITH r AS (
  SELECT customer_id, load_date, min(lower(trim(membership_rank))) AS r FROM members_history
  WHERE lower(trim(membership_rank)) IN ('regular', 'silver', 'gold', 'platinum') GROUP BY 1, 2)
SELECT a.customer_id, a.r AS from_rank, b.r AS to_rank,
       CASE WHEN list_position(['regular', 'silver', 'gold', 'platinum'], b.r)
                 > list_position(['regular', 'silver', 'gold', 'platinum'], a.r) THEN 'up' ELSE 'down' END AS direction
FROM r a JOIN r b USING (customer_id)
WHERE a.load_date = DATE '2025-04-01' AND b.load_date = DATE '2026-03-15' AND a.r <> b.r"""
