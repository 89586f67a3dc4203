"""Buyer reports that may be given to partners: no group is small enough to point at a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines
from memberlens.plans.sql_common import current_lines_cte

SALES_COLUMNS = ["customer_id", "partner_name", "total_amount"]
TRAITS = ["gender", "age_band", "prefecture"]


def partner_audience(lines: DataFrame, members: DataFrame, min_group: int = 10) -> DataFrame:
    """Buyers and sales per partner by gender, age band and prefecture, in groups of at least ``min_group`` buyers.

    Buyers of smaller groups are merged: first over prefectures (level 2), then over age bands
    (1), then all together (0); what is still too few is left out.  Each buyer counts once at a
    partner.  Traits that a group was merged over are null.

    Levels are assigned to the full groups, of which a partner has a few thousand at most, so
    lines are read and members joined only once.
    """
    partner = F.trim("partner_name")
    spent = (current_lines(lines, SALES_COLUMNS).where(partner != "").groupBy(partner.alias("partner_name"), "customer_id")
             .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("sales")))
    traits = members.select("customer_id", "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "prefecture")
    groups = (spent.join(traits, "customer_id").groupBy("partner_name", *TRAITS)
              .agg(F.count("*").alias("buyers"), F.sum("sales").alias("sales"))
              .withColumn("level", F.when(F.col("buyers") >= min_group, 3)))
    for level in (2, 1, 0):
        left_over = F.sum(F.when(F.col("level").isNull(), F.col("buyers"))).over(Window.partitionBy("partner_name", *TRAITS[:level]))
        groups = groups.withColumn("level", F.coalesce("level", F.when(left_over >= min_group, level)))
    return (groups.where("level is not null")
            .withColumns({trait: F.when(F.col("level") > at, F.col(trait)) for at, trait in enumerate(TRAITS)})
            .groupBy("partner_name", "level", *TRAITS).agg(F.sum("buyers").alias("buyers"), F.sum("sales").alias("sales")))


def _merged_sql(level: int) -> str:
    """Groups of the buyers that all finer levels left over, and who is left after it."""
    keys = ["partner_name", *TRAITS[:level]]
    rest = f"rest{level + 1}" if level < 3 else "buyers"
    same = " AND ".join(f"r.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    return f"""group{level} AS (SELECT {", ".join(keys)}, count(*) AS buyers, sum(sales) AS sales FROM {rest} GROUP BY ALL HAVING count(*) >= 10),
rest{level} AS (SELECT * FROM {rest} r WHERE NOT EXISTS (SELECT 1 FROM group{level} g WHERE {same}))"""


PARTNER_AUDIENCE_SQL = f"""WITH {current_lines_cte(SALES_COLUMNS)},
buyers AS (
  SELECT trim(partner_name) AS partner_name, customer_id, gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, prefecture,
         coalesce(sum(total_amount), 0) AS sales
  FROM current_lines JOIN members USING (customer_id) WHERE trim(partner_name) <> '' GROUP BY ALL),
{", ".join(_merged_sql(level) for level in (3, 2, 1, 0))}
SELECT partner_name, CAST(level AS INTEGER) AS level, gender, age_band, prefecture, buyers, CAST(sales AS BIGINT) AS sales FROM (
  SELECT 3 AS level, * FROM group3 UNION ALL BY NAME SELECT 2 AS level, * FROM group2
  UNION ALL BY NAME SELECT 1 AS level, * FROM group1 UNION ALL BY NAME SELECT 0 AS level, * FROM group0)"""
