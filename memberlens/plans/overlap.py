"""Buyers that months have in common, from small stored summaries.

A summary is a theta sketch of a month's buyers.  Sketches of the same month merge, and
adding a buyer again changes nothing, so each run reads only the lines that were loaded
since the last one, whatever months they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.session import read_or_empty

# A sketch keeps up to 2^15 hashes (256 KB): estimates are off by 0.6 % of both months' buyers (one standard deviation).
LOG_HASHES = 15
SUMMARY = StructType().add("month", "date").add("buyers", "binary").add("loaded_until", "string")


def add_loads(lines: DataFrame, path: str) -> None:
    """Summarise the buyers in the ``lines`` loaded since the last call and append them at ``path``.

    Loads must come in the order of ``loaded_at``.  Rows of the last moment summarised are
    read again, which is harmless.
    """
    until = read_or_empty(lines.sparkSession, path, SUMMARY).agg(F.max("loaded_until")).first()[0]
    if until is not None:
        lines = lines.where(F.col("loaded_at").isNull() | (F.col("loaded_at") >= F.lit(until).cast(lines.schema["loaded_at"].dataType)))
    (lines.groupBy(F.trunc("transaction_date", "month").alias("month"))
     .agg(F.theta_sketch_agg("customer_id", LOG_HASHES).alias("buyers"), F.max("loaded_at").cast("string").alias("loaded_until"))
     .repartition(1).write.mode("append").parquet(path))  # a row per month in one file, which appears as a whole


def month_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Estimated buyers in either and in both of any two months: month_a, month_b (not before it), buyers_either, buyers_both.

    There are as many summaries as months in the calendar, so every task can hold them all.
    """
    months = read_or_empty(spark, path, SUMMARY).groupBy("month").agg(F.theta_union_agg("buyers", LOG_HASHES).alias("buyers"))
    first = months.select(F.col("month").alias("month_a"), F.col("buyers").alias("a"))
    second = months.select(F.col("month").alias("month_b"), F.col("buyers").alias("b"))
    return (first.join(F.broadcast(second), F.col("month_a") <= F.col("month_b"))
            .select("month_a", "month_b",
                    F.theta_sketch_estimate(F.theta_union("a", "b", LOG_HASHES)).cast("double").alias("buyers_either"),
                    F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("buyers_both")))
