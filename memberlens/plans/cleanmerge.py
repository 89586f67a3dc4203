"""The clean line table kept up to date load by load.

Lines lie under ``lines`` by month of sale; a merge only appends.  ``log`` has one
row per merged load and is written last: lines of a merge that stopped before are
never read, and its loads are merged again by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.operators.dedup import current_lines
from memberlens.plans.sql_common import current_lines_cte
from memberlens.schemas import LINE_FIELDS, LINE_LOAD_FIELDS, struct_type
from memberlens.session import read_or_empty
from memberlens.sources.tables import conform

LOG = (StructType().add("load_day", "date").add("rows_read", "long").add("lines_added", "long").add("copies_skipped", "long")
       .add("months_touched", "long").add("merge", "string"))
LINES = (*LINE_FIELDS, *LINE_LOAD_FIELDS)
STORED = struct_type(LINES).add("month", "date").add("merge", "string")


def merge_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per merged load; none before the first merge."""
    return read_or_empty(spark, f"{path}/log", LOG)


def clean_lines(spark: SparkSession, path: str, since=None) -> DataFrame:
    """The clean line table; with ``since``, only the months from that date's on are read."""
    stored = read_or_empty(spark, f"{path}/lines", STORED)
    if since is not None:
        stored = stored.where(F.col("month") >= F.trunc(F.lit(since), "month"))
    # A row per merge, so at most one per day of loads.
    done = F.broadcast(merge_log(spark, path).select("merge").distinct())
    return stored.join(done, "merge", "left_semi").select(*[f.name for f in LINES])


def merge_loads(lines: DataFrame, path: str) -> DataFrame:
    """Merge all loads of ``lines`` that the log lacks, and return the log.

    A load is all rows with the same day of loaded_at.  The first load that holds a
    line adds it; later copies change nothing, and merging a load again adds nothing.
    All missing loads are merged at once: a line's earliest row says which one adds it.
    """
    spark, merge = lines.sparkSession, uuid.uuid4().hex
    loads = conform(lines, LINES).withColumn("load_day", F.to_date("loaded_at"))
    pending = loads.join(F.broadcast(merge_log(spark, path).select("load_day")), "load_day", "left_anti")
    known = clean_lines(spark, path).select("transaction_id")
    (current_lines(pending.drop("load_day")).join(known, "transaction_id", "left_anti")
     .withColumns({"month": F.trunc("transaction_date", "month"), "merge": F.lit(merge)})
     .hint("rebalance", "month").write.mode("append").partitionBy("month", "merge").parquet(f"{path}/lines"))

    added = (read_or_empty(spark, f"{path}/lines", STORED).where(F.col("merge") == merge).groupBy(F.to_date("loaded_at").alias("load_day"))
             .agg(F.count("*").alias("lines_added"), F.count_distinct("month").alias("months_touched")))
    (pending.groupBy("load_day").agg(F.count("*").alias("rows_read")).join(added, "load_day", "left").na.fill(0)
     .select("load_day", "rows_read", "lines_added", (F.col("rows_read") - F.col("lines_added")).alias("copies_skipped"), "months_touched",
             F.lit(merge).alias("merge"))
     .coalesce(1).write.mode("append").parquet(f"{path}/log"))  # one small file, so that it appears as a whole
    return merge_log(spark, path)


CLEAN_LINE_MERGE_SQL = f"""WITH {current_lines_cte()},
loads AS (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows_read FROM pos_lines GROUP BY 1),
added AS (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n, count(DISTINCT date_trunc('month', transaction_date)) AS months
          FROM current_lines GROUP BY 1)
SELECT load_day, rows_read, coalesce(n, 0) AS lines_added, rows_read - coalesce(n, 0) AS copies_skipped, coalesce(months, 0) AS months_touched
FROM loads LEFT JOIN added USING (load_day)"""
