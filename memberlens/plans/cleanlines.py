"""The clean line table: one current row per ``transaction_id``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines
from memberlens.schemas import LINE_COLUMNS
from memberlens.session import parquet_exists


def latest_version(spark: SparkSession, table_path: str):
    """The newest ``version`` of the clean table at ``table_path``, or None."""
    if not parquet_exists(spark, table_path):
        return None
    return spark.read.parquet(table_path).agg(F.max("version")).first()[0]


def read_clean_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of the clean line table."""
    version = latest_version(spark, table_path)
    return spark.read.parquet(table_path).filter(F.col("version") == F.lit(version)).select(*LINE_COLUMNS)


def upsert_current_lines(spark: SparkSession, new_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge ``new_lines`` into the clean table at ``table_path`` and return the merged table.

    Existing and new rows are de-duplicated together by the same rule (the
    earliest load wins), so an upsert never replaces a line with a later copy
    and applying it twice changes nothing.  Each upsert writes a new
    ``version=<n>`` folder and nothing is deleted; readers take the newest
    version (partition pruning skips the others).
    """
    incoming = new_lines.select(*LINE_COLUMNS)
    version = latest_version(spark, table_path)
    if version is None:
        merged, nxt = current_lines(incoming), 1
    else:
        existing = spark.read.parquet(table_path).filter(F.col("version") == F.lit(version)).select(*LINE_COLUMNS)
        merged, nxt = current_lines(existing.unionByName(incoming)), version + 1
    merged.write.mode("errorifexists").parquet(os.path.join(table_path, f"version={nxt}"))
    return read_clean_lines(spark, table_path)


def save_bucketed(lines: DataFrame, table_name: str, buckets: int) -> DataFrame:
    """Save the current lines as a catalog table bucketed and sorted by ``transaction_id``.

    Jobs reading this table (``spark.table(table_name)``) de-duplicate without
    a shuffle: the bucketed scan already satisfies the window's distribution,
    so the largest table is not exchanged again by every line job.  The table
    must not exist yet.
    """
    (current_lines(lines).select(*LINE_COLUMNS).write.mode("errorifexists")
     .bucketBy(int(buckets), "transaction_id").sortBy("transaction_id").saveAsTable(table_name))
    return lines.sparkSession.table(table_name)
