"""Streaming member balances from the posted ledger.

Each micro-batch upserts the members it holds into a member-bucketed balance table.
The table keeps the balance of a member's last event in (event_date, point_id) order,
so arrival order does not matter, rows that come again change nothing, and nothing
else has to be remembered between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.session import parquet_exists
from memberlens.streaming.lines import member_bucket, write_buckets

BALANCE_COLUMNS = ["customer_id", "last_event_date", "balance"]


def _last_balances(rows: DataFrame) -> DataFrame:
    """Per member, the row that comes last in order of its event's date and ``point_id``."""
    last = F.max_by(F.struct("last_event_date", "point_id", "balance"), F.struct("last_event_date", "point_id"))
    return rows.groupBy("customer_id").agg(last.alias("_last")).select("customer_id", "_last.*")


def balance_updates(ledger_rows: DataFrame) -> DataFrame:
    """Per member in a micro-batch: the balance after their last posted event in it, with the event's date and ``point_id``."""
    return _last_balances(ledger_rows.where(F.col("balance_after").isNotNull())
                          .select("customer_id", F.col("event_date").alias("last_event_date"), "point_id",
                                  F.col("balance_after").alias("balance")))


def balance_sink(table_path: str, buckets: int = 64):
    """Upsert each batch's members into the balance table, rewriting only the touched buckets."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = balance_updates(batch)
        if not parquet_exists(spark, table_path):
            write_buckets(updates.withColumn("bucket", member_bucket("customer_id", buckets)), table_path)
            return
        updates = updates.persist()
        touched = updates.select(member_bucket("customer_id", buckets).alias("bucket")).distinct()
        stored = spark.read.parquet(table_path).join(F.broadcast(touched), "bucket", "left_semi")
        merged = _last_balances(stored.select(*updates.columns).unionByName(updates))
        write_buckets(merged.withColumn("bucket", member_bucket("customer_id", buckets)), table_path)
        updates.unpersist()
    return handle


def start_balance_stream(ledger_stream: DataFrame, checkpoint: str, table_path: str, buckets: int = 64,
                         trigger_available_now: bool = True):
    writer = (ledger_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(balance_sink(table_path, buckets)))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def member_balances(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*BALANCE_COLUMNS)
