"""Gapless sequence numbers in a global order.

``monotonically_increasing_id`` has gaps and a window without a partition
moves every row to one task.  Instead the rows are range-partitioned and
sorted once, the sorted result is checkpointed to the shared checkpoint folder
(so a lost executor cannot re-sample different range bounds), each row's
position inside its partition is read off ``monotonically_increasing_id``, and
the small table of per-partition counts -- one row per partition, so its size
is bounded by the partition count -- is turned into offsets and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir


def with_sequence(df: DataFrame, order: list, out: str = "seq") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (which should be total)."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_off"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + local_index + F.lit(1))
            .drop("_pid", "_mid", "_off"))


def format_id(prefix: str, seq_col: str, width: int = 8):
    """``prefix`` followed by the number zero-padded to at least ``width`` digits."""
    return F.format_string(f"{prefix}%0{width}d", F.col(seq_col))


def running_total(df: DataFrame, seq: str, weight: str, block_size: int = 1 << 16) -> DataFrame:
    """Add ``_lo``/``_hi``: the running total of ``weight`` before and after each row in ``seq`` order.

    ``seq`` must be a gapless 1-based sequence (see :func:`with_sequence`).
    Rows are grouped into blocks of consecutive numbers; the block sums (one
    row per ``block_size`` rows) give each block's offset and a window inside
    each block gives the rest, so no step holds all rows in one task.
    """
    blocked = df.withColumn("_blk", F.floor((F.col(seq) - 1) / block_size))
    sums = blocked.groupBy("_blk").agg(F.sum(weight).alias("_bs"))
    upto = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offs = sums.select("_blk", F.coalesce(F.sum("_bs").over(upto), F.lit(0)).alias("_boff"))
    inner = Window.partitionBy("_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (blocked.join(F.broadcast(offs), "_blk")
           .withColumn("_hi", F.col("_boff") + F.sum(weight).over(inner)))
    return out.withColumn("_lo", F.col("_hi") - F.col(weight)).drop("_blk", "_boff")
