"""Connected components of a link table, by rounds of joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node known to it, then the node itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             .where("a != b").distinct())
    down = large.groupBy("a").agg(F.min("b").alias("least"))
    return (large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(down.select("a", F.col("least").alias("b"))).where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b; any comparable type) its component: node, component (its smallest node).

    Alternates linking larger neighbours and the node itself to the smallest node
    in reach until nothing changes, which takes few rounds also for long chains.
    Each round is checkpointed to the shared folder, so a lost executor costs one
    round at most.
    """
    checkpoint_dir(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state, now = new, _stars(now).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
