"""Reproducible sampling.

``DataFrame.sample`` gives neither an exact size nor weights.  Both samplers
here derive everything from a hash of (seed, key), so the same seed picks the
same rows on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.sequence import running_total, with_sequence


def sample_exact(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows without replacement, all equally likely.

    Each key gets a pseudo-random rank from ``xxhash64(seed, key)``; the ``n``
    smallest win.  ``orderBy(...).limit(n)`` plans as a top-k that keeps ``n``
    rows per task, so the sample size, not the table, bounds the memory.
    """
    score = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.select(key).distinct().orderBy(score, F.col(key)).limit(int(n))


def sample_weighted(df: DataFrame, key: str, weight: str, n: int, seed: int,
                    scale: int = 10) -> DataFrame:
    """``n`` draws with replacement, each member drawn in proportion to ``weight``.

    Weights become integers (``weight * scale``), members are laid out on a line
    by a gapless running total, and draw ``i`` lands at the point
    ``hash(seed, i) mod total``.  Each draw is matched to the member whose
    interval holds its point by an equi-join on an interval bucket plus an
    interval test; a member interval spanning several buckets is exploded
    into each, so every draw matches exactly one member.
    """
    spark = df.sparkSession
    w = (df.select(key, F.floor(F.col(weight) * scale).cast("long").alias("_w"))
         .filter(F.col("_w") > 0))
    laid = running_total(with_sequence(w, [F.xxhash64(F.lit(int(seed)), F.col(key)), F.col(key)], "_seq"),
                          "_seq", "_w")
    # One scalar: the length of the weight line.
    total = laid.agg(F.max("_hi")).first()[0] or 0
    if total <= 0 or n <= 0:
        return spark.createDataFrame([], f"draw bigint, {key} string")
    width = max(1, -(-total // int(n)))
    members = laid.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / width).cast("long"),
                                        F.floor((F.col("_hi") - 1) / width).cast("long"))))
    draws = spark.range(1, int(n) + 1).withColumnRenamed("id", "draw")
    draws = draws.withColumn("_pt", F.pmod(F.xxhash64(F.lit(int(seed)), F.col("draw")), F.lit(total)))
    draws = draws.withColumn("_bucket", F.floor(F.col("_pt") / width).cast("long"))
    matched = draws.join(members.select(key, "_lo", "_hi", "_bucket"), "_bucket")
    return (matched.filter((F.col("_pt") >= F.col("_lo")) & (F.col("_pt") < F.col("_hi")))
            .select(F.col("draw").cast("long"), key))
