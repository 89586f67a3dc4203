"""As-of join: each event meets the version of its key that held at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, columns: list[str]) -> DataFrame:
    """``events`` with ``columns`` of the latest row of ``versions`` whose ``since`` is on or before ``at``.

    Events before their key's first version get nulls; a null inside a version is
    kept and no earlier version is used instead.  Events and versions pass one window
    in order of time, so no event meets more than one version.  A task holds the
    events of a key: sum up a key's events per day first if it can have very many.
    """
    rows = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_event")).unionByName(
        versions.where(F.col(key).isNotNull()).select(
            F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*columns).alias("_version")), allowMissingColumns=True)
    before = (Window.partitionBy("_key").orderBy("_at", F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_version", F.last("_version", ignorenulls=True).over(before)).where("_event is not null")
            .select("_event.*", "_version.*"))
