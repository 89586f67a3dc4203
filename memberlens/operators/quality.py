"""Key checks the warehouse declares but never enforces: duplicates, orphans, counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.keyed import rows_with_keys


def table_row_counts(tables: dict) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, repeats counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys that are null or stored more than once, with row and distinct-row counts.

    Rows are counted per key first, which reads the key column only; whole rows are
    compared, and shuffled, just for the keys that are null or repeated.
    """
    counts = (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
              .filter(F.col(key).isNull() | (F.col("row_count") > 1))
              .withColumnRenamed(key, "_key"))
    suspect = rows_with_keys(df, counts.select(F.col("_key").alias(key)), key).distinct()
    distinct_rows = suspect.groupBy(F.col(key).alias("_same")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (counts.join(distinct_rows, F.col("_key").eqNullSafe(F.col("_same")))
            .select(F.lit(table_name).alias("table_name"), F.col("_key").cast("string").alias("key_value"),
                    F.col("row_count").cast("long"), F.col("distinct_rows").cast("long")))


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                relation: str) -> DataFrame:
    """Distinct non-null child values with no equal parent value, with their child row count.

    The child side is pre-aggregated per value before the anti join, so the
    join moves one row per distinct value.
    """
    counts = (child.filter(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_key).alias("key_value")).filter(F.col("key_value").isNotNull())
    return (counts.join(parents, "key_value", "left_anti")
            .select(F.lit(relation).alias("relation"), "key_value", F.col("child_rows").cast("long")))
