"""Reading the stored Parquet tables of the loyalty programme."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOYALTY_TABLES = (
    "members", "pos_lines", "point_ledger", "line_returns", "partners", "campaigns",
    "landing_lines", "members_history",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).members``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LOYALTY_TABLES:
            raise AttributeError(name)
        return self.get(name)

    def register_views(self, names=("members", "pos_lines", "point_ledger")) -> None:
        """Expose tables as temporary views under their own names."""
        for name in names:
            self.get(name).createOrReplaceTempView(name)


# Values of columns a loaded frame may lack (the rest default to null).
COLUMN_DEFAULTS = {"quantity": 1, "points_earned": 0, "points_used": 0}


def conform(df: DataFrame, fields) -> DataFrame:
    """``df`` in the declared column order and types; absent columns take their default."""
    from pyspark.sql import functions as F

    from memberlens.schemas import SPARK_TYPES

    cols = []
    for f in fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(SPARK_TYPES[f.kind]).alias(f.name))
        else:
            cols.append(F.lit(COLUMN_DEFAULTS.get(f.name)).cast(SPARK_TYPES[f.kind]).alias(f.name))
    return df.select(*cols)


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest version of the table at ``path``; 0 if there is none."""
    from memberlens.session import parquet_exists

    if not parquet_exists(spark, path):
        return 0
    return spark.read.parquet(path).select("version").agg({"version": "max"}).first()[0] or 0


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by :func:`replace_table`."""
    return spark.read.parquet(os.path.join(path, f"version={newest_version(spark, path)}"))


def replace_table(df: DataFrame, path: str, fields) -> DataFrame:
    """Write ``df`` (conformed to ``fields``) as the new version of the typed table at ``path`` and return it as stored.

    Readers take the newest version (:func:`read_newest`); older ones stay as they are, so nothing is deleted.
    """
    spark = df.sparkSession
    target = os.path.join(path, f"version={newest_version(spark, path) + 1}")
    conform(df, fields).write.parquet(target)
    return spark.read.parquet(target)
