"""Spark session helpers.

Cluster settings always win: these helpers only fill in values that are unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings applied when the session does not define them already.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "memberlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session; what the cluster or a running session sets stays as it is."""
    from pyspark import SparkConf

    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    running = SparkSession.getActiveSession()
    if running:
        stated = running.sparkContext.getConf()
        for key, value in conf.items():
            if not stated.contains(key) and running.conf.isModifiable(key):
                running.conf.set(key, value)
        return running
    builder, stated = SparkSession.builder.appName(app_name), SparkConf()
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        if not stated.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session; when only the SQL conf carries it the
    SparkContext is pointed at it.  Where it is unset, a folder in the warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        # Unset: use the warehouse, which is shared wherever tables are.
        named = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


# Folders this process created for job output; only inside them may a write replace data.
_OWN_DIRS: set = set()


def _norm(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def owns(path: str) -> bool:
    """True when ``path`` lies inside a folder this process created with :func:`output_dir`."""
    p = _norm(path).rstrip("/")
    return any(p == d or p.startswith(d + "/") for d in _OWN_DIRS)


def write_mode(path: str) -> str:
    """``overwrite`` inside folders made in this run, otherwise ``errorifexists``.

    Data at a path handed in by a caller is never removed: writing there fails
    if something already exists.
    """
    return "overwrite" if owns(path) else "errorifexists"


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's exported files.

    ``spark.memberlens.outputDir`` names the base folder; otherwise the files go
    under the shared checkpoint folder.  Each call returns a new sub-folder so
    runs never overwrite each other.
    """
    base = spark.conf.get("spark.memberlens.outputDir", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "memberlens-output")
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    _OWN_DIRS.add(_norm(path).rstrip("/"))
    return path


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table, on any file system Spark can reach."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
