"""Loading staged files into the typed tables: the full setup and the restartable incremental load.

The incremental load keeps a small log of processed stagings (one row per
``(file_path, staged_at)``) in a state folder.  Everything is appended, never
replaced: typed rows and rejects go into a partition named after the attempt
that wrote them, and the log rows -- written only after the data -- commit that
attempt.  Readers keep committed attempts only, so a load
stopped at any point and started again neither loses nor doubles a staging.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.operators.quality import table_row_counts
from memberlens.sources.staging import ROUTES, parse_lines, route, staged_table_lines
from memberlens.sources.tables import replace_table
from memberlens.schemas import TABLE_FIELDS, struct_type
from memberlens.session import checkpoint_dir, parquet_exists

TABLES = tuple(name for name, _ in ROUTES)


def setup_tables(spark: SparkSession, landing: DataFrame, out_dir: str) -> DataFrame:
    """Replace the three typed tables from the latest stagings and report their row counts.

    Members are written before the tables that refer to them; rejects go to
    ``quarantine`` with their raw line.
    """
    written, rejects = {}, []
    checkpoint_dir(spark)
    for table in TABLES:
        # Parse once; accepted rows and rejects are both cut from the same result.
        parsed = parse_lines(staged_table_lines(landing, table), table).checkpoint(eager=True)
        written[table] = replace_table(parsed.filter(F.col("reason").isNull()), os.path.join(out_dir, table),
                                       TABLE_FIELDS[table])
        rejects.append(parsed.filter(F.col("reason").isNotNull())
                       .select("file_path", "line_no", F.lit(table).alias("table_name"), "reason", "line"))
    reduce(DataFrame.unionByName, rejects).write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    return table_row_counts(written)


# ---------------------------------------------------------------- incremental load

def staging_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per routed staging: its table, line count and two content sums.

    The sums of two independent 31/32-bit hashes of ``(line_no, line)``
    identify a staging's exact content without gathering its lines in one
    place, and cannot overflow a long below 2^31 lines.
    """
    routed = lines.withColumn("table_name", route(F.col("file_path"))).filter(F.col("table_name").isNotNull())
    return (routed.groupBy("file_path", "staged_at", "table_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(F.pmod(F.xxhash64("line_no", "line"), F.lit(2147483647))).alias("fp_a"),
                 F.sum(F.hash("line_no", "line").cast("long")).alias("fp_b")))


def _read_log(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = os.path.join(state_dir, "log")
    if not parquet_exists(spark, path):
        return None
    return spark.read.parquet(path)


def _staging_key():
    return F.sha2(F.concat_ws("|", F.col("file_path"), F.col("staged_at").cast("string")), 256)


def process_stagings(spark: SparkSession, lines: DataFrame, state_dir: str, part: str | None = None) -> None:
    """Load the lines of ``lines`` that were not loaded before.

    Without ``part``, ``lines`` holds whole stagings, and those in the log are passed
    over.  A stream gives each of its batches a name of its own as ``part``: a batch
    may hold any lines of any staging, and is passed over if its name is in the log.
    Whether a staging repeats an earlier one is decided when the tables are read
    (:func:`stagings`), as only then all its lines are known.
    """
    log = _read_log(spark, state_dir)
    found = staging_fingerprints(lines)
    if log is not None and part is None:
        found = found.join(log.select("file_path", "staged_at"), ["file_path", "staged_at"], "left_anti")
    elif log is not None and not log.where(F.col("part") == part).isEmpty():
        return
    checkpoint_dir(spark)
    attempt = uuid.uuid4().hex
    batch = found.checkpoint(eager=True)
    if batch.isEmpty():
        return
    if log is not None and part is None:
        # One row per staged file: sent to the tasks, as a shuffle would put all lines of a file into one of them.
        lines = lines.join(F.broadcast(batch.select("file_path", "staged_at")), ["file_path", "staged_at"], "left_semi")
    staged = {row.table_name for row in batch.select("table_name").distinct().collect()}
    counts = []
    for table in (t for t in TABLES if t in staged):
        parsed = (parse_lines(lines.where(route(F.col("file_path")) == table), table).withColumn("staging", _staging_key())
                  .withColumn("attempt", F.lit(attempt)).checkpoint(eager=True))
        cols = [f.name for f in TABLE_FIELDS[table]]
        (parsed.filter(F.col("reason").isNull()).select(*cols, "staging", "attempt")
         .write.mode("append").partitionBy("attempt").parquet(os.path.join(state_dir, "tables", table)))
        (parsed.filter(F.col("reason").isNotNull())
         .select("file_path", "staged_at", "line_no", "reason", "line", "staging", "attempt")
         .write.mode("append").partitionBy("attempt").parquet(os.path.join(state_dir, "quarantine", table)))
        counts.append(parsed.groupBy("file_path", "staged_at")
                      .agg(F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                           F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")))
    per = reduce(DataFrame.unionByName, counts)
    (batch.join(per, ["file_path", "staged_at"], "left")
     .select("file_path", "staged_at", "table_name", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
             F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"), "line_count", "fp_a", "fp_b",
             _staging_key().alias("staging"), F.lit(attempt).alias("attempt"), F.lit(part).cast("string").alias("part"))
     .write.mode("append").parquet(os.path.join(state_dir, "log")))


LOG_SCHEMA = ("file_path string, staged_at timestamp, table_name string, rows_loaded bigint, rows_rejected bigint, "
              "line_count bigint, fp_a bigint, fp_b bigint, staging string, attempt string, part string")


def stagings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every staging seen so far with its status and row counts.

    The lines of a staging may have come in several parts, whose counts and content
    sums add up.  It is skipped if an earlier staging of its path had the same lines.
    """
    log = _read_log(spark, state_dir)
    if log is None:
        log = spark.createDataFrame([], LOG_SCHEMA)
    whole = (log.groupBy("file_path", "staged_at", "table_name", "staging")
             .agg(*[F.sum(c).cast("long").alias(c) for c in ("rows_loaded", "rows_rejected", "line_count", "fp_a", "fp_b")]))
    same = Window.partitionBy("file_path", "line_count", "fp_a", "fp_b")
    repeated = F.col("staged_at") > F.min("staged_at").over(same)
    marked = whole.withColumn("status", F.when(repeated, "skipped").otherwise("loaded"))
    return marked.select("file_path", "staged_at", "table_name", "staging", "status", *[
        F.when(F.col("status") == "loaded", F.col(c)).otherwise(0).cast("long").alias(c) for c in ("rows_loaded", "rows_rejected")])


def load_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every processed staging: path, time, status and row counts."""
    return stagings(spark, state_dir).select("file_path", "staged_at", "status", "rows_loaded", "rows_rejected")


def loaded_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The typed rows loaded so far for ``table``: those of logged attempts and of stagings that repeat no earlier one."""
    log = _read_log(spark, state_dir)
    if log is None:
        return spark.createDataFrame([], struct_type(TABLE_FIELDS[table]))
    path = os.path.join(state_dir, "tables", table)
    if not parquet_exists(spark, path):
        return spark.createDataFrame([], struct_type(TABLE_FIELDS[table]))
    loaded = stagings(spark, state_dir).where("status = 'loaded'").select("staging")
    return (spark.read.parquet(path)
            .join(log.select("attempt").distinct(), "attempt", "left_semi")
            .join(loaded, "staging", "left_semi")
            .select(*[f.name for f in TABLE_FIELDS[table]]))


def load_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows loaded and rejected per table over all loaded stagings (all three tables listed)."""
    names = spark.createDataFrame([(t,) for t in TABLES], "table_name string")
    sums = stagings(spark, state_dir).groupBy("table_name").agg(
        F.sum("rows_loaded").alias("rows_loaded"), F.sum("rows_rejected").alias("rows_rejected"))
    return names.join(sums, "table_name", "left").select(
        "table_name", F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"))
