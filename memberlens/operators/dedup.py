"""De-duplication of stored rows.

Receipt lines can be re-sent in a later file (same business columns, later
``loaded_at``) or repeated exactly; the current line is the earliest load.
Ledger rows repeating a ``point_id`` are whole-row copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.keyed import split_by_repeats


def current_lines(lines: DataFrame, columns=None) -> DataFrame:
    """One row per ``transaction_id``, from its rows with the earliest ``loaded_at``, then smallest ``source_file``.

    Where these rows differ (a value lost in one copy, say) each column takes its
    smallest non-null value, so jobs that read different columns still agree on
    every line.  ``columns`` names the columns the caller needs; only those, the
    key and the load columns are read and shuffled.

    One exchange on ``transaction_id`` serves the rank and the aggregate; Spark
    puts a partial per-key limit before it, which drops later copies early.
    """
    load = ["transaction_id", "loaded_at", "source_file"]
    wanted = list(lines.columns) if columns is None else list(dict.fromkeys([*load, *columns]))
    first = Window.partitionBy("transaction_id").orderBy(F.col("loaded_at").asc_nulls_last(),
                                                         F.col("source_file").asc_nulls_last())
    return (lines.select(*wanted).withColumn("_line_rank", F.rank().over(first))
            .filter(F.col("_line_rank") == 1)
            .groupBy("transaction_id").agg(*[F.min(c).alias(c) for c in wanted if c != "transaction_id"])
            .select(*wanted))


def settle_copies(lines: DataFrame) -> DataFrame:
    """The rows of :func:`current_lines` for whole lines of which few have copies.

    Only lines that may have copies are shuffled and sorted; the others pass as they are
    read, so a task's memory does not grow with the table.
    """
    single, rest = split_by_repeats(lines, "transaction_id")
    return single.unionByName(current_lines(rest))


def distinct_ledger(ledger: DataFrame, *columns: str) -> DataFrame:
    """The posted ledger with repeated ``point_id`` rows counted once; with ``columns``, only these and ``point_id``.

    Rows sharing a ``point_id`` are whole copies, so ``distinct`` over the columns a
    job needs is exact, and only they are read and shuffled.
    """
    return (ledger.select(*dict.fromkeys(["point_id", *columns])) if columns else ledger).distinct()
