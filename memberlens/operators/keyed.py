"""Finding the few rows of a large table that have given or repeated keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that keys are marked in, 64 to a word: at most 524,288 words are sent to the tasks, whatever the number of keys.
MARKS = 1 << 25


def _mark(code: Column) -> tuple[Column, Column]:
    """The word and, within it, the bit of a key's hash."""
    word = F.shiftright(code.bitwiseAND(F.lit(MARKS - 1)), 6)
    return word, F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))


def _marks(codes: DataFrame, code: Column) -> DataFrame:
    """A row for each word in which a hash of ``codes`` has its bit."""
    word, bit = _mark(code)
    return codes.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_marks"))


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``keys``; a null key matches null.

    Rows whose hash no key has are dropped where they are read, so that only the others,
    few if the keys are few, are shuffled for the exact comparison.
    """
    word, bit = _mark(F.xxhash64(key))
    marks = _marks(keys, F.xxhash64(key))
    likely = (rows.withColumn("_word", word).withColumn("_bit", bit).join(F.broadcast(marks), "_word")
              .where(F.col("_marks").bitwiseAND(F.col("_bit")) != 0).select(*rows.columns))
    # An inner join, as Spark would move a semi join to before the marks.
    wanted = keys.select(F.col(key).alias("_wanted")).distinct()
    return likely.join(wanted, F.col(key).eqNullSafe(F.col("_wanted"))).drop("_wanted")


def split_by_repeats(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: some whose ``key`` no other row has, and the rest.

    The rest holds all rows of every repeated key (null is a key like others) and, by chance,
    a few of keys that occur once.  Only hashes of keys are shuffled, not the rows.
    """
    repeated = rows.groupBy(F.xxhash64(key).alias("_code")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    word, bit = _mark(F.xxhash64(key))
    marked = (rows.withColumn("_word", word).withColumn("_bit", bit)
              .join(F.broadcast(_marks(repeated, F.col("_code"))), "_word", "left"))
    may_repeat = F.coalesce(F.col("_marks"), F.lit(0)).bitwiseAND(F.col("_bit")) != 0
    return marked.where(~may_repeat).select(*rows.columns), marked.where(may_repeat).select(*rows.columns)
