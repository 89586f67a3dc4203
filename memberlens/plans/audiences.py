"""The members that each filter choice reaches, stored as bitmaps.

Members are numbered once.  A choice (a value of a list column) has one bitmap for
every 32,768 members that it reaches any of, so counting a choice within a segment, or
building a segment from choices, reads neither lines nor ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions import filters as flt
from memberlens.operators.sequence import with_sequence
from memberlens.plans.facets import CATALOGUE
from memberlens.plans.segments import KEY, SegmentFilters

CHOICE = ["table_name", "column_name", "value"]
EMPTY = bytearray(4096)


def _choices(table: DataFrame, name: str, columns) -> DataFrame:
    """Each member's distinct non-null values in the list columns of a table, read in one scan."""
    held = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (table.select(KEY, F.explode(held).alias("choice")).where("choice.value is not null").distinct()
            .select(F.lit(name).alias("table_name"), "choice.*", KEY))


def _bitmaps(numbered: DataFrame, *by: str) -> DataFrame:
    """One bitmap of members per bucket of numbers and ``by``; rows without a number give an empty one without bucket.

    Rows are dealt out by bucket first, so that a task fills few bitmaps well instead of many sparsely.
    """
    return (numbered.withColumn("bucket", F.bitmap_bucket_number("number")).repartition("bucket", *by[1:])
            .groupBy(*by, "bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")))


def store_audiences(tables: dict[str, DataFrame], path: str, catalogue: dict = CATALOGUE) -> None:
    """Number the members of ``tables`` and store every choice's bitmaps, both in new folders under ``path``."""
    spark = tables["members"].sparkSession
    with_sequence(tables["members"].select(KEY).distinct(), [KEY], "number").write.parquet(f"{path}/numbers")
    held = reduce(DataFrame.union, [_choices(tables[name], name, listed.lists) for name, listed in catalogue.items()])
    _bitmaps(held.join(spark.read.parquet(f"{path}/numbers"), KEY, "left"), *CHOICE).write.parquet(f"{path}/choices")


def audience_sizes(spark: SparkSession, path: str, segment: DataFrame) -> DataFrame:
    """Members that each stored choice reaches, in total and within ``segment`` (distinct customer_id)."""
    within = _bitmaps(segment.join(spark.read.parquet(f"{path}/numbers"), KEY)).withColumnRenamed("members", "segment")
    sides = F.array("members", F.coalesce("segment", F.lit(EMPTY)))
    return (spark.read.parquet(f"{path}/choices").join(within, "bucket", "left")
            .select(*CHOICE, "bucket", F.bitmap_count("members").alias("reached"), F.explode(sides).alias("side"))
            .groupBy(*CHOICE, "bucket").agg(F.first("reached").alias("reached"), F.bitmap_count(F.bitmap_and_agg("side")).alias("both"))
            .groupBy(*CHOICE).agg(F.sum("reached").alias("members_reached"), F.sum("both").alias("in_segment")))


def stored_segment(spark: SparkSession, path: str, filters: SegmentFilters) -> DataFrame:
    """The members that pass list filters, from the stored bitmaps alone: customer_id.

    Bitmaps do not tell whether two values stood on the same row, so lines and ledger take
    one filter each.
    """
    wanted = []
    for name, of_table in (("members", filters.members), ("pos_lines", filters.lines), ("point_ledger", filters.ledger)):
        entered = flt.active(of_table)
        if any(f.kind != "list" for f in entered) or (name != "members" and len(entered) > 1):
            raise ValueError(f"{name}: stored audiences answer list filters only, and one at a time for lines and ledger")
        wanted += [(name, f.column, [str(v) for v in f.values]) for f in entered]
    numbers = spark.read.parquet(f"{path}/numbers")
    if not wanted:
        return numbers.select(KEY)
    choices = spark.read.parquet(f"{path}/choices")
    any_value = [choices.where((F.col("table_name") == name) & (F.col("column_name") == column) & F.col("value").isin(values))
                 .groupBy("bucket").agg(F.bitmap_or_agg("members").alias("members")) for name, column, values in wanted]
    every_filter = (reduce(DataFrame.union, any_value).groupBy("bucket")
                    .agg(F.bitmap_and_agg("members").alias("members"), F.count("*").alias("filters")).where(F.col("filters") == len(wanted)))
    position = F.bitmap_bit_position("number").cast("int")
    octet = F.conv(F.hex(F.substring("members", F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (numbers.withColumn("bucket", F.bitmap_bucket_number("number")).join(every_filter, "bucket")
            .where(F.getbit(octet, position.bitwiseAND(F.lit(7))) == 1).select(KEY))


FILTER_VALUE_AUDIENCES_SQL = "WITH held AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, customer_id FROM {name} WHERE {c} IS NOT NULL"
    for name, listed in CATALOGUE.items() for c in listed.lists) + """),
segment AS (
  SELECT DISTINCT customer_id FROM members WHERE membership_rank IN ('gold', 'silver') AND age BETWEEN 30 AND 59
    AND customer_id IN (SELECT customer_id FROM pos_lines WHERE channel_type = 'online' AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
    AND customer_id IN (SELECT customer_id FROM point_ledger WHERE event_type = 'redeem'))
SELECT table_name, column_name, value, count(DISTINCT m.customer_id) AS members_reached, count(DISTINCT s.customer_id) AS in_segment
FROM held h LEFT JOIN members m USING (customer_id) LEFT JOIN segment s ON s.customer_id = h.customer_id GROUP BY 1, 2, 3"""
