"""How a chain of filters shares out its removals, for every order of the filters.

What a filter removes depends on which ones ran before it.  A document matters only
by the set of filters that it fails (its mask), so documents are counted by mask
first.  All orders of the filters stand in lexicographic sequence, each with its
(Lehmer) rank.  The orders in which a mask's documents go at a given step then form
a few runs of neighbouring ranks, as they share their first filters: the counts are
added where a run begins and taken off where it ends, and one running sum over the
ranks gives every order's removals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.columns import let
from memberlens.session import output_dir

# What is counted for each mask: all documents, good ones and toxic ones.
COUNTS = ("documents", "good", "toxic")


def failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: A few words, B repetitive, C capitals, D symbols.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 3 % of
    the characters are capitals A-Z.  D: a character of ``#$%&*|``.  Words are runs
    without ASCII white space.
    """
    def of_words(words: Column) -> Column:
        few = F.size(words) < 200
        repetitive = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
        return few.cast("int") + 2 * repetitive.cast("int")

    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    capitals = 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text)
    return let(words, of_words) + 4 * capitals.cast("int") + 8 * text.rlike(r"[#$%&*|]").cast("int")


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language (``part``; null as empty) and failed filters (``mask``), with good and toxic ones.

    Bit 4 is filter E: the text is that of a document with a smaller doc_id, whatever
    its language.  Rows without doc_id are no copies and have none.  Null text is
    empty.  A document is good or toxic if any of its labels says so.

    Copies are counted per text and part before they meet, so that a text repeated
    very often costs no more than others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failures(text).alias("mask"),
                            F.unhex(F.sha2(text, 256)).alias("content"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    by_id = (rows.join(known, "doc_id", "left").withColumn("documents", F.lit(1)).na.fill(0, ["good", "toxic"])
             .groupBy("content", "mask", "part", "doc_id").agg(*sums))

    numbered = F.col("doc_id").isNotNull()
    smallest = F.min(F.when(numbered, F.struct("doc_id", *COUNTS))).alias("first")
    alone = [F.sum(F.when(~numbered, F.col(c)).otherwise(0)).alias(f"{c}_alone") for c in COUNTS]
    texts = (by_id.groupBy("content", "mask", "part").agg(*sums, *alone, smallest)
             .withColumn("original", F.min("first.doc_id").over(Window.partitionBy("content"))))
    is_original = F.coalesce(F.col("first.doc_id") == F.col("original"), F.lit(False))
    passing = {c: F.col(f"{c}_alone") + F.when(is_original, F.col(f"first.{c}")).otherwise(0) for c in COUNTS}
    both = F.array(F.struct("mask", *[passing[c].alias(c) for c in COUNTS]),
                   F.struct((F.col("mask") + 16).alias("mask"), *[(F.col(c) - passing[c]).alias(c) for c in COUNTS]))
    return (texts.select("part", F.explode(both).alias("of")).select("part", "of.*")
            .groupBy("part", "mask").agg(*sums).where("documents > 0"))


def removal_runs(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """mask, step, first rank and the rank after the last: where a mask's documents are removed at a step."""
    def walk(mask: int, left: tuple[int, ...], first: int) -> Iterator[tuple[int, int, int, int]]:
        span = factorial(len(left) - 1)
        for place, chosen in enumerate(left):
            low = first + place * span
            if mask >> chosen & 1:
                yield mask, filters - len(left) + 1, low, low + span
            else:
                yield from walk(mask, left[:place] + left[place + 1:], low)

    for mask in range(1, 1 << filters):
        yield from walk(mask, tuple(range(filters)), 0)


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """Every part's removals for every order of ``filters`` and step, from counts by part and mask.

    ``filters`` has a letter for each bit of the masks, in alphabetical order.  Columns:
    part, filter_order, step; documents kept after the step and removed by it;
    redundant ones (failing its filter but gone already); unique_fails (failing no
    other filter); good_lost and toxic_lost among the removed; and shapley, the
    removals of the step's filter summed over all orders, whatever its step.
    """
    spark, count = masks.sparkSession, len(filters)
    path = f"{output_dir(spark, 'filter-audit')}/masks"
    masks.write.parquet(path)
    masks = spark.read.parquet(path)

    # At most 2 ** filters times the number of orders, whatever the data.
    runs = F.broadcast(spark.createDataFrame(list(removal_runs(count)), "mask int, step int, low int, high int"))
    ends = F.array(F.struct(F.col("low").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("high").alias("rank"), F.lit(-1).alias("sign")))
    changes = (masks.join(runs, "mask").select("part", "step", *COUNTS, F.explode(ends).alias("end"))
               .select("part", "step", "end.rank", *[(F.col(c) * F.col("end.sign")).alias(c) for c in COUNTS]))
    orders = ["".join(p) for p in permutations(filters)]
    none = (masks.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("step"))
            .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).alias(c) for c in COUNTS]))
    upto = Window.partitionBy("part", "step").orderBy("rank")
    removed = (changes.union(none).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
               .select("part", "step", "rank", *[F.sum(c).over(upto).alias(c) for c in COUNTS]).where(F.col("rank") < len(orders))
               .withColumn("filter_order", F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1))
               .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))

    bits = F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(1 << bit).alias("bit")) for bit, name in enumerate(filters)])
    failing = F.when(F.col("mask").bitwiseAND(F.col("of.bit")) != 0, F.col("documents")).otherwise(0)
    only = F.when(F.col("mask") == F.col("of.bit"), F.col("documents")).otherwise(0)
    totals = (masks.select("part", "mask", "documents", F.explode(bits).alias("of")).groupBy("part", "of.filter")
              .agg(F.sum("documents").alias("all"), F.sum(failing).alias("failing"), F.sum(only).alias("unique_fails")))
    steps = Window.partitionBy("part", "filter_order").orderBy("step")
    return removed.join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("all") - F.sum("documents").over(steps)).alias("kept"), F.col("documents").alias("removed"),
        (F.col("failing") - F.col("documents")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"))
