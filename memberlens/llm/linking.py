"""From texts that share bands to classes of similar texts, comparing few pairs.

A band is any value that similar texts are likely or certain to share; ``members``
tables have a row for each text (``digest``) of a band that several texts share, and
``size``, their number.  ``sets`` tables have the elements that a text is compared by.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.operators.components import components

Store = Callable[[DataFrame, str], DataFrame]
# An element of up to this many texts is rare: it names the pairs of its texts one by one.
RARE = 16
# Up to this many digests (about 50 MB) are sent to every task; beyond it both sides are shuffled.
MOST_BROADCAST = 2_000_000


def store_in(folder: str) -> Store:
    """A function that writes a table into ``folder`` and reads it back, so that no later step computes it again."""
    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return table.sparkSession.read.parquet(f"{folder}/{name}")

    return stored


def once(sketched: pd.DataFrame, seen: set[int]) -> pd.DataFrame:
    """``sketched`` without the bands of texts whose digest is in ``seen``, where all its digests are put."""
    repeated = []
    for digest in sketched["digest"]:
        repeated.append(digest in seen)
        seen.add(digest)
    return sketched.assign(bands=sketched["bands"].mask(repeated, None))


def shared_bands(texts: DataFrame, stored: Store) -> DataFrame:
    """The ``members`` of ``texts`` (digest, bands); a text may occur repeatedly."""
    banded = texts.select("digest", F.explode("bands").alias("band"))
    frequent = banded.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1").select("band")
    several = stored(banded.join(frequent, "band", "left_semi").distinct(), "banded")
    sizes = several.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return stored(several.join(sizes, "band"), "members")


def involved(texts: DataFrame, members: DataFrame, stored: Store) -> DataFrame:
    """The ``sets`` (digest, elements) of those ``texts`` that share a band; texts without elements are left out."""
    wanted = stored(members.select("digest").distinct(), "involved")
    small = wanted.count() <= MOST_BROADCAST
    return stored(texts.join(F.broadcast(wanted) if small else wanted, "digest", "left_semi")
                  .groupBy("digest").agg(F.min("elements").alias("elements")), "sets")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the Jaccard similarity of their sets."""
    left = sets.select(F.col("digest").alias("a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("digest").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", (common / (F.size("of_a") + F.size("of_b") - common)).alias("similarity")))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _candidates(undecided: DataFrame, sets: DataFrame, least: float, stored: Store) -> DataFrame:
    """Pairs (a, b) of different classes in ``undecided`` (band, digest, class) that may be similar enough.

    No similar pair of a band is missing.  What two texts share is at most their
    common elements and the rare ones that both hold.  Pairs with rare elements in
    common are found by these; for other pairs the common ones must suffice,
    which few texts outside a band's largest class can meet.
    """
    def could_link(shared: str, sizes: str) -> str:
        return f"({shared}) * {(1 + least) / least} + 1e-6 >= {sizes}"

    texts = undecided.select("digest", "class").distinct().join(sets, "digest")
    held = texts.select("digest", F.explode("elements").alias("element"))
    few = held.groupBy("element").agg(F.count("*").alias("texts")).where(F.col("texts") <= RARE)
    rare = stored(held.join(few, "element"), "rare")
    counts = rare.groupBy("digest").agg(F.count("*").alias("rare"), F.count_if(F.col("texts") == 1).alias("single"))
    sized = stored(
        texts.select("digest", "class", F.size("elements").alias("size")).join(counts, "digest", "left").na.fill(0)
        .where(f"size - single >= {least} * size - 1e-6")  # the others hold too much that no other text has
        .select("digest", "class", "size", (F.col("size") - F.col("rare")).alias("common")), "sized")

    text = F.struct("digest", "class", "size", "common")
    holders = (rare.where("texts > 1").join(sized, "digest").groupBy("element").agg(F.sort_array(F.collect_list(text)).alias("texts"))
               .where(F.size("texts") > 1).groupBy("texts").agg(F.count("*").alias("elements")))
    by_rare = (holders.select("texts", "elements", F.explode("texts").alias("x")).select("x", "elements", F.explode("texts").alias("y"))
               .where("x.digest < y.digest and x.class != y.class").groupBy("x", "y").agg(F.sum("elements").alias("both"))
               .where(could_link("both + least(x.common, y.common)", "x.size + y.size"))
               .select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")))

    able = undecided.select("band", "digest").join(sized.where(could_link("common", f"{1 + least} * size")), "digest")
    bands = (able.groupBy("band", "class").agg(F.count("*").alias("texts"), F.min("size").alias("least"))
             .groupBy("band").agg(F.max(F.struct("texts", "class"))["class"].alias("largest"), F.min("least").alias("least")))
    outside = (able.join(bands, "band").where("class != largest").where(could_link("common", "size + least"))
               .select("band", text.alias("x")))
    by_common = (outside.join(able.select("band", text.alias("y")), "band")
                 .where("x.class != y.class").where(could_link("least(x.common, y.common)", "x.size + y.size"))
                 .select(*_pair("x.digest", "y.digest")))
    return by_rare.union(by_common).distinct()


def classes(members: DataFrame, sets: DataFrame, least: float, stored: Store) -> DataFrame:
    """The class (``component``) of every text (``node``) that is linked with another one.

    Two texts of a band are linked if their similarity is at least ``least``; links
    join them directly or through others.

    Each text is first compared with one other, the one of its bands that shares most
    bands with others; that settles large groups of copies at one pair a text.  Only
    bands that still hold several classes are then searched for links between these,
    by the elements that their texts share.
    """
    drawn = members.groupBy("digest").agg(F.sum("size").alias("popularity"))
    leaders = members.join(drawn, "digest").groupBy("band").agg(F.max(F.struct("popularity", "digest")).alias("leader"))
    nearest = (members.join(leaders, "band").groupBy("digest").agg(F.max("leader")["digest"].alias("leader"))
               .where("digest != leader").select(*_pair("digest", "leader")).distinct())
    compared = stored(similar(nearest, sets), "nearest")
    links = compared.where(F.col("similarity") >= least).select("a", "b")
    of_text = stored(components(links), "first")

    classed = (members.join(of_text.withColumnRenamed("node", "digest"), "digest", "left")
               .select("band", "digest", F.coalesce("component", "digest").alias("class")))
    split = (classed.groupBy("band").agg(F.min("class").alias("l"), F.max("class").alias("r"), F.min("digest").alias("a"),
                                         F.max("digest").alias("b"), F.count("*").alias("texts")).where("l != r"))
    pair = compared.select("a", "b", F.lit(2).alias("texts"))  # a band of two texts that were compared is settled
    undecided = stored(classed.join(split.join(pair, ["a", "b", "texts"], "left_anti").select("band"), "band"), "undecided")
    more = stored(similar(_candidates(undecided, sets, least, stored), sets).where(F.col("similarity") >= least).select("a", "b"), "more")
    return of_text if more.isEmpty() else stored(components(links.union(more)), "second")
