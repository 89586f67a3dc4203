"""Merkle manifest of a dataset: one digest that vouches for every row.

Each group of rows -- the documents of a source, say -- forms a tree: its leaves
are the rows' digests in order, and every FAN_OUT consecutive nodes are hashed
into their parent.  The groups' roots form one more tree, whose root stands for
the whole dataset.  A row's proof is the digests beside its way up to that root;
whoever knows the root can check the row with them alone.

Only every STORED_EVERY-th level is written.  To give the proofs below a stored
node, the levels between it and its stored descendants are computed again and
dropped.  No task sees more than one such subtree (SUBTREE leaves) at a time, so
the largest group costs as much a row as the smallest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.columns import let
from memberlens.session import checkpoint_dir, output_dir

FAN_OUT = 16
STORED_EVERY = 2
SUBTREE = FAN_OUT ** STORED_EVERY


def _field(value: Column) -> Column:
    """A value with its length in bytes, so that neighbouring fields cannot be shifted into each other; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """Digest of a row from the values that it vouches for."""
    return F.sha2(F.concat(*map(_field, values)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaves up and from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Proof of every row: row (all its columns), subroot (of its group), root and proof.

    ``digest`` names the column with the leaves, ``group`` that of the groups and
    ``order`` the one by which a group's leaves ascend.  Nulls come first, a null group
    is a group of its own, and rows equal in ``order`` are ordered by digest.  ``proof``
    lists, level by level, the digests before and after the node on the way up,
    joined as text.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = output_dir(spark, "merkle")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Stored first, as sorting reads its input twice.
    leaves = stored(rows.select(F.struct("*").alias("row"), F.col(group).alias("tree"), F.col(digest).alias("digest")), "rows")
    trees = _levels(_placed(leaves, F.col(f"row.`{order}`")), stored, "level")
    roots = trees[-1].select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("group"))
    whole = _levels(_placed(roots, F.col("group")), stored, "top")
    root = whole[-1].first()
    above = whole[-1].select("tree", "place", F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    of_roots = _descend(whole, above).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    return _descend(trees, stored(of_roots, "roots")).select(
        "row", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")


def _placed(nodes: DataFrame, order: Column) -> DataFrame:
    """``nodes`` with ``place``, from 0 within their tree, and ``size``, the nodes of that tree.

    All nodes are sorted once across tasks.  A tree's part in each partition is
    counted, and only these counts are added up.
    """
    checkpoint_dir(nodes.sparkSession)
    sort = [c.asc_nulls_first() for c in (F.col("tree"), order, F.col("digest"))]
    ordered = nodes.orderBy(*sort).checkpoint().select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("nodes"))
            .select(F.col("tree").alias("of_tree"), F.col("part").alias("of_part"), F.sum("nodes").over(of_tree).alias("size"),
                    (F.coalesce(F.sum("nodes").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (ordered.join(runs, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("part") == F.col("of_part")))
            .select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "size"))


def _up(digests: Column) -> Column:
    """The parents of consecutive nodes."""
    return F.transform(F.sequence(F.lit(1), F.size(digests), F.lit(FAN_OUT)),
                       lambda first: F.sha2(F.array_join(F.slice(digests, first, FAN_OUT), ""), 256))


def _regenerated(digests: Column, body: Callable[[list[Column]], Column], known: tuple[Column, ...] = ()) -> Column:
    """``body`` of all levels from a subtree's stored nodes up to its top."""
    if len(known) == STORED_EVERY:
        return let(digests, lambda top: body([*known, top]))
    return let(digests, lambda level: _regenerated(_up(level), body, (*known, level)))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each run of SUBTREE nodes of a tree: tree, size, place (of the run) and its nodes in order."""
    held = F.struct("place", *[c for c in nodes.columns if c not in ("place", "tree", "size")])
    return (nodes.groupBy("tree", "size", F.floor(F.col("place") / SUBTREE).alias("run"))
            .agg(F.array_sort(F.collect_list(held), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("nodes"))
            .withColumnRenamed("run", "place"))


def _digests() -> Column:
    return F.transform("nodes", lambda n: n["digest"])


def _levels(nodes: DataFrame, stored: Callable[[DataFrame, str], DataFrame], name: str) -> list[DataFrame]:
    """``nodes`` and the stored levels above them, up to the trees' roots."""
    levels = [stored(nodes, f"{name}-0")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    size = F.col("size")

    def top(found: list[Column]) -> Column:
        reached = [F.when(size <= FAN_OUT ** i, level[0]) for i, level in enumerate(found[:-1])]
        return F.coalesce(*reached, found[-1][0])

    while len(levels) == 1 or largest > 1:
        levels.append(stored(
            _subtrees(levels[-1].select("tree", "size", "place", "digest"))
            .select("tree", "place", "size", _regenerated(_digests(), top).alias("digest"))
            .withColumn("size", F.ceil(size / SUBTREE)),
            f"{name}-{len(levels)}"))
        largest = -(-largest // SUBTREE)
    return levels


def _beside(level: Column, at: Column) -> Column:
    """What is hashed before and after the node at ``at`` of a level."""
    first = at - at % FAN_OUT
    return F.struct(F.array_join(F.slice(level, first + 1, at - first), "").alias("before"),
                    F.array_join(F.slice(level, at + 2, first + FAN_OUT - 1 - at), "").alias("after"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level's nodes with their proofs; ``above`` (tree, place, proof, others) has those of the roots."""
    carried = [c for c in above.columns if c not in ("tree", "place", "proof")]
    for nodes in reversed(levels[:-1]):
        own = [c for c in nodes.columns if c not in ("tree", "size")]

        def proved(found: list[Column], own: list[str] = own) -> Column:
            def of_node(node: Column, at: Column) -> Column:
                steps = F.array(*[F.when(F.col("size") > FAN_OUT ** i, _beside(level, (at / FAN_OUT ** i).cast("int")))
                                  for i, level in enumerate(found[:-1])])
                within = F.filter(steps, lambda s: s.isNotNull())
                return F.struct(*[node[c].alias(c) for c in own], F.concat(within, F.col("proof")).alias("proof"))

            return F.transform("nodes", of_node)

        upper = above.select(F.col("tree").alias("of_tree"), F.col("place").alias("of_place"), "proof", *carried)
        above = (_subtrees(nodes).join(upper, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("place") == F.col("of_place")))
                 .select("tree", *carried, F.explode(_regenerated(_digests(), proved)).alias("node"))
                 .select("tree", *carried, "node.*"))
    return above
