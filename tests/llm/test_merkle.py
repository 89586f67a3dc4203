"""Merkle proofs against trees that are built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from memberlens.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and for each of them the texts before and after its way up."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at - at % 16
            path.append(("".join(level[first:at]), "".join(level[at + 1:first + 16])))
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
        places = [at // 16 for at in places]
    return level[0], paths


def plain_proofs(rows):
    """(subroot, root, proof) by place in ``rows``, which are (group, order, digest)."""
    def nulls_first(value):
        return (value is not None, value if value is not None else 0)

    groups = {}
    for at, (group, order, digest) in enumerate(rows):
        groups.setdefault(group, []).append((nulls_first(order), digest, at))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: plain_tree([d for _, d, _ in sorted(groups[name])]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    found = {}
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for (_, _, at), path in zip(sorted(groups[name]), paths, strict=True):
            found[at] = (subroot, root, path + top)
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, "b": 1, None: 3}, {"a": 5000, "b": 300, None: 257, "é": 256, "z": 2},
                                   {f"source {i}": 1 + i % 3 for i in range(300)}])
def test_proofs_equal_plain_trees(spark, sizes):
    rng = random.Random(3)
    rows = [(group, i, sha(f"{group}/{i}"), at) for at, (group, i) in enumerate((g, i) for g, n in sizes.items() for i in range(n))]
    expected = plain_proofs([row[:3] for row in rows])
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "place string, size long, root string, proof long").repartition(5)  # names that occur inside
    found = merkle.proofs(table, "place", "size", "root").withColumn("folded", merkle.fold(F.col("row.root"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) == expected[r["row"]["proof"]]
        assert r["folded"] == r["root"]


def test_null_order_repeated_rows_and_empty_table(spark):
    schema = "source string, doc_id long, digest string"
    rows = [("a", None, sha("x")), ("a", 1, sha("y")), ("a", 1, sha("y")), ("a", 1, sha("b")), (None, None, sha("z"))]
    found = merkle.proofs(spark.createDataFrame(rows, schema), "source", "doc_id", "digest")
    expected = plain_proofs(rows)
    assert sorted((r["row"]["digest"], r["subroot"], r["root"]) for r in found.collect()) == \
        sorted((digest, *expected[at][:2]) for at, (_, _, digest) in enumerate(rows))
    assert merkle.proofs(spark.createDataFrame([], schema), "source", "doc_id", "digest").count() == 0


def test_leaves_tell_fields_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("é", "x")]
    leaves = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.leaf(F.col("a"), F.col("b"))).collect()]
    assert leaves == [sha("2:ab1:c"), sha("1:a2:bc"), sha("0:-"), sha("-0:"), sha("2:é1:x")]


def test_changed_rows_miss_the_root(spark):
    rows = [("s", i, sha(str(i)), sha(str(i + (i == 7)))) for i in range(40)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, found string")
    checked = merkle.proofs(table, "source", "doc_id", "leaf").where(merkle.fold(F.col("row.found"), F.col("proof")) != F.col("root"))
    assert [r["row"]["doc_id"] for r in checked.collect()] == [7]
