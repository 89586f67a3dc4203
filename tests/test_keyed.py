"""Few rows are shuffled to compare those with repeated keys."""

from __future__ import annotations

from memberlens.operators.keyed import rows_with_keys, split_by_repeats
from memberlens.operators.quality import duplicate_keys


def test_rows_without_a_wanted_key_are_dropped_before_the_shuffle(spark, scratch_dir):
    made = [(f"k{i}", i) for i in range(500)] + [("k7", 7), ("k8", 0), (None, 1), (None, 2), (None, 2)]
    spark.createDataFrame(made, "key string, value int").write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    wanted = spark.createDataFrame([("k7",), (None,), ("k7",), ("other",)], "key string")
    assert sorted(map(str, (r["key"] for r in rows_with_keys(rows, wanted, "key").collect()))) == ["None"] * 3 + ["k7"] * 2
    found = duplicate_keys(rows, "key", "t")
    assert {tuple(r)[1:] for r in found.collect()} == {("k7", 2, 1), ("k8", 2, 2), (None, 3, 2)}
    # Whole rows meet the marks of the wanted keys (lower in the plan) before they are compared.
    plan = rows_with_keys(rows, wanted, "key")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("<=> _wanted") < plan.index("_marks")


def test_rows_are_split_by_whether_their_key_is_repeated(spark):
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(500)] + [("k7", 7), (None, 1), (None, 2)], "key string, value int")
    single, rest = split_by_repeats(rows, "key")
    assert sorted(map(str, (r["key"] for r in rest.collect()))) == ["None"] * 2 + ["k7"] * 2
    assert {r["key"] for r in single.collect()} == {f"k{i}" for i in range(500)} - {"k7"} and single.count() == 499
