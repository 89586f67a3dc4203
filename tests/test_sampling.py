"""Exact and weighted samples: size, shares and reproducibility."""

from __future__ import annotations

from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.operators.sampling import sample_exact, sample_weighted


def test_exact_sample_size_and_reproducibility(spark):
    df = spark.range(0, 5000).select(F.format_string("M%05d", "id").alias("k"))
    a = sorted(r.k for r in sample_exact(df.repartition(3), "k", 700, 11).collect())
    b = sorted(r.k for r in sample_exact(df.repartition(9), "k", 700, 11).collect())
    assert len(a) == 700 and len(set(a)) == 700 and a == b
    assert sample_exact(df, "k", 10000, 11).count() == 5000


def test_weighted_shares_follow_weights(spark):
    df = spark.createDataFrame([(f"a{i}", 1) for i in range(30)] + [(f"b{i}", 3) for i in range(10)]
                               + [("z", 0)], "k string, w long")
    draws = sample_weighted(df, "k", "w", 20000, 5, scale=1)
    rows = draws.collect()
    assert len(rows) == 20000 and sorted(r.draw for r in rows) == list(range(1, 20001))
    b_share = sum(1 for r in rows if r.k.startswith("b")) / 20000
    assert abs(b_share - 0.5) < 0.02
    assert all(r.k != "z" for r in rows)
    again = sample_weighted(df.repartition(4), "k", "w", 20000, 5, scale=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_member_samples_on_tables(spark, small_dir):
    exact = jobs.sample_members_exact(spark, small_dir)
    members = spark.read.parquet(f"{small_dir}/members.parquet")
    assert exact.count() == min(1000, members.count())
    weighted = jobs.sample_members_weighted(spark, small_dir, n=20000)
    joined = weighted.join(members, "customer_id")
    assert joined.filter(F.col("membership_status") == "withdrawn").count() == 0
    assert weighted.count() == 20000


def test_sketches_stay_within_three_percent(spark):
    import os

    from conftest import data_root
    from memberlens.plans import metrics

    lines = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pos_lines.parquet"))
    exact = lines.groupBy(F.trunc("transaction_date", "MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("n"))
    est = metrics.approx_monthly_buyers(lines).join(exact, "month")
    worst = est.select(F.max(F.abs(F.col("approx_buyers") / F.col("n") - 1))).first()[0]
    assert worst <= 0.03


def test_weighted_member_draws_follow_rank_weights(spark):
    import os

    from conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    members = spark.read.parquet(os.path.join(folder, "members.parquet"))
    draws = jobs.sample_members_weighted(spark, folder)
    rank = F.col("membership_rank")
    base = (F.when(rank == "platinum", 8).when(rank == "gold", 5).when(rank == "silver", 3).otherwise(1))
    status = F.col("membership_status")
    weight = F.when(status.eqNullSafe("withdrawn"), 0.0).when(status.eqNullSafe("dormant"), base * 0.4) \
        .otherwise(base.cast("double"))
    w = members.select("customer_id", "membership_rank", weight.alias("w"))
    total = w.agg(F.sum("w")).first()[0]
    want = {r.membership_rank: r.s / total for r in w.groupBy("membership_rank").agg(F.sum("w").alias("s")).collect()}
    n = draws.count()
    got = {r.membership_rank: r.c / n for r in draws.join(w, "customer_id").groupBy("membership_rank")
           .agg(F.count(F.lit(1)).alias("c")).collect()}
    for label in ("platinum", "gold", "silver", "regular"):
        assert abs(got.get(label, 0.0) - want.get(label, 0.0)) <= 0.02


def test_exact_member_sample_keeps_rank_shares(spark):
    import os

    from conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    members = spark.read.parquet(os.path.join(folder, "members.parquet"))
    sample = jobs.sample_members_exact(spark, folder, n=300)
    assert sample.count() == 300
    pop = {r.membership_rank: r["count"] / members.count() for r in members.groupBy("membership_rank").count().collect()}
    got = {r.membership_rank: r["count"] / 300 for r in sample.join(members, "customer_id")
           .groupBy("membership_rank").count().collect()}
    for label, share in pop.items():
        if share >= 0.10:
            assert abs(got.get(label, 0.0) - share) <= 0.05
