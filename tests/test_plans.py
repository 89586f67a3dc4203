"""Plan checks: no Python UDFs, no cartesian products, pruned scans, partitioned windows."""

from __future__ import annotations

import pytest

from memberlens import jobs

BATCH_JOBS = ["monthly_sales", "sales_by_rank", "rank_channel_sales", "member_360_profile", "ledger_balance_audit",
              "segment_intersect", "segment_funnel_extract", "facet_panel_refresh", "transactions_with_member",
              "ledger_with_transaction", "earn_posting_reconciliation", "return_adjustment_events",
              "semantic_metric_query", "duplicate_keys", "orphan_keys", "stage_load_rejects", "match_rate",
              "campaign_bonus_events", "segment_overlap"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.monthly_sales(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema_line = [x for x in plan.split("\n") if "ReadSchema" in x][0]
    read = schema_line.split("ReadSchema: struct<")[1]
    assert "product_name" not in read and "store_name" not in read
    assert "total_amount" in read and "transaction_date" in read


def test_fact_windows_are_partitioned(spark, small_dir):
    plan = _plan(jobs.ledger_balance_audit(spark, small_dir))
    assert "SinglePartition" not in plan


def test_bucketed_clean_lines_need_no_dedup_shuffle(spark, small_dir):
    from memberlens.plans import cleanlines, metrics

    lines = spark.read.parquet(f"{small_dir}/pos_lines.parquet")
    table = cleanlines.save_bucketed(lines, "clean_lines_bucketed_check", 4)
    plan = _plan(metrics.monthly_sales(table))
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, metrics.monthly_sales(table).collect())) == \
        sorted(map(tuple, metrics.monthly_sales(lines).collect()))
