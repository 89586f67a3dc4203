"""The clean line table, merged load by load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.operators.dedup import current_lines
from memberlens.plans import cleanmerge
from memberlens.session import build_session


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_merging_in_steps_equals_settling_at_once(spark, odd_dir, scratch_dir):
    lines, path = spark.read.parquet(f"{odd_dir}/pos_lines.parquet"), f"{scratch_dir}/clean"
    middle = lines.select(F.percentile_approx("loaded_at", 0.6)).first()[0].date()
    early = lines.where(F.to_date("loaded_at") <= F.lit(middle))
    first = rows(cleanmerge.merge_loads(early, path))
    stored = files(f"{path}/lines")
    cleanmerge.merge_loads(lines, path)
    assert stored < files(f"{path}/lines")  # nothing is written again
    log = cleanmerge.merge_log(spark, path)
    assert set(first) < set(rows(log))
    assert log.agg(F.sum("lines_added")).first()[0] == lines.select("transaction_id").distinct().count()
    everything = files(path)
    assert rows(cleanmerge.merge_loads(lines, path)) == rows(log)
    assert files(f"{path}/lines") == files(f"{path}/lines") & everything
    assert rows(cleanmerge.clean_lines(spark, path)) == rows(current_lines(lines))


def test_lines_of_a_stopped_merge_are_not_read(spark, small_dir, scratch_dir):
    lines, path = spark.read.parquet(f"{small_dir}/pos_lines.parquet"), f"{scratch_dir}/clean"
    stopped = current_lines(lines).withColumns({"month": F.trunc("transaction_date", "month"), "merge": F.lit("stopped")})
    stopped.write.partitionBy("month", "merge").parquet(f"{path}/lines")  # as if the log had not been reached
    assert cleanmerge.clean_lines(spark, path).count() == 0
    cleanmerge.merge_loads(lines, path)
    assert rows(cleanmerge.clean_lines(spark, path)) == rows(current_lines(lines))


def test_recent_spenders_read_recent_months_only(spark, small_dir, scratch_dir):
    jobs.clean_line_merge(spark, small_dir, scratch_dir)
    found = jobs.recent_big_spenders(spark, small_dir, scratch_dir)
    assert rows(found) == rows(jobs.recent_big_spenders(spark, small_dir))
    filters = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "month" in filters


def test_a_running_session_keeps_its_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(shuffle_partitions=3).conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("quoted", [False, True])
def test_first_line_is_skipped_whatever_it_says(spark, scratch_dir, quoted):
    from memberlens.schemas import MEMBER_FIELDS
    from memberlens.sources.csvfiles import load_csv_files

    header = [f'"{f.name.upper()}"' if quoted else "any" for f in MEMBER_FIELDS]
    row = "M1,Made Up,female,40,1986-01-02,P,C,2020-01-01,10,gold,o,i,e@example.org,0,web,2024-01-01,active,1,0"  # invented member
    with open(f"{scratch_dir}/members.csv", "w") as out:
        out.write(",".join(header) + "\n" + row + "\n" + row.replace("Made Up", '"Up, ""Made"""') + "\n")
    accepted, rejected = load_csv_files(spark, f"{scratch_dir}/members.csv", "members")
    assert sorted(r.customer_name for r in accepted.collect()) == ["Made Up", 'Up, "Made"'] and rejected.count() == 0
