"""Staged CSV parsing, rejects, exports and the restartable load."""

from __future__ import annotations

import datetime as _dt
import os

import pytest

from memberlens.plans import stage_load
from memberlens.schemas import Field
from memberlens.sources.exports import export_csv

SMALL = (Field("id", "string", 3, True), Field("n", "bigint"), Field("s", "string"))


def _landing(spark, path, lines, staged=_dt.datetime(2026, 1, 1)):
    return spark.createDataFrame([(path, i + 1, text, staged) for i, text in enumerate(lines)],
                                 "file_path string, line_no bigint, line string, staged_at timestamp")


def test_export_writes_a_byte_order_mark(spark, scratch_dir):
    df = spark.createDataFrame([(" C1 ", 'say "hi", ok')], "customer_id string, note string")
    path = export_csv(df.coalesce(1), os.path.join(scratch_dir, "out"))
    part = [n for n in os.listdir(path) if n.endswith(".csv")][0]
    raw = open(os.path.join(path, part), "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfcustomer_id,note")
    assert b'" C1 "' in raw or b" C1 ," in raw
    back = spark.read.option("header", True).option("escape", '"').csv(path).collect()
    assert back[0][1] == 'say "hi", ok'


def test_csv_files_round_trip_through_the_loader(spark, scratch_dir):
    from memberlens.schemas import MEMBER_FIELDS
    from memberlens.sources.csvfiles import load_csv_files, routed_lines

    folder = os.path.join(scratch_dir, "stage")
    os.makedirs(os.path.join(folder, "csv"))
    header = ",".join(f.name for f in MEMBER_FIELDS)
    good = "M1,Made Up,female,40,1986-01-02,P,C,2020-01-01,10,gold,o,i,e@example.org,0,web,2024-01-01,active,1,0"
    bad_date = good.replace("M1,", "M2,").replace("1986-01-02", "1986-02-30")
    short = "M3,Only,two"
    with open(os.path.join(folder, "csv", "customer_master_1.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write(header + "\r\n" + good + "\r\n" + bad_date + "\r\n" + short + "\r\n")
    with open(os.path.join(folder, "csv", "readme.txt"), "w") as fh:
        fh.write("not a table\n")
    routed = routed_lines(spark, folder)
    assert {r.table_name for r in routed.select("table_name").distinct().collect()} == {"members", None}
    ok, rejects = load_csv_files(spark, os.path.join(folder, "csv", "customer_master_1.csv"), "members")
    assert [r.customer_id for r in ok.collect()] == ["M1"]
    assert sorted(r.reason for r in rejects.collect()) == ["cast", "width"]


def test_id_list_file_keeps_ids_as_text(spark, scratch_dir):
    from memberlens.sources.csvfiles import read_id_list_file

    path = os.path.join(scratch_dir, "ids.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("memo,ID\r\nx, 007\r\ny,\r\n")
    rows = read_id_list_file(spark, path).collect()
    assert [(r.id_column, r.raw_id) for r in rows] == [("ID", " 007"), ("ID", None)]


def test_replace_table_fills_defaults(spark, scratch_dir):
    from memberlens.schemas import LINE_FIELDS
    from memberlens.sources.tables import replace_table

    df = spark.createDataFrame([("T1", "R1", "C1", "2024-01-01")],
                               "transaction_id string, receipt_id string, customer_id string, transaction_date string")
    out = replace_table(df, os.path.join(scratch_dir, "t"), LINE_FIELDS).first()
    assert (out.quantity, out.points_earned, out.points_used, out.total_amount) == (1, 0, 0, None)
    assert str(out.transaction_date) == "2024-01-01"


def test_clean_line_upsert_is_idempotent_and_keeps_old_versions(spark, scratch_dir, small_dir):
    from memberlens.operators.dedup import current_lines
    from memberlens.plans import cleanlines
    from memberlens.schemas import LINE_COLUMNS

    lines = spark.read.parquet(os.path.join(small_dir, "pos_lines.parquet"))
    path = os.path.join(scratch_dir, "clean")
    first = cleanlines.upsert_current_lines(spark, lines.limit(500), path).count()
    once = cleanlines.upsert_current_lines(spark, lines, path)
    twice = cleanlines.upsert_current_lines(spark, lines, path)
    want = current_lines(lines).select(*LINE_COLUMNS)
    assert first <= 500
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.count() == twice.count()
    assert sorted(d for d in os.listdir(path) if d.startswith("version=")) == ["version=1", "version=2", "version=3"]


def test_a_table_is_replaced_by_its_next_version(spark, scratch_dir):
    from memberlens.schemas import LINE_FIELDS
    from memberlens.sources.tables import read_newest, replace_table

    path = os.path.join(scratch_dir, "t")
    for key in ("T1", "T2"):
        replace_table(spark.createDataFrame([(key,)], "transaction_id string"), path, LINE_FIELDS)
    assert [r.transaction_id for r in read_newest(spark, path).collect()] == ["T2"]


@pytest.mark.parametrize("files", [1, 3, 8])
def test_streamed_stagings_add_up_however_they_are_cut(spark, scratch_dir, small_dir, files):
    from memberlens.sources.tables import read_table
    from memberlens.streaming.stage import start_stage_stream

    landing = read_table(spark, small_dir, "landing_lines")
    source, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    landing.repartition(files).write.parquet(source)
    stream = spark.readStream.schema(landing.schema).option("maxFilesPerTrigger", 1).parquet(source)
    start_stage_stream(stream, os.path.join(scratch_dir, "checkpoint"), state).awaitTermination()
    whole = os.path.join(scratch_dir, "whole")
    stage_load.process_stagings(spark, landing, whole)
    assert sorted(stage_load.load_totals(spark, state).collect()) == sorted(stage_load.load_totals(spark, whole).collect())
    assert sorted(map(tuple, stage_load.load_log(spark, state).collect())) == sorted(map(tuple, stage_load.load_log(spark, whole).collect()))


def test_one_large_staged_file_is_parsed_by_several_tasks(spark, scratch_dir):
    from memberlens.streaming.stage import start_stage_stream

    path, at = "stage/csv/customer_master_20240101_001.csv", _dt.datetime(2024, 1, 1)
    landing = spark.createDataFrame([(path, i, at, f"made up,{i}") for i in range(1, 200)], "file_path string, line_no bigint, staged_at timestamp, line string")
    source, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    landing.coalesce(1).write.parquet(source)
    start_stage_stream(spark.readStream.schema(landing.schema).parquet(source), os.path.join(scratch_dir, "checkpoint"), state).awaitTermination()
    assert [r.rows_rejected for r in stage_load.load_log(spark, state).collect()] == [198]
    assert len(spark.read.parquet(os.path.join(state, "quarantine", "members")).inputFiles()) > 1
    assert stage_load.loaded_table(spark, state, "pos_lines").isEmpty()
