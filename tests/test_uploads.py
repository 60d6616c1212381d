"""Uploaded files to the target table, on small made-up files."""

import datetime as dt
import glob
import os
import uuid

from thermalake.operators.loads import append_rows, conform_batch, ensure_table
from thermalake.plans.uploads import current_files, run_uploads

HEAD, OTHER = "id,room_id/id,noted_date,temp,out/in", "fw,temp,id,out/in,noted_date,room_id/id"


def upload(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(3)


def test_superseded_files(spark):
    lines = upload(spark, {n: ["x"] for n in ("a.csv", "a_retry.csv", "b.csv", "c_retry.csv", "a_retry_retry.csv", "d/a.csv")})
    assert sorted(r.file_name for r in current_files(lines).collect()) == ["a_retry_retry.csv", "b.csv", "c_retry.csv", "d/a.csv"]


def outputs(spark, out, table, quarantine):
    text = {n: "".join(open(p).read() for p in sorted(glob.glob(f"{out}/{n}/part-*"))) for n in ("hottest_5.csv", "coldest_5.csv", "clean.csv")}
    return text, sorted(map(tuple, spark.table(quarantine).collect())), sorted(map(tuple, spark.table(table).collect()), key=str)


def test_whole_run_and_its_repeat(spark, scratch_dir):
    table, quarantine = (f"{n}_{uuid.uuid4().hex[:8]}" for n in ("target", "quarantine"))
    ensure_table(spark, table)
    before = [("kept", "R", "2024-12-27", "1", "in"), ("gone", "R", "2024-12-30", "1", "in"), ("undated", "R", None, "1", "in")]
    append_rows(conform_batch(spark.createDataFrame(before, "id string, room_id string, noted_date string, temp string, out_in string")), table)
    good = [f'g{i},"Hall, east",{28 + i % 3}-12-2024 1:{i},{20 + i % 2},In' for i in range(40)]
    files = {
        "a.csv": [HEAD, "stale,R,29-12-2024 1:1,99,in", "stale,R,29-12-2024 1:1,bad,in"],
        "a_retry.csv": [HEAD, *good, "spike,R,29-12-2024 1:1,999,in", "bad,R,29-12-2024 1:1,12d,in", "bad2,R,31-2-2024 1:1,1,out"],
        "b.csv": [OTHER, "7,5,out,Out,1-12-2024 0:0,R", "7,20.50,dotted,in,30-12-2024 9:5,R", "7,NA,none,in,30-12-2024 9:5,R"],
    }
    run = lambda: run_uploads(upload(spark, files), scratch_dir, table, quarantine, dt.date(2024, 12, 31), 3)
    ids = [r.id for r in run().collect()]
    assert sorted(ids) == sorted(["kept", "undated", "dotted", *[f"g{i}" for i in range(40)]])
    first = outputs(spark, scratch_dir, table, quarantine)
    assert first[1] == [("a_retry.csv", 43, "temp", "12d"), ("a_retry.csv", 44, "noted_date", "31-2-2024 1:1")]
    assert first[0]["coldest_5.csv"].split("\n")[1] == "2024-12-01,5.0" and first[0]["clean.csv"].count("\n") == 42
    run()
    assert outputs(spark, scratch_dir, table, quarantine) == first
