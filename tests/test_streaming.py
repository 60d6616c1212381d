import os

import pytest
from pyspark.sql import functions as F

from thermalake.operators.aggregates import daily_mean
from thermalake.operators.readings import typed_readings
from thermalake.streaming.readings import (
    DAILY_SCHEMA,
    HOURLY_SCHEMA,
    event_time,
    latest,
    read_raw_stream,
    stream_daily_means,
    stream_indoor_readings,
    stream_room_hourly_means,
    strict_typed,
)

RAW = "id string, room_id string, noted_date string, temp string, out_in string"

PARTS = [
    [("a", "R1", "1-7-2024 9:5", "20", "In"), ("b", "R1", "1-7-2024 9:50", "22", "out"), ("c", None, "NA", "5", "in")],
    [("d", "R2", "2-7-2024 10:00", "30.5", " IN "), ("a", "R1", "1-7-2024 9:5", "20", "In")],
    # A reading noted weeks before the others still updates its day.
    [("e", "R1", "1-6-2024 0:0", "10", "in"), ("f", "R2", "2-7-2024 10:59", "NaN", "in")],
]


def land(spark, folder, parts, first=0):
    for i, rows in enumerate(parts, start=first):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def batch_rows(spark, parts):
    rows = [r for p in parts for r in p]
    return spark.createDataFrame(rows, RAW)


def as_set(df):
    return {tuple(str(x) for x in r) for r in df.collect()}


def test_daily_means_survive_restart(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    land(spark, src, PARTS[:2])
    stream_daily_means(read_raw_stream(spark, src + "/*", files_per_batch=1), out, ckpt).awaitTermination()
    land(spark, src, PARTS[2:], first=2)
    stream_daily_means(read_raw_stream(spark, src + "/*", files_per_batch=1), out, ckpt).awaitTermination()
    got = latest(spark, out, ["date"], DAILY_SCHEMA)
    expected = daily_mean(typed_readings(batch_rows(spark, PARTS)))
    assert as_set(got) == as_set(expected)


def test_indoor_readings_appended_once(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "table", "ckpt"))
    land(spark, src, PARTS)
    for _ in range(2):
        stream_indoor_readings(read_raw_stream(spark, src + "/*", files_per_batch=1), table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    assert sorted(r["id"] for r in got.collect()) == ["a", "a", "c", "d", "e", "f"]


def test_room_hourly_windows(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    land(spark, src, PARTS)
    stream_room_hourly_means(read_raw_stream(spark, src + "/*", files_per_batch=1), out, ckpt).awaitTermination()
    got = {(r["room_id"], str(r["window_start"])): (r["readings"], r["temp"]) for r in latest(spark, out, ["room_id", "window_start"], HOURLY_SCHEMA).collect()}
    assert got == {
        ("R1", "2024-07-01 09:00:00"): (3, 62 / 3),
        ("R2", "2024-07-02 10:00:00"): (1, 30.5),
        ("R1", "2024-06-01 00:00:00"): (1, 10.0),
    }


def test_invalid_value_stops_the_stream(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    land(spark, src, [[("a", "R1", "1-7-2024 9:5", "12d", "out")]])
    with pytest.raises(Exception):
        stream_daily_means(read_raw_stream(spark, src + "/*"), out, ckpt).awaitTermination()


def test_reading_files_stream_matches_batch_ingest(spark, scratch_dir):
    from thermalake.plans.ingest import line_errors, scan_reading_lines, typed_lines
    from thermalake.streaming.files import ingested_readings, quarantined_fields, read_landed_files, stream_reading_files

    # Made-up uploads; the second round repeats a file under a retry name.
    first = {
        "gw/a.csv": 'id,temp,room_id/id,noted_date,out/in\nr1,20.5,"Room 1, east",1-7-2024 9:5,In\nr2,12d,R,1-7-2024 9:6,in\n',
        "gw/b.csv": "out/in,noted_date,id,temp,room_id/id\nout,31-02-2024 07:15,r3,7,R\n",
    }
    second = {"gw/a_retry.csv": first["gw/a.csv"]}
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))

    def land(files):
        for name, text in files.items():
            os.makedirs(os.path.dirname(os.path.join(landing, name)), exist_ok=True)
            with open(os.path.join(landing, name), "w") as f:
                f.write(text)

    land(first)
    stream_reading_files(read_landed_files(spark, landing, files_per_batch=1), out, ckpt).awaitTermination()
    land(second)
    stream_reading_files(read_landed_files(spark, landing, files_per_batch=1), out, ckpt).awaitTermination()

    rows = [(n, i + 1, line) for n, t in {**first, **second}.items() for i, line in enumerate(t.rstrip("\n").split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    scanned = scan_reading_lines(lines)
    assert as_set(ingested_readings(spark, out)) == as_set(typed_lines(scanned))
    assert as_set(quarantined_fields(spark, out)) == as_set(line_errors(scanned))
    assert ingested_readings(spark, out).count() == 2


def test_a_landed_file_is_read_for_its_width_and_its_lines_only(spark, scratch_dir):
    from thermalake.streaming.files import ingested_readings, quarantined_fields, read_landed_files, stream_reading_files

    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    # Made-up uploads; each is wider than the one before.
    for i, (head, rest) in enumerate([("", ""), ("a,", "x,"), ('"a, b",c,', "x,x,")]):
        with open(os.path.join(landing, f"{i}.csv"), "w") as f:
            f.write(f"{head}id,temp\n{rest}r{i},{i}\n{rest}bad,1d\n")
    query = stream_reading_files(read_landed_files(spark, landing, files_per_batch=1), out, ckpt)
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [2, 2, 2]
    assert {(r.file_name, r.id, r.temp) for r in ingested_readings(spark, out).collect()} == {(f"{i}.csv", f"r{i}", float(i)) for i in range(3)}
    assert {(r.file_name, r.line_no, r.value) for r in quarantined_fields(spark, out).collect()} == {(f"{i}.csv", 3, "1d") for i in range(3)}


def test_a_streamed_reading_is_parsed_once(spark):
    typed = strict_typed(batch_rows(spark, PARTS)).where("noted_at IS NOT NULL")
    plan = typed.select("noted_at", event_time(F.col("noted_at")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp_ntz(") == 1
