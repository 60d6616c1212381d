import csv
import datetime as dt
import io
import uuid

from thermalake.plans.ingest import ingest_files, line_errors, scan_reading_lines, typed_lines

# Made-up upload files: one reorders the columns and adds an extra one.
FILES = {
    "a.csv": ["id,room_id/id,noted_date,temp,out/in", 'x1,"Room 1, east",1-7-2024 9:5,21.5, In ', "x2,Room 2,31-02-2024 07:15,12d,out", "x3,,NA,,"],
    "b.csv": ["temp,out/in,fw,noted_date,id,room_id/id", '"1,5",in,v2,2024-07-01 00:02,y1,R', "30,OUT,v2,01-07-2024 24:10,y2,R", '"2""",in,v2,2-7-2024 10:10,y3,"a""b"'],
}


def lines_df(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def reference_fields():
    out = {}
    for name, lines in FILES.items():
        reader = csv.DictReader(io.StringIO("\n".join(lines)))
        for i, rec in enumerate(reader, start=2):
            out[(name, i)] = rec
    return out


def test_fields_bound_by_header_name(spark):
    scanned = {(r["file_name"], r["line_no"]): r for r in scan_reading_lines(lines_df(spark)).collect()}
    for key, rec in reference_fields().items():
        got = scanned[key]
        for col, header in (("id", "id"), ("room_id", "room_id/id"), ("noted_date", "noted_date"), ("temp", "temp"), ("out_in", "out/in")):
            expected = rec[header] if rec[header] not in ("", "NA") else None
            assert got[col] == expected, (key, col)


def test_quarantine_and_typed_lines(spark):
    scanned = scan_reading_lines(lines_df(spark))
    errors = sorted((r["file_name"], r["line_no"], r["field"], r["value"]) for r in line_errors(scanned).collect())
    assert errors == [
        ("a.csv", 3, "noted_date", "31-02-2024 07:15"),
        ("a.csv", 3, "temp", "12d"),
        ("b.csv", 2, "noted_date", "2024-07-01 00:02"),
        ("b.csv", 2, "temp", "1,5"),
        ("b.csv", 3, "noted_date", "01-07-2024 24:10"),
        ("b.csv", 4, "temp", '2"'),
    ]
    typed = {(r["file_name"], r["line_no"]): r for r in typed_lines(scanned).collect()}
    assert set(typed) == {("a.csv", 2), ("a.csv", 4)}
    assert typed[("a.csv", 2)]["noted_at"] == dt.datetime(2024, 7, 1, 9, 5)
    assert typed[("a.csv", 2)]["room_id"] == "Room 1, east" and typed[("a.csv", 2)]["out_in"] == " In "
    assert typed[("a.csv", 4)]["temp"] is None and typed[("a.csv", 4)]["room_id"] is None


def test_rerun_adds_nothing(spark):
    readings, errors = f"r_{uuid.uuid4().hex[:8]}", f"e_{uuid.uuid4().hex[:8]}"
    ingest_files(lines_df(spark), readings, errors)
    ingest_files(lines_df(spark), readings, errors)
    assert spark.table(readings).count() == 2 and spark.table(errors).count() == 6


def test_a_line_is_parsed_once_for_all_its_fields(spark):
    from thermalake.sources.csv_lines import split_fields

    fields = lines_df(spark).select(split_fields("line", 5).alias("fields"))
    assert fields._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
