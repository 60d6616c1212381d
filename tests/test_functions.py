import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermalake.functions import (
    csv_line,
    day_first_time,
    day_first_time_ok,
    decimal_text_ok,
    iso_date,
    iso_date_ok,
    normalize_label,
    null_if_missing,
    to_decimal,
    to_double,
)


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_missing_tokens_become_null(spark):
    df = one_col(spark, ["NA", "", "n/a", "#N/A N/A", "na", "x", None])
    got = [r[0] for r in df.select(null_if_missing("s")).collect()]
    assert got == [None, None, None, None, "na", "x", None]


@pytest.mark.parametrize(
    "text, ok, value",
    [
        ("29", True, 29.0),
        ("-40", True, -40.0),
        ("+3.5", True, 3.5),
        ("27.250000000000004", True, 27.250000000000004),
        ("NaN", True, None),
        ("12d", False, None),
        ("1,5", False, None),
        ("abc", False, None),
        ("0x1F", False, None),
        ("1e5", False, None),
        (" 12", False, None),
        ("28\n", False, None),
    ],
)
def test_decimal_text(spark, text, ok, value):
    row = one_col(spark, [text]).select(decimal_text_ok("s").alias("ok"), to_double("s").alias("v")).first()
    assert row["ok"] is ok
    assert row["v"] == value


def test_decimal_keeps_digits(spark):
    v = one_col(spark, ["27.250000000000004"]).select(to_decimal("s")).first()[0]
    assert str(v) == "27.250000000000004000"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03-04-2020 07:15", dt.datetime(2020, 4, 3, 7, 15)),
        ("3-4-2020 7:5", dt.datetime(2020, 4, 3, 7, 5)),
        ("31-12-2024 23:59", dt.datetime(2024, 12, 31, 23, 59)),
    ],
)
def test_day_first_time_valid(spark, text, expected):
    row = one_col(spark, [text]).select(day_first_time("s").alias("t"), day_first_time_ok("s").alias("ok")).first()
    assert row["t"] == expected and row["ok"]


@pytest.mark.parametrize("text", ["31-02-2020 07:15", "01-07-2024 24:10", "01-07-2024 00:02:10", "2024-07-01 00:02", "1-7-2024 9:5 "])
def test_day_first_time_invalid(spark, text):
    row = one_col(spark, [text]).select(day_first_time("s").alias("t"), day_first_time_ok("s").alias("ok")).first()
    assert row["t"] is None and not row["ok"]


def test_day_first_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 10 March 2024 02:30 does not exist in New York; a zone-less time must keep it.
        row = one_col(spark, ["10-03-2024 02:30"]).select(day_first_time("s").alias("t")).first()
        assert row["t"] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_iso_date(spark):
    got = [r[0] for r in one_col(spark, ["2024-12-01", "2024-02-30", "NULL", None]).select(iso_date("s")).collect()]
    assert got == [dt.date(2024, 12, 1), None, None, None]


def test_normalize_label(spark):
    values = ["In", "\tIN\n", "inside", None, "  in  ", "i n", "NA", "Out\r"]
    got = [r[0] for r in one_col(spark, values).select(normalize_label("s")).collect()]
    assert got == ["in", "in", "inside", None, "in", "i n", None, "out"]


def test_csv_line_minimal_quoting(spark):
    df = spark.createDataFrame([("", None, 'a"b', " p ", "x,y", "l\nm")], "a string, b string, c string, d string, e string, f string")
    line = df.select(csv_line("a", "b", "c", "d", "e", "f")).first()[0]
    assert line == ',,"a""b", p ,"x,y","l\nm"'


def test_functions_stay_in_the_jvm(spark):
    df = one_col(spark, ["1-7-2024 9:5"]).select(day_first_time("s"), to_double(F.lit("1.5")), normalize_label("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_a_trailing_line_break_is_invalid(spark):
    row = one_col(spark, ["1-7-2024 0:0\n"]).select(day_first_time_ok("s"), day_first_time("s")).first()
    assert tuple(row) == (False, None)
    row = one_col(spark, ["2024-07-01\n"]).select(iso_date_ok("s"), iso_date("s")).first()
    assert tuple(row) == (False, None)
