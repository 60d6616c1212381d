"""Estimates for missing temperatures on small made-up readings."""

import datetime as dt

import pytest

from thermalake.operators.fill import fill_missing_temps
from thermalake.operators.readings import typed_readings
from thermalake.operators.validate import InvalidValuesError

RAW = "id string, room_id string, noted_date string, temp string, out_in string"


def fill(spark, rows):
    return fill_missing_temps(typed_readings(spark.createDataFrame(rows, RAW).repartition(3)))


def test_nearest_readings_in_time(spark):
    rows = [
        ("before", "R", "1-2-2024 12:00", None, "in"), ("p1", "R", "2-2-2024 0:00", "10", "in"), ("p2", "R", "2-2-2024 0:00", "20", " IN"),
        ("same", "R", "2-2-2024 0:00", "NA", "in"), ("near", "R", "2-2-2024 6:00", "", "In"), ("far", "R", "3-2-2024 0:00", None, "in"),
        ("far", "R", "3-2-2024 0:00", None, "in"), ("p3", "R", "4-2-2024 0:00", "31", "in"), ("after", "R", "9-9-2025 9:09", None, "in"),
        ("alone", "R", "3-2-2024 0:00", None, "out"), ("room", "r", "3-2-2024 0:00", None, "in"), ("undated", "R", None, None, "in"),
        ("unplaced", "R", "3-2-2024 0:00", None, None), ("roomless", "NA", "3-2-2024 0:00", None, "in"), ("p4", None, None, "5", None),
    ]
    got = sorted(((r.id, r.temp, r.filled) for r in fill(spark, rows).collect()), key=str)
    expected = [("before", 15.0, True), ("same", 15.0, True), ("near", 17.0, True), ("far", 23.0, True), ("far", 23.0, True), ("after", 31.0, True)]
    expected += [(name, None, False) for name in ("alone", "room", "undated", "unplaced", "roomless")]
    expected += [("p1", 10.0, False), ("p2", 20.0, False), ("p3", 31.0, False), ("p4", 5.0, False)]
    assert got == sorted(expected, key=str)


def test_columns_and_invalid_values(spark):
    filled = fill(spark, [("a", "NA", "2-2-2024 6:05", None, " Out ")]).first()
    assert tuple(filled) == ("a", "NA", dt.datetime(2024, 2, 2, 6, 5), "out", None, False)
    with pytest.raises(InvalidValuesError):
        fill(spark, [("a", "R", "2-2-2024 6:05", "12d", "out")])
