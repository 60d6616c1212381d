"""Version history, versioned loads and room outages on small made-up readings."""

import datetime as dt
import itertools
import os
import random
import uuid

import pytest

from thermalake.operators.history import missed_by_reloads, version_history
from thermalake.operators.loads import conform_batch
from thermalake.operators.outages import room_outages
from thermalake.operators.readings import typed_readings
from thermalake.operators.validate import InvalidValuesError
from thermalake.operators.versions import create_versions, load_version, versions_of
from thermalake.plans.loads import load_deliveries

RAW = "id string, room_id string, noted_date string, temp string, out_in string"
DELIVERED = f"{RAW}, delivered_on date"


def day(n, month=12):
    return dt.date(2024, month, n)


def test_versions_of_a_reading(spark):
    values = lambda temp, room="R": (room, "2024-12-01", temp, "in")
    rows = [("a", *values(t), day(n)) for n, t in ((1, "28"), (1, "28.0"), (2, "28.00"), (4, "29"), (5, "28"), (9, "28"))]
    rows += [("b", *values(None), day(3)), ("b", *values("NA"), day(4)), ("b", *values(None, None), day(6)), ("c", None, None, None, None, day(9))]
    history = version_history(conform_batch(spark.createDataFrame(rows, DELIVERED).repartition(3), "delivered_on"))
    got = [(r.id, r.room_id, r.temp and float(r.temp), r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.orderBy("id", "valid_from").collect()]
    assert got == [("a", "R", 28, 1, 4), ("a", "R", 29, 4, 5), ("a", "R", 28, 5, None), ("b", "R", None, 3, 6), ("b", None, None, 6, None), ("c", None, None, 9, None)]


def test_outages_against_sorted_times(spark):
    rng, start = random.Random(1), dt.datetime(2024, 2, 27)
    seen = {room: {start + dt.timedelta(minutes=rng.randrange(60 * 24 * 40)) for _ in range(25)} for room in ("R", "r", "Hall")}
    seen["exact"] = {start, start + dt.timedelta(minutes=1440), start + dt.timedelta(minutes=2881)}
    text = lambda t: f"{t.day}-{t.month}-{t.year} {t.hour}:{t.minute}"
    rows = [("i", room, text(t), None, "?") for room, times in seen.items() for t in [*times, *list(times)[:3]]]
    rows += [("i", None, text(start), "1", "in"), ("i", "R", None, "1", "in"), ("i", "NA", text(start), "1", "in")]
    expected = {
        (room, a, b, (b - a).total_seconds() // 60)
        for room, times in seen.items() for a, b in itertools.pairwise(sorted(times)) if b - a > dt.timedelta(days=1)
    }
    typed = typed_readings(spark.createDataFrame(rows, RAW).repartition(3))
    assert {tuple(r) for r in room_outages(typed).collect()} == expected and ("exact", start, start + dt.timedelta(days=1), 1440) not in expected
    with pytest.raises(InvalidValuesError):
        room_outages(typed_readings(spark.createDataFrame([("i", "R", "30-2-2024 0:0", "1", "in")], RAW)))
    with pytest.raises(ValueError):
        room_outages(typed, minutes=60)


@pytest.fixture()
def versioned(spark, scratch_dir):
    """A view with a reading on each of the first five days and an undated one."""
    view = f"versions_{uuid.uuid4().hex[:10]}"
    rows = [(f"old{n}", "R", f"2024-12-0{n}", "1", "in") for n in range(1, 6)] + [("undated", "R", None, "1", "in")]
    create_versions(conform_batch(spark.createDataFrame(rows, RAW)), view, os.path.join(scratch_dir, "data"))
    return view


def ids(spark, view):
    return sorted(r.id for r in spark.table(view).collect())


def test_deliveries_make_versions(spark, versioned):
    rows = [("a", "R", "2024-12-04", "2", "in", day(6)), ("a", "R", "2024-12-04", "2", "in", day(6)), ("early", "R", "2024-12-01", "2", "in", day(6)), ("x", "R", None, "2", "in", day(6)), ("late", "R", "2024-12-01", "3", "in", day(7))]
    reader = spark.table(versioned)
    versions = load_deliveries(spark.createDataFrame(rows, DELIVERED), versioned)
    assert sorted(map(tuple, versions.collect())) == [(0, None, 0, 0, 6), (1, day(6), 3, 2, 5), (2, day(7), 2, 0, 3)]
    assert ids(spark, versioned) == ["old1", "old2", "undated"]
    # Who began with an earlier version still reads that one.
    assert sorted(r.id for r in reader.collect()) == ["old1", "old2", "old3", "old4", "old5", "undated"]


def test_a_failed_load_leaves_the_last_version(spark, versioned):
    before = ids(spark, versioned)
    rows = [("a", "R", "2024-12-05", "2", "in", day(6)), ("b", "R", "2024-12-05", "12d", "in", day(7))]
    with pytest.raises(InvalidValuesError):
        load_deliveries(spark.createDataFrame(rows, DELIVERED), versioned)
    assert versions_of(spark, versioned).count() == 2 and ids(spark, versioned) == ["a", "old1", "old2", "undated"]
    broken = conform_batch(spark.createDataFrame([("c", "R", "2024-12-05", "2", "in")], RAW)).selectExpr("id", "raise_error('made up') AS room_id", "noted_date", "temp", "out_in")
    with pytest.raises(Exception, match="made up"):
        load_version(broken, versioned, day(1))
    assert versions_of(spark, versioned).count() == 2 and ids(spark, versioned) == ["a", "old1", "old2", "undated"] != before


def test_readings_that_came_too_late(spark):
    rows = [
        ("kept", "R", "2024-12-05", "1", "in", day(6)), ("kept", "R", "2024-12-05", "1.0", "in", day(20)),  # the late copy changes nothing
        ("changed", "R", "2024-12-05", "1", "in", day(6)), ("changed", "R", "2024-12-05", "2", "in", day(20)),
        ("late", "R", "2024-12-01", "1", "in", day(6)), ("late", "R", "2024-12-01", "1", "in", day(6)),
        ("reloaded", "R", "2024-12-18", "1", "in", day(19)),  # the next window lacks it
        ("undated", "R", None, None, "in", day(20)), ("future", "R", "2025-01-31", None, None, day(20)),
    ]
    missed = missed_by_reloads(conform_batch(spark.createDataFrame(rows, DELIVERED).repartition(4), "delivered_on"))
    assert {(r.id, r.last_delivered.day, r.noted_date and r.noted_date.day, r.status) for r in missed.collect()} == {
        ("changed", 20, 5, "outdated"), ("late", 6, 1, "missing"), ("reloaded", 19, 18, "missing"), ("undated", 20, None, "missing"),
    }
