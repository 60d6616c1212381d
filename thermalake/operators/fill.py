"""Estimates for missing temperatures from the nearest readings of the same room and placement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time_ok, decimal_text_ok
from thermalake.operators.aggregates import mean_temp
from thermalake.operators.readings import room_of
from thermalake.operators.validate import raise_if_bad
from thermalake.session import materialize

SERIES = ("room_key", "label")


def reading_times(typed: DataFrame) -> DataFrame:
    """``room_key, label, day, noted_at, point, wanted`` for every time of every series, written once.

    ``point`` holds the time and its mean temperature, null without one; ``wanted`` tells that a temperature is
    missing at that time. The same pass counts invalid values over all rows; any fails the run.
    """
    bad_temp, bad_date = ~decimal_text_ok("temp"), ~day_first_time_ok("noted_date")
    mean = mean_temp()
    times = materialize(
        typed.groupBy(room_of().alias("room_key"), "label", "day", "noted_at").agg(
            F.when(mean.isNotNull(), F.struct("noted_at", mean.alias("temp"))).alias("point"),
            (F.count("temp_value") < F.count(F.lit(1))).alias("wanted"),
            F.count_if(bad_temp).alias("_bad_temp"),
            F.count_if(bad_date).alias("_bad_date"),
        ),
        "reading-times",
    )
    found = times.agg(F.sum("_bad_temp"), F.sum("_bad_date")).first()
    raise_if_bad(typed, {"temp": (found[0], bad_temp), "noted_date": (found[1], bad_date)})
    return times.where("room_key IS NOT NULL AND label IS NOT NULL AND noted_at IS NOT NULL").drop("_bad_temp", "_bad_date")


def _line(before: Column, after: Column) -> Column:
    """The temperature at ``noted_at`` on the line between two points, or that of the only one."""
    seconds = lambda a, b: F.timestamp_diff("SECOND", a, b)
    part = seconds(before["noted_at"], F.col("noted_at")) / F.nullif(seconds(before["noted_at"], after["noted_at"]), F.lit(0))
    between = before["temp"] + (after["temp"] - before["temp"]) * part
    return F.coalesce(between, before["temp"], after["temp"])


def estimates(times: DataFrame) -> DataFrame:
    """``room_key, label, noted_at, estimate`` for the ``wanted`` times.

    The nearest points lie on the same day or at the edge of the nearest other day with points. So times are put in
    order within days only, and of each day just its first and last point within the series.
    """
    last = lambda column, window: F.last(column, ignorenulls=True).over(window)
    series = Window.partitionBy(*SERIES)
    edges = times.groupBy(*SERIES, "day").agg(F.min("point").alias("first"), F.max("point").alias("last"))
    around = edges.select(
        *SERIES, "day",
        last("last", series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        last("first", series.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"),
    )
    day = Window.partitionBy(*SERIES, "day")
    nearest = times.select("*", last("point", day.orderBy("noted_at")).alias("before"), last("point", day.orderBy(F.desc("noted_at"))).alias("after"))
    placed = nearest.where("wanted").join(around, [*SERIES, "day"])
    estimate = _line(F.coalesce("before", "earlier"), F.coalesce("after", "later"))
    return placed.select(*SERIES, "noted_at", estimate.alias("estimate"))


def fill_missing_temps(typed: DataFrame) -> DataFrame:
    """``id, room_id, noted_at, label, temp, filled``: all readings, missing temperatures estimated where possible.

    An estimate lies on the straight line between the nearest known times before and after, or is the nearest known
    temperature at either end. It stays null without a known one, or when room, time or label is missing.
    """
    found = estimates(reading_times(typed))
    columns = ["id", "room_id", "noted_at", "label"]
    known = typed.where("temp_value IS NOT NULL").select(*columns, F.col("temp_value").alias("temp"), F.lit(False).alias("filled"))
    missing = typed.where("temp_value IS NULL").select(*columns, room_of().alias("room_key"))
    filled = missing.join(found, [*SERIES, "noted_at"], "left")
    return known.unionByName(filled.select(*columns, F.col("estimate").alias("temp"), F.col("estimate").isNotNull().alias("filled")))
