"""Periods in which a room sent no reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time_ok
from thermalake.operators.readings import room_of
from thermalake.operators.validate import raise_if_bad
from thermalake.session import materialize

MINUTES_A_DAY = 24 * 60


def room_days(typed: DataFrame) -> DataFrame:
    """``room_id, day, first_seen, last_seen`` for every day on which a room sent readings, written once.

    All rows are grouped, so that the same pass counts invalid reading times; any fails the run. Partial aggregates
    shrink a room with a third of all rows to one row for each task and day.
    """
    bad_date = ~day_first_time_ok("noted_date")
    days = materialize(
        typed.groupBy(room_of().alias("room_id"), "day").agg(
            F.min("noted_at").alias("first_seen"), F.max("noted_at").alias("last_seen"), F.count_if(bad_date).alias("_bad")
        ),
        "room-days",
    )
    raise_if_bad(typed, {"noted_date": (days.agg(F.sum("_bad")).first()[0], bad_date)})
    return days.where(F.col("room_id").isNotNull() & F.col("day").isNotNull()).drop("_bad")


def room_outages(typed: DataFrame, minutes: int = MINUTES_A_DAY) -> DataFrame:
    """``room_id, last_seen, next_seen, minutes`` of every gap longer than ``minutes``, a day or more.

    Two readings of one day are less than a day apart, so such a gap lies between the last reading of a day and the
    first one of the room's next day with readings. Only these are put in order: at most one row for each day of a
    room. Minutes are those of the times as written. Rows without a room or time are ignored.
    """
    if minutes < MINUTES_A_DAY - 1:
        raise ValueError("gaps of less than a day are not found")
    by_day = Window.partitionBy("room_id").orderBy("day")
    gaps = room_days(typed).select("room_id", "last_seen", F.lead("first_seen").over(by_day).alias("next_seen"))
    lasted = F.timestamp_diff("MINUTE", F.col("last_seen"), F.col("next_seen"))
    return gaps.withColumn("minutes", lasted).where(F.col("minutes") > minutes)
