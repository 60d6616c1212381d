"""Calendar aggregates over typed readings (see ``operators.readings.typed_readings``).

Every aggregate groups on compact keys (DATE, INT, label text), so Spark runs a partial hash aggregate
before the shuffle: a day or room holding a third of all rows shrinks to one partial row per task.

Means are exact DECIMAL averages of the temperatures as written (``temp_exact``), unrounded; see ``mean_temp`` for
temperatures beyond that type. Counts, minima and maxima use the numeric values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.operators.readings import INDOOR, OUTDOOR, room_of

def mean_temp(when=None):
    """The mean temperature of a group, of the rows that meet ``when`` if given.

    Exact as long as every value fits ``temp_exact``; a group with a larger value takes the mean of its doubles.
    """
    exact, value = (F.col(c) if when is None else F.when(when, F.col(c)) for c in ("temp_exact", "temp_value"))
    return F.when(F.count(exact) == F.count(value), F.avg(exact).cast("double")).otherwise(F.avg(value))


# Undated rows are grouped under a null day and dropped after the aggregate ("HAVING count(day) > 0"):
# a filter on the parsed day before the aggregate would be pushed into the scan and parse every
# reading time twice, once for the filter and once for the grouping key.
def _dated():
    return F.count("day").alias("_dated")


def _dated_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("_dated") > 0).drop("_dated")


def daily_mean(typed: DataFrame) -> DataFrame:
    """``date, temp, readings``: mean of each dated day's present temps, every label, repeats counted."""
    daily = typed.groupBy("day").agg(mean_temp().alias("temp"), F.count("temp_value").alias("readings"), _dated())
    return _dated_only(daily).select(F.date_format("day", "yyyy-MM-dd").alias("date"), "temp", "readings")


def room_daily_mean(typed: DataFrame) -> DataFrame:
    """``room_id, date, temp, readings`` per room text (exactly as sent) and day."""
    rooms = typed.select(room_of().alias("room_id"), "day", "temp_value", "temp_exact").where(F.col("room_id").isNotNull())
    daily = rooms.groupBy("room_id", "day").agg(
        mean_temp().alias("temp"), F.count("temp_value").alias("readings"), _dated()
    )
    return _dated_only(daily).select("room_id", F.date_format("day", "yyyy-MM-dd").alias("date"), "temp", "readings")


def room_daily_extremes(room_daily: DataFrame) -> DataFrame:
    """Hottest and coldest day per room from ``room_daily_mean``; ties go to the earlier day.

    A max/min over (temp, day) structs is an ordinary aggregate, so a room with many days never lands
    whole in one sort.
    """
    present = room_daily.where(F.col("temp").isNotNull())
    # Hottest: largest temp, then the earliest date; negate the day number to prefer earlier dates.
    day_no = F.unix_date(F.to_date("date"))
    hottest = F.max(F.struct(F.col("temp").alias("t"), (-day_no).alias("neg_day"), F.col("date").alias("d")))
    coldest = F.min(F.struct(F.col("temp").alias("t"), day_no.alias("day"), F.col("date").alias("d")))
    return present.groupBy("room_id").agg(hottest.alias("h"), coldest.alias("c")).select(
        "room_id",
        F.col("h.d").alias("hottest_date"),
        F.col("h.t").alias("hottest_temp"),
        F.col("c.d").alias("coldest_date"),
        F.col("c.t").alias("coldest_temp"),
    )


def hourly_profile(typed: DataFrame) -> DataFrame:
    """``label, hour, readings, temp`` for indoor and outdoor readings by hour of day."""
    return (
        typed.where(
            F.col("label").isin(INDOOR, OUTDOOR) & F.col("noted_at").isNotNull() & F.col("temp_value").isNotNull()
        )
        .groupBy("label", F.hour("noted_at").alias("hour"))
        .agg(F.count("temp_value").alias("readings"), mean_temp().alias("temp"))
    )


def monthly_summary(typed: DataFrame) -> DataFrame:
    """``month, label, readings, mean, min, max`` per calendar month of the reading time and label."""
    return (
        typed.where(
            F.col("label").isin(INDOOR, OUTDOOR) & F.col("day").isNotNull() & F.col("temp_value").isNotNull()
        )
        .groupBy(F.date_format("day", "yyyy-MM").alias("month"), "label")
        .agg(
            F.count("temp_value").alias("readings"),
            mean_temp().alias("mean"),
            F.min("temp_value").alias("min"),
            F.max("temp_value").alias("max"),
        )
    )


def indoor_outdoor_daily_gap(typed: DataFrame) -> DataFrame:
    """``date, indoor_mean, outdoor_mean, gap`` per day with an indoor or outdoor dated row."""
    is_in = F.col("label") == INDOOR
    is_out = F.col("label") == OUTDOOR
    daily = (
        typed.where(F.col("label").isin(INDOOR, OUTDOOR))
        .groupBy("day")
        .agg(
            mean_temp(is_in).alias("indoor_mean"),
            mean_temp(is_out).alias("outdoor_mean"),
            _dated(),
        )
    )
    return _dated_only(daily).select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        "indoor_mean",
        "outdoor_mean",
        (F.col("indoor_mean") - F.col("outdoor_mean")).alias("gap"),
    )


def rolling_daily_mean(typed: DataFrame, days: int = 7) -> DataFrame:
    """``date, readings_7d, temp_7d``: the trailing ``days``-day mean for every day with a present temp.

    Each day's partial sums are sent to the ``days`` days it contributes to and summed there: an
    aggregate, not a window over one partition, so the job also holds for long histories.
    """
    daily = (
        typed.where(F.col("day").isNotNull() & F.col("temp_value").isNotNull())
        .groupBy("day")
        .agg(F.sum("temp_exact").alias("s"), F.sum("temp_value").alias("d"), F.count("temp_exact").alias("e"), F.count("temp_value").alias("n"))
    )
    spread = daily.select("day", "s", "d", "e", "n", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("after"))
    rolled = spread.groupBy(F.date_add("day", F.col("after")).alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("s", "d", "e", "n")], F.min("after").alias("nearest")
    )
    # Days without readings of their own only received those of earlier days.
    return rolled.where("nearest = 0").select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.col("n").alias("readings_7d"),
        F.when(F.col("e") == F.col("n"), (F.col("s") / F.col("n")).cast("double")).otherwise(F.col("d") / F.col("n")).alias("temp_7d"),
    )
