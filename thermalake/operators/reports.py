"""The hottest- and coldest-day reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time_ok, decimal_text_ok
from thermalake.operators.aggregates import daily_mean, mean_temp
from thermalake.operators.topk import bottom_k, top_k
from thermalake.operators.validate import raise_if_bad
from thermalake.session import materialize

HOTTEST = "hottest"
COLDEST = "coldest"


def daily_extremes(typed: DataFrame, k: int = 5) -> DataFrame:
    """``report, rank, date, temp``: the k hottest and k coldest days by daily mean.

    A null mean ranks after every number in both reports; ties go to the earlier day. Both reports read
    the same daily aggregate, whose shuffle Spark reuses.
    """
    return ranked_days(daily_mean(typed).select("date", "temp"), k)


def checked_daily(typed: DataFrame) -> DataFrame:
    """The daily aggregate of every row, with the validation counts folded into the same pass.

    Undated rows form one null-day group, so every row of the input is counted. The result (one row per
    day) is written once; ``InvalidValuesError`` is raised when any temp or reading time is invalid.
    Returns ``date, temp, readings`` for the dated days, as ``aggregates.daily_mean`` does.
    """
    bad_temp = ~decimal_text_ok("temp")
    bad_date = ~day_first_time_ok("noted_date")
    per_day = materialize(
        typed.groupBy("day").agg(
            mean_temp().alias("temp"),
            F.count("temp_value").alias("readings"),
            F.count("day").alias("_dated"),
            F.count_if(bad_temp).alias("_bad_temp"),
            F.count_if(bad_date).alias("_bad_date"),
        ),
        "daily-checked",
    )
    check = per_day.agg(F.sum("_bad_temp"), F.sum("_bad_date")).first()
    raise_if_bad(typed, {"temp": (check[0], bad_temp), "noted_date": (check[1], bad_date)})
    dated = per_day.where(F.col("_dated") > 0)
    return dated.select(F.date_format("day", "yyyy-MM-dd").alias("date"), "temp", "readings")


def ranked_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """``report, rank, date, temp`` from a ``date, temp`` table (see ``daily_extremes``)."""
    daily = daily.select("date", "temp")
    hot = top_k(daily, "temp", k, tie_break=["date"]).select(F.lit(HOTTEST).alias("report"), "rank", "date", "temp")
    cold = bottom_k(daily, "temp", k, tie_break=["date"]).select(F.lit(COLDEST).alias("report"), "rank", "date", "temp")
    return hot.unionByName(cold)


def report_lines(reports: DataFrame, report: str) -> DataFrame:
    """``line_no, line`` of one report file: header ``date,temp`` then one line per rank.

    The mean is written as the shortest decimal text that reads back as the same double; a null mean
    gives an empty field.
    """
    spark = reports.sparkSession
    header = spark.createDataFrame([(1, "date,temp")], "line_no int, line string")
    rows = reports.where(F.col("report") == report).select(
        (F.col("rank") + 1).cast("int").alias("line_no"),
        F.concat(F.col("date"), F.lit(","), F.coalesce(F.col("temp").cast("double").cast("string"), F.lit(""))).alias("line"),
    )
    return header.unionByName(rows)
