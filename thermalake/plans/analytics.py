"""Analytics over raw readings: parsing views, daily, hourly, monthly and per-room statistics,
percentile trims, approximate statistics and data-quality reports.

Queries documented as "checked" first run the eager validation of ``operators.validate`` over every
row, so an invalid temp or reading time fails the run before any result is produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time, day_first_time_ok, decimal_text_ok, to_double
from thermalake.operators import aggregates as agg
from thermalake.operators.clip import sigma_clip_conditions, within_passes
from thermalake.operators.fill import fill_missing_temps
from thermalake.operators.outages import room_outages
from thermalake.operators.quality import duplicate_rows, label_variants, quality_report
from thermalake.operators.quantiles import approx_percentiles, exact_percentiles, percentiles_of_counts
from thermalake.operators.reports import checked_daily
from thermalake.operators.readings import clean_columns, indoor, room_of, typed_readings
from thermalake.operators.running_quantiles import add_value_counts, percentiles_to_date
from thermalake.operators.validate import require_valid, require_valid_readings
from thermalake.plans.readings import checked_indoor_counts, percentile_bounds, raw_readings
from thermalake.session import unique_table_name


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    require_valid_readings(raw)
    return typed_readings(raw)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_readings(raw_readings(spark, data_dir))


# Row-level parsing views --------------------------------------------------------------------------


def strict_temp_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, temp_text, temp``; any temp that is neither missing nor a decimal number fails the run."""
    raw = raw_readings(spark, data_dir)
    require_valid(raw, {"temp": ~decimal_text_ok("temp")})
    return raw.select("id", F.col("temp").alias("temp_text"), to_double("temp").alias("temp"))


def parse_noted_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, noted_date, noted_at, day``; any invalid reading time fails the run."""
    raw = raw_readings(spark, data_dir)
    require_valid(raw, {"noted_date": ~day_first_time_ok("noted_date")})
    return raw.select("id", "noted_date", day_first_time("noted_date").alias("noted_at")).withColumn(
        "day", F.date_format(F.to_date("noted_at"), "yyyy-MM-dd")
    )


def label_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_variants(raw_readings(spark, data_dir))


def indoor_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose normalised label is 'in', text unchanged, label replaced by 'in'."""
    typed = _typed(spark, data_dir)
    return indoor(typed).select("id", "room_id", "noted_date", "temp", F.col("label").alias("out_in"))


# Calendar aggregates ------------------------------------------------------------------------------


def daily_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per calendar day; the validation rides in the aggregate's single pass."""
    return checked_daily(_typed(spark, data_dir))


def room_daily_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.room_daily_mean(_checked(spark, data_dir))


def room_daily_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.room_daily_extremes(agg.room_daily_mean(_checked(spark, data_dir)))


def room_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of more than 24 hours in which a room sent no reading."""
    return room_outages(_typed(spark, data_dir))


def fill_missing_temps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw readings, with missing temperatures estimated from the nearest ones of the same room and placement."""
    return fill_missing_temps(_typed(spark, data_dir))


def hourly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hourly_profile(_checked(spark, data_dir))


def monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.monthly_summary(_checked(spark, data_dir))


def indoor_outdoor_daily_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.indoor_outdoor_daily_gap(_checked(spark, data_dir))


def rolling_daily_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.rolling_daily_mean(_checked(spark, data_dir))


def approx_distinct_ids_per_day_job(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct ids per day from a HyperLogLog++ sketch (relative standard deviation ``rsd``)."""
    typed = _checked(spark, data_dir)
    return (
        typed.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("id", rsd).alias("distinct_ids"))
        .select(F.date_format("day", "yyyy-MM-dd").alias("date"), F.col("distinct_ids").cast("long"))
    )


# Percentiles and trims ----------------------------------------------------------------------------


def exact_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, p05, p95`` of indoor temperatures, exact."""
    return exact_percentiles(indoor(_typed(spark, data_dir)), "temp_value", [0.05, 0.95], ["p05", "p95"])


def percentile_trim_all_job(spark: SparkSession, data_dir: str, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """All rows, any label, whose temp lies within the exact percentiles of every reading."""
    typed = _typed(spark, data_dir)
    lo, hi = percentile_bounds(typed, "temp_value", lower, upper)
    kept = typed.where(F.col("temp_value").between(F.lit(lo), F.lit(hi))) if lo is not None else typed.where(F.lit(False))
    return kept.select("id", "room_id", "noted_date", F.col("temp_value").alias("temp"), "out_in")


def percentiles_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the indoor 5th and 95th percentiles of all readings noted up to it; the run keeps its own state."""
    typed = _checked(spark, data_dir)
    state = unique_table_name("indoor_value_counts")
    add_value_counts(indoor(typed).select("day", F.col("temp_value").alias("value")), state, "all")
    found = percentiles_to_date(spark, state, [0.05, 0.95], ["p05", "p95"])
    return found.select(F.date_format("day", "yyyy-MM-dd").alias("date"), "n", "p05", "p95")


def room_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``room_id, n, p05, p95`` of indoor temperatures per room, exact even for the busiest room."""
    inside = indoor(_typed(spark, data_dir)).withColumn("room_id", room_of())
    rooms = inside.where(F.col("room_id").isNotNull())
    return exact_percentiles(rooms, "temp_value", [0.05, 0.95], ["p05", "p95"], by=["room_id"])


def room_percentile_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor rows kept within their own room's exact 5th..95th percentile.

    The bounds table has one row per room; the join is left to adaptive execution, which broadcasts it
    when its measured size is small and otherwise splits a hot room's partition (skew join).
    """
    typed = _typed(spark, data_dir)
    # Validation of every row rides in the per-room counting pass.
    counts = checked_indoor_counts(typed, {"room_key": room_of()})
    bounds = percentiles_of_counts(counts, [0.05, 0.95], ["lo", "hi"], by=["room_key"])
    inside = indoor(typed).withColumn("room_key", room_of()).where(F.col("room_key").isNotNull())
    kept = inside.join(bounds, "room_key").where(F.col("temp_value").between(F.col("lo"), F.col("hi")))
    return clean_columns(kept)


def approx_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_percentiles(indoor(_typed(spark, data_dir)), "temp_value", [0.05, 0.95], ["p05", "p95"])


def approx_percentile_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indoor cleaning with sketch-based bounds (rank error at most 1/10,000 of the rows)."""
    typed = _checked(spark, data_dir)
    inside = indoor(typed)
    row = approx_percentiles(inside, "temp_value", [0.05, 0.95], ["lo", "hi"]).first()
    if row["lo"] is None:
        return clean_columns(inside.where(F.lit(False)))
    return clean_columns(inside.where(F.col("temp_value").between(F.lit(row["lo"]), F.lit(row["hi"]))))


def sigma_clip_indoor_job(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Indoor rows left after repeatedly removing temps more than ``k`` standard deviations out."""
    typed = _checked(spark, data_dir)
    inside = indoor(typed).where(F.col("temp_value").isNotNull())
    passes = sigma_clip_conditions(inside, "temp_value", k)
    return clean_columns(inside.where(within_passes(F.col("temp_value"), passes, k)))


# Data quality -------------------------------------------------------------------------------------


def readings_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(raw_readings(spark, data_dir))


def duplicate_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(raw_readings(spark, data_dir))
