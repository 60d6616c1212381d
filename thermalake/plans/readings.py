"""The daily readings jobs: validate raw readings, report extreme days, clean indoor readings.

Inputs are raw text readings (``id, room_id, noted_date, temp, out_in``). Each job validates every row
first, in one aggregate, and writes nothing when a value is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time_ok, decimal_text_ok
from thermalake.operators.quantiles import exact_percentiles, percentiles_of_counts
from thermalake.operators.readings import INDOOR, clean_columns, indoor, typed_readings
from thermalake.operators.reports import COLDEST, HOTTEST, checked_daily, daily_extremes, ranked_days, report_lines
from thermalake.operators.sinks import write_csv, write_ordered_report
from thermalake.operators.validate import raise_if_bad
from thermalake.session import materialize, output_folder
from thermalake.sources.tables import read_table

CLEAN_COLUMNS = ("id", "room_id", "noted_date", "temp", "out_in")
# Header of the clean CSV, as the downstream loads expect it.
CLEAN_HEADER = ("id", "room_id/id", "noted_date", "temp", "out/in")


def percentile_bounds(values: DataFrame, value: str, lower: float, upper: float) -> tuple[float | None, float | None]:
    """The exact lower and upper percentiles of ``value`` as driver-side scalars (one row)."""
    row = exact_percentiles(values, value, [lower, upper], ["lo", "hi"]).first()
    return row["lo"], row["hi"]


def clean_typed(typed: DataFrame, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Typed indoor readings whose temp lies within the indoor ``lower``..``upper`` percentiles.

    Both ends are included. Outdoor rows never affect the bounds. Rows are removed, never clipped;
    repeats stay. The bounds are computed once (one row reaches the driver) and applied as literals.
    """
    inside = indoor(typed)
    lo, hi = percentile_bounds(inside, "temp_value", lower, upper)
    if lo is None:
        return inside.where(F.lit(False))
    return inside.where(F.col("temp_value").between(F.lit(lo), F.lit(hi)))


def clean_readings(typed: DataFrame, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """``id, room_id, noted_date, temp, out_in`` of the indoor readings kept by ``clean_typed``."""
    return clean_columns(clean_typed(typed, lower, upper))


def write_reports(reports: DataFrame, out_dir: str) -> None:
    for name, file in ((HOTTEST, "hottest_5.csv"), (COLDEST, "coldest_5.csv")):
        write_ordered_report(report_lines(reports, name), f"{out_dir}/{file}")


def run_daily_extremes(raw: DataFrame, out_dir: str, k: int = 5, validate: bool = True) -> DataFrame:
    """Validate, then write ``hottest_5.csv`` and ``coldest_5.csv`` under ``out_dir``; returns the reports.

    Validation and the daily aggregate share one pass: the per-day table (with its validation counts) is
    written once and checked before any report is written.

    The reports (at most 2k rows) are computed once, so writing and returning them do not recompute
    the daily aggregate.
    """
    spark = raw.sparkSession
    typed = typed_readings(raw)
    # With validation on, the checks ride in the daily aggregate's single pass over the readings.
    reports = ranked_days(checked_daily(typed), k) if validate else daily_extremes(typed, k)
    # At most 2k rows: compute them once and reuse them for both files and the result.
    reports = spark.createDataFrame(reports.collect(), reports.schema)
    write_reports(reports, out_dir)
    return reports


def checked_indoor_counts(typed: DataFrame, by: dict | None = None) -> DataFrame:
    """Written ``*by, _v, _c`` counts of indoor temperatures, with every row validated in the same pass.

    All rows are grouped: rows that are not indoor (or lack a ``by`` key) fall under null keys, so the
    counts of invalid temps and reading times cover the whole input. Raises ``InvalidValuesError``
    before anything else happens; returns only the indoor groups.
    """
    by = by or {}
    is_indoor = F.col("label") == INDOOR
    keys = {name: F.when(is_indoor, col) for name, col in by.items()}
    bad_temp = ~decimal_text_ok("temp")
    bad_date = ~day_first_time_ok("noted_date")
    counts = materialize(
        typed.groupBy(*[c.alias(n) for n, c in keys.items()], F.when(is_indoor, F.col("temp_value")).alias("_v")).agg(
            F.count(F.lit(1)).alias("_c"),
            F.count_if(bad_temp).alias("_bt"),
            F.count_if(bad_date).alias("_bd"),
        ),
        "indoor-counts",
    )
    check = counts.agg(F.sum("_bt"), F.sum("_bd")).first()
    raise_if_bad(typed, {"temp": (check[0], bad_temp), "noted_date": (check[1], bad_date)})
    present = F.col("_v").isNotNull()
    for name in keys:
        present = present & F.col(name).isNotNull()
    return counts.where(present).select(*keys, "_v", "_c")


def checked_clean_typed(typed: DataFrame, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """``clean_typed`` with the validation of every row folded into the percentile pass."""
    row = percentiles_of_counts(checked_indoor_counts(typed), [lower, upper], ["lo", "hi"]).first()
    inside = indoor(typed)
    if row["lo"] is None:
        return inside.where(F.lit(False))
    return inside.where(F.col("temp_value").between(F.lit(row["lo"]), F.lit(row["hi"])))


def written_clean(kept: DataFrame) -> DataFrame:
    """The kept typed readings, written once: the CSV and the returned rows both come from this table."""
    return materialize(kept.select("id", "room_id", "day", "temp", "temp_value", "label"), "clean-readings")


def write_clean(kept: DataFrame, out_dir: str) -> int:
    """Write the table that ``written_clean`` gives as ``clean.csv`` under ``out_dir``; returns its number of rows."""
    return write_csv(clean_columns(kept), f"{out_dir}/clean.csv", CLEAN_COLUMNS, CLEAN_HEADER, line_sep="\n", from_written=True)


def run_clean_typed(raw: DataFrame, out_dir: str, lower: float = 0.05, upper: float = 0.95, validate: bool = True) -> DataFrame:
    """Validate, then write ``clean.csv`` under ``out_dir``; returns the kept typed rows."""
    typed = typed_readings(raw)
    kept = written_clean(checked_clean_typed(typed, lower, upper) if validate else clean_typed(typed, lower, upper))
    write_clean(kept, out_dir)
    return kept


def run_clean_readings(raw: DataFrame, out_dir: str, lower: float = 0.05, upper: float = 0.95, validate: bool = True) -> DataFrame:
    """Validate, then write ``clean.csv`` under ``out_dir``; returns the clean rows."""
    return clean_columns(run_clean_typed(raw, out_dir, lower, upper, validate))


def run_readings_job(raw: DataFrame, out_dir: str, k: int = 5, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """One validation of all rows, then the two day reports and the clean readings.

    Returns ``output, rows`` for the three files written.
    """
    spark = raw.sparkSession
    # The one validation of all rows runs inside the daily aggregate, before anything is written.
    reports = run_daily_extremes(raw, out_dir, k, validate=True)
    clean_rows = write_clean(written_clean(clean_typed(typed_readings(raw), lower, upper)), out_dir)
    counts = reports.groupBy("report").count().collect()
    by_report = {r["report"]: r["count"] for r in counts}
    rows = [
        ("hottest_5", by_report.get(HOTTEST, 0)),
        ("coldest_5", by_report.get(COLDEST, 0)),
        ("clean", clean_rows),
    ]
    return spark.createDataFrame(rows, "output string, rows long")


# Jobs over a folder of tables -------------------------------------------------------------------


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "iot_temp_raw").select(*CLEAN_COLUMNS)


def daily_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hottest and coldest days over all raw readings, written as two small CSV reports."""
    reports = run_daily_extremes(raw_readings(spark, data_dir), output_folder(spark, "daily_extremes"))
    return reports.withColumn("temp", F.col("temp").cast("double"))


def report_csv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, line`` of the hottest-days report file, as written."""
    return report_lines(ranked_days(checked_daily(typed_readings(raw_readings(spark, data_dir)))), HOTTEST)


def clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor readings trimmed to the indoor 5th..95th percentile, written as the clean CSV."""
    return run_clean_readings(raw_readings(spark, data_dir), output_folder(spark, "clean_readings"))


def readings_daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job: one validation, both day reports and the clean readings."""
    return run_readings_job(raw_readings(spark, data_dir), output_folder(spark, "readings_daily_run"))
