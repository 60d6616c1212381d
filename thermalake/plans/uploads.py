"""From uploaded CSV files to the target table in one run.

Everything is computed before anything is published: invalid values for the quarantine, the day reports, the clean
readings. A run that fails on its data leaves all outputs as they are, and a rerun over the same files gives the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time_ok, decimal_text_ok
from thermalake.operators.loads import cutoff_date, ensure_table, read_target, replace_window
from thermalake.operators.readings import RAW_COLUMNS, typed_readings
from thermalake.operators.reports import daily_extremes
from thermalake.plans.ingest import ERRORS_DDL, line_errors, scan_reading_lines
from thermalake.plans.loads import DEFAULT_TABLE, conform_clean
from thermalake.plans.readings import clean_typed, write_clean, write_reports, written_clean
from thermalake.session import materialize

RETRY = "_retry.csv"


def current_files(lines: DataFrame) -> DataFrame:
    """The lines of ``lines`` without files that were uploaded again: ``X_retry.csv`` replaces ``X.csv``."""
    retried = lines.select("file_name").distinct().where(F.col("file_name").endswith(RETRY))
    replaced = retried.select(F.concat(F.expr(f"left(file_name, length(file_name) - {len(RETRY)})"), F.lit(".csv")).alias("file_name"))
    return lines.join(replaced, "file_name", "left_anti")


def run_uploads(
    lines: DataFrame,
    out_dir: str,
    table: str = DEFAULT_TABLE,
    quarantine: str = "iot_reading_quarantine",
    as_of: dt.date | None = None,
    days_back: int = 3,
) -> DataFrame:
    """Load uploaded files (``file_name, line_no, line``) and return the target table after the run.

    Replaces the table ``quarantine`` by the invalid fields with their file and line, ``hottest_5.csv``,
    ``coldest_5.csv`` and ``clean.csv`` under ``out_dir`` by those of the valid lines, and the target's days from
    ``as_of - days_back`` on by the clean readings of those days.
    """
    spark, cutoff = lines.sparkSession, cutoff_date(as_of, days_back)
    scanned = materialize(scan_reading_lines(current_files(lines)), "uploaded-readings")
    errors = materialize(line_errors(scanned), "uploaded-errors")
    typed = typed_readings(scanned.where(decimal_text_ok("temp") & day_first_time_ok("noted_date")).select(*RAW_COLUMNS))
    reports = daily_extremes(typed)
    reports = spark.createDataFrame(reports.collect(), reports.schema)  # ten rows at most
    kept = written_clean(clean_typed(typed))
    rows = conform_clean(kept)

    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine} ({ERRORS_DDL}) USING parquet")
    errors.select(*spark.table(quarantine).columns).write.insertInto(quarantine, overwrite=True)
    write_reports(reports, out_dir)
    write_clean(kept, out_dir)
    ensure_table(spark, table)
    replace_window(rows, table, cutoff)
    return read_target(spark, table)
