"""Load jobs: put clean readings into the day-partitioned target table.

Each job creates the target when absent, validates its whole batch before the table changes, and is
repeatable: running it twice leaves the same table. The returned DataFrame reads the table as it is
after the job; like any Spark table read, collect it before the table is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.functions.parse import decimal_fits, to_decimal
from thermalake.operators.loads import (
    PARTITION_COLUMN,
    append_rows,
    conform_batch,
    cutoff_date,
    delete_since,
    ensure_table,
    full_refresh,
    read_target,
    reload_preview,
    replace_window,
    validated_batch,
)
from thermalake.operators.validate import require_valid
from thermalake.operators.versions import load_version, versions_of
from thermalake.plans.readings import run_clean_typed

DEFAULT_TABLE = "iot_temp_clean"


def full_load(batch: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Replace the whole table with the conformed batch; returns the table."""
    spark = batch.sparkSession
    ensure_table(spark, table)
    rows = validated_batch(batch)
    full_refresh(rows, table)
    return read_target(spark, table)


def incremental_load(batch: DataFrame, table: str = DEFAULT_TABLE, as_of: dt.date | None = None, days_back: int = 3) -> DataFrame:
    """Reload the trailing window: days from ``as_of - days_back`` on are replaced by the batch's."""
    spark = batch.sparkSession
    ensure_table(spark, table)
    cutoff = cutoff_date(as_of, days_back)
    rows = validated_batch(batch)
    replace_window(rows, table, cutoff)
    return read_target(spark, table)


def append_batch(batch: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Append the conformed batch by column name; nothing is deduplicated."""
    spark = batch.sparkSession
    ensure_table(spark, table)
    rows = validated_batch(batch)
    append_rows(rows, table)
    return read_target(spark, table)


def delete_since_cutoff(spark: SparkSession, table: str = DEFAULT_TABLE, as_of: dt.date | None = None, days_back: int = 3) -> DataFrame:
    """Delete rows dated on or after the look-back cutoff, in place; returns the table."""
    delete_since(spark, table, cutoff_date(as_of, days_back))
    return read_target(spark, table)


def batch_since_cutoff(batch: DataFrame, as_of: dt.date | None = None, days_back: int = 3) -> DataFrame:
    """The conformed batch rows that a window reload would insert."""
    cutoff = cutoff_date(as_of, days_back)
    return conform_batch(batch).where(F.col(PARTITION_COLUMN) >= F.lit(cutoff))


def incremental_load_preview(spark: SparkSession, batch: DataFrame, table: str = DEFAULT_TABLE, as_of: dt.date | None = None, days_back: int = 3) -> DataFrame:
    """Per day from the cutoff on: target rows a window reload would remove and batch rows it would insert."""
    return reload_preview(read_target(spark, table), conform_batch(batch), cutoff_date(as_of, days_back))


def conform_clean(kept: DataFrame) -> DataFrame:
    """Clean typed readings to the target types; temp keeps the digits of the raw text.

    Fails before a load changes the table when a temp is too large for it.
    """
    require_valid(kept, {"temp": ~decimal_fits("temp")})
    return kept.select(
        "id",
        "room_id",
        F.col("day").alias("noted_date"),
        to_decimal("temp").alias("temp"),
        F.col("label").alias("out_in"),
    )


def clean_then_full_load(raw: DataFrame, out_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """The readings cleaning (writing ``clean.csv``) followed by a full load of the clean rows."""
    spark = raw.sparkSession
    # Every raw row is validated inside the cleaning's percentile pass, before any file or table changes.
    kept = run_clean_typed(raw, out_dir, validate=True)
    ensure_table(spark, table)
    full_refresh(conform_clean(kept), table)
    return read_target(spark, table)


def clean_then_incremental_load(raw: DataFrame, out_dir: str, table: str = DEFAULT_TABLE, as_of: dt.date | None = None, days_back: int = 3) -> DataFrame:
    """The readings cleaning followed by a window reload of the clean rows from the cutoff on."""
    spark = raw.sparkSession
    cutoff = cutoff_date(as_of, days_back)
    kept = run_clean_typed(raw, out_dir, validate=True)
    ensure_table(spark, table)
    replace_window(conform_clean(kept), table, cutoff)
    return read_target(spark, table)


def load_deliveries(deliveries: DataFrame, view: str, days_back: int = 3) -> DataFrame:
    """Reload the trailing window of each delivery in turn, every load as a new version of ``view``.

    ``deliveries`` is a text batch with ``delivered_on``, the day from which each window counts back. A delivery is
    validated before its load; an invalid one fails the run and leaves the version before it in place. Returns all
    versions (see ``operators.versions``).
    """
    spark = deliveries.sparkSession
    # One row for each delivery, whatever its size.
    for day in sorted(r[0] for r in deliveries.select("delivered_on").distinct().collect()):
        batch = deliveries.where(F.col("delivered_on") == F.lit(day))
        load_version(validated_batch(batch), view, cutoff_date(day, days_back), day)
    return versions_of(spark, view)


# Loads from the clean CSV that the readings job writes -------------------------------------------------

# Header names of the clean CSV and the table columns they carry.
CSV_TO_TABLE = {"room_id/id": "room_id", "out/in": "out_in"}


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clean CSV's rows as a text batch with the table's column names, in whatever order the file has them.

    Empty cells are missing.
    """
    from thermalake.sources.csv_files import read_written_csv, written_header

    rows = read_written_csv(spark, path, written_header(spark, path, line_sep="\n"), line_sep="\n")
    return rows.withColumnsRenamed(CSV_TO_TABLE)


def full_load_csv(spark: SparkSession, path: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Full load of the clean CSV written by the readings job."""
    return full_load(read_clean_csv(spark, path), table)


def incremental_load_csv(spark: SparkSession, path: str, table: str = DEFAULT_TABLE, as_of: dt.date | None = None, days_back: int = 3) -> DataFrame:
    """Window reload from the clean CSV written by the readings job."""
    return incremental_load(read_clean_csv(spark, path), table, as_of, days_back)
