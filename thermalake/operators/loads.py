"""Loads of clean readings into a Spark table partitioned by day.

The target holds ``id STRING, room_id STRING, noted_date DATE, temp DECIMAL(38,18), out_in STRING``,
partitioned by ``noted_date`` so that a reload of recent days touches only those days' files.

* ``full_refresh``  replaces every row (static overwrite; an empty batch empties the table).
* ``replace_window`` keeps rows dated before the cutoff or undated and replaces everything from the
  cutoff on with the batch's rows from the cutoff on: a dynamic overwrite of the batch's days, then a
  drop of the window days the batch lacks. Writing first means a failure never leaves a day missing
  that the batch holds; both steps are repeatable, so a rerun gives the same table.
* ``append_rows`` inserts by column name; ``delete_since`` drops whole day partitions in place.

Every load validates the batch before the table is touched.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.functions.missing import null_if_missing
from thermalake.functions.parse import iso_date, to_decimal
from thermalake.operators.validate import require_valid_batch

TARGET_COLUMNS = ("id", "room_id", "noted_date", "temp", "out_in")
TARGET_DDL = "id STRING, room_id STRING, noted_date DATE, temp DECIMAL(38,18), out_in STRING"
PARTITION_COLUMN = "noted_date"
HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def cutoff_date(as_of: dt.date | None = None, days_back: int = 3) -> dt.date:
    """``as_of`` (today when omitted) minus ``days_back`` days, resolved once per run."""
    return (as_of or dt.date.today()) - dt.timedelta(days=days_back)


def conform_batch(batch: DataFrame, *more: str) -> DataFrame:
    """Clean-batch text to the target types: id kept exactly, ISO day to DATE, decimal text to DECIMAL.

    Columns named in ``more`` stay as they are.
    """
    return batch.select(
        F.col("id").cast("string").alias("id"),
        null_if_missing("room_id").alias("room_id"),
        iso_date("noted_date").alias("noted_date"),
        to_decimal("temp").alias("temp"),
        null_if_missing("out_in").alias("out_in"),
        *more,
    )


def validated_batch(batch: DataFrame) -> DataFrame:
    """Check the whole batch (columns present, ISO days, decimal temps), then conform it."""
    require_valid_batch(batch)
    return conform_batch(batch)


def ensure_table(spark: SparkSession, table: str) -> None:
    """Create the target table, partitioned by day, when absent; an existing table is left as is."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({TARGET_DDL}) USING parquet PARTITIONED BY ({PARTITION_COLUMN})"
    )


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run inserts with the given partition overwrite mode (``static`` or ``dynamic``), whatever the session's."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _by_name(rows: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Rows reordered to the table's column order, so that positional inserts match by name.

    The rebalance hint groups each day's rows into few write tasks (few files per partition), and
    adaptive execution splits a day that is much larger than the others.
    """
    return rows.select(*spark.table(table).columns).hint("rebalance", PARTITION_COLUMN)


def append_rows(rows: DataFrame, table: str) -> None:
    """Insert conformed rows by column name; no conflict handling, repeats stay."""
    spark = rows.sparkSession
    _by_name(rows, spark, table).write.insertInto(table)


def full_refresh(rows: DataFrame, table: str) -> None:
    """Replace all rows of ``table`` with ``rows`` (static overwrite, whatever the session's mode)."""
    spark = rows.sparkSession
    with overwrite_mode(spark, "static"):
        _by_name(rows, spark, table).write.insertInto(table, overwrite=True)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the table (and its definition)."""
    spark.sql(f"TRUNCATE TABLE {table}")


def table_days(spark: SparkSession, table: str) -> list[dt.date | None]:
    """The day partitions of ``table`` (``None`` for the partition of undated rows)."""
    days = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        days.append(None if value == HIVE_NULL_PARTITION else dt.date.fromisoformat(value))
    return days


def drop_days(spark: SparkSession, table: str, days: list[dt.date]) -> None:
    if not days:
        return
    specs = ", ".join(f"PARTITION ({PARTITION_COLUMN} = DATE'{d.isoformat()}')" for d in sorted(days))
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def delete_since(spark: SparkSession, table: str, cutoff: dt.date) -> None:
    """Delete every row dated on or after ``cutoff``; older and undated rows stay."""
    drop_days(spark, table, [d for d in table_days(spark, table) if d is not None and d >= cutoff])


def replace_window(rows: DataFrame, table: str, cutoff: dt.date) -> None:
    """Target rows before ``cutoff`` or undated stay; rows from ``cutoff`` on become the batch's rows.

    Not an upsert: ids are not matched. A window day absent from the batch loses all its rows, and the
    window is cleared even when the batch has none.
    """
    spark = rows.sparkSession
    window_rows = rows.where(F.col(PARTITION_COLUMN) >= F.lit(cutoff))
    batch_days = {r[0] for r in window_rows.select(PARTITION_COLUMN).distinct().collect()}
    with overwrite_mode(spark, "dynamic"):
        _by_name(window_rows, spark, table).write.insertInto(table, overwrite=True)
    stale = [d for d in table_days(spark, table) if d is not None and d >= cutoff and d not in batch_days]
    drop_days(spark, table, stale)


def reload_preview(target: DataFrame, rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """``noted_date, removed, inserted`` per day from ``cutoff`` on, without changing anything."""
    since = F.col(PARTITION_COLUMN) >= F.lit(cutoff)
    removed = target.where(since).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("removed"))
    inserted = rows.where(since).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("inserted"))
    both = removed.join(inserted, PARTITION_COLUMN, "full_outer")
    return both.select(
        PARTITION_COLUMN,
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
    )


def read_target(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*TARGET_COLUMNS)
