"""Typed view of raw temperature readings.

Raw readings arrive as text: ``id``, ``room_id``, ``noted_date`` (day-first ``d-m-yyyy H:m``), ``temp``
(decimal text) and ``out_in`` (a placement label in any case and padding). The typed view adds the parsed
values next to the raw text so that every job parses each column once, in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.functions.labels import normalize_label
from thermalake.functions.missing import null_if_missing
from thermalake.functions.parse import day_first_time, to_decimal, to_double

RAW_COLUMNS = ("id", "room_id", "noted_date", "temp", "out_in")
INDOOR = "in"
OUTDOOR = "out"


def typed_readings(raw: DataFrame) -> DataFrame:
    """Raw columns plus parsed values.

    ``temp_value`` (DOUBLE) orders and compares temperatures; ``temp_exact`` (DECIMAL(38,18), the digits as
    written) feeds means, so that a mean is exact and does not depend on row order or partitioning.
    ``noted_at`` is the TIMESTAMP_NTZ reading time, ``day`` its DATE, ``label`` the normalised placement.
    Unused columns cost nothing: Spark prunes them from the projection.
    """
    noted_at = day_first_time("noted_date")
    return raw.select(
        *RAW_COLUMNS,
        to_double("temp").alias("temp_value"),
        to_decimal("temp").alias("temp_exact"),
        noted_at.alias("noted_at"),
        F.to_date(noted_at).alias("day"),
        normalize_label("out_in").alias("label"),
    )


def indoor(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("label") == INDOOR)


def clean_columns(typed: DataFrame) -> DataFrame:
    """The clean-readings layout: raw id and room, ISO day text, numeric temp, normalised label."""
    return typed.select(
        "id",
        "room_id",
        F.date_format("day", "yyyy-MM-dd").alias("noted_date"),
        F.col("temp_value").alias("temp"),
        F.col("label").alias("out_in"),
    )


def room_of(col: str = "room_id"):
    """The room text exactly as sent, null when missing."""
    return null_if_missing(col)
