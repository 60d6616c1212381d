"""Data-quality views of raw readings: label variants, missing and unusable values, duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.functions.labels import normalize_label
from thermalake.functions.missing import is_missing
from thermalake.functions.parse import day_first_time_ok, decimal_text_ok
from thermalake.operators.readings import INDOOR, OUTDOOR, RAW_COLUMNS


def label_variants(raw: DataFrame) -> DataFrame:
    """``raw_label, label, rows``: each distinct raw label (null included) with its normal form."""
    return raw.groupBy(F.col("out_in").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_label", normalize_label("raw_label").alias("label"), "rows"
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """``column, rows, missing, invalid`` for each raw column, in one pass; never fails on bad values."""
    label = normalize_label("out_in")
    invalid = {
        "id": F.lit(False),
        "room_id": F.lit(False),
        "noted_date": ~day_first_time_ok("noted_date"),
        "temp": ~decimal_text_ok("temp"),
        "out_in": label.isNotNull() & ~label.isin(INDOOR, OUTDOOR),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count_if(is_missing(c)).alias(f"{c}__missing"))
        aggs.append(F.count_if(invalid[c]).alias(f"{c}__invalid"))
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("rows").alias("rows"),
                    F.col(f"{c}__missing").alias("missing"),
                    F.col(f"{c}__invalid").alias("invalid"),
                )
                for c in RAW_COLUMNS
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


def duplicate_rows(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Groups of identical rows (null equal to null) with at least two members, and their size."""
    return (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
