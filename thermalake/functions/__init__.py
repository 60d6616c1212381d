"""Column expressions shared by the operators. Every helper stays JVM-side (no Python UDFs)."""

from thermalake.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from thermalake.functions.labels import normalize_label, strip_unicode
from thermalake.functions.parse import (
    day_first_time,
    decimal_text_ok,
    iso_date,
    iso_date_ok,
    day_first_time_ok,
    iso_day_text,
    to_decimal,
    to_double,
)
from thermalake.functions.csvtext import csv_field, csv_line

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "normalize_label",
    "strip_unicode",
    "day_first_time",
    "decimal_text_ok",
    "iso_date",
    "iso_date_ok",
    "day_first_time_ok",
    "iso_day_text",
    "to_decimal",
    "to_double",
    "csv_field",
    "csv_line",
]
