"""Strict parsing of decimal text, day-first reading times and ISO days.

Every parser comes with a validity test so that a job can count bad values over all rows before it
writes anything. The conversions never depend on the session time zone or on the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermalake.functions.missing import null_if_missing

# ``\z`` is the very end of the text; ``$`` would also accept a line break there.
# A plain decimal number: optional sign, digits, optional fraction. Rejects 12d, 1,5, 0x1F, 1e5.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A day-first reading time d-m-yyyy H:m with one or two digits for day, month, hour and minute.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"
# An ISO calendar day yyyy-mm-dd.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_text_ok(col: Column | str) -> Column:
    """True for missing text or a plain decimal number, false for anything else."""
    v = null_if_missing(_c(col))
    return v.isNull() | v.rlike(DECIMAL_PATTERN)


def to_double(col: Column | str) -> Column:
    """The double a decimal text spells; null for missing or invalid text."""
    v = null_if_missing(_c(col))
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def to_decimal(col: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """The exact decimal value of the text, keeping the digits as written."""
    v = null_if_missing(_c(col))
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast(f"decimal({precision},{scale})"))


def decimal_fits(col: Column | str) -> Column:
    """True for missing text or a decimal number that the target's DECIMAL(38,18) can hold."""
    return null_if_missing(_c(col)).isNull() | to_decimal(col).isNotNull()


def _fields(text: Column, separators: str, count: int) -> list[Column]:
    parts = F.split(text, separators, count)
    return [F.get(parts, i).try_cast("int") for i in range(count)]


def _calendar_ok(year: Column, month: Column, day: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    )
    return month.between(1, 12) & day.between(1, days_in_month)


def _day_first(col: Column | str) -> tuple[Column, Column]:
    """(valid, timestamp) for present day-first text; both null for missing text."""
    v = null_if_missing(_c(col))
    day, month, year, hour, minute = _fields(v, "[- :]", 5)
    valid = (
        v.rlike(DAY_FIRST_PATTERN)
        & _calendar_ok(year, month, day)
        & hour.between(0, 23)
        & minute.between(0, 59)
    )
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return valid, F.when(valid, stamp)


def day_first_time(col: Column | str) -> Column:
    """TIMESTAMP_NTZ for ``d-m-yyyy H:m`` text; null when missing, malformed or impossible.

    The fields are range-checked (a real calendar day, hour 0-23, minute 0-59, no seconds) and the
    time is built from them, so no time zone is involved.
    """
    return _day_first(col)[1]


def day_first_time_ok(col: Column | str) -> Column:
    """True for missing text or a valid day-first reading time."""
    valid, _ = _day_first(col)
    return null_if_missing(_c(col)).isNull() | F.coalesce(valid, F.lit(False))


def iso_day_text(ts: Column | str) -> Column:
    """The calendar day of a TIMESTAMP_NTZ or DATE as ``yyyy-mm-dd`` text."""
    return F.date_format(F.to_date(_c(ts)), "yyyy-MM-dd")


def _iso(col: Column | str) -> tuple[Column, Column]:
    v = null_if_missing(_c(col))
    year, month, day = _fields(v, "-", 3)
    valid = v.rlike(ISO_DAY_PATTERN) & _calendar_ok(year, month, day)
    return valid, F.when(valid, F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def iso_date(col: Column | str) -> Column:
    """DATE for ``yyyy-mm-dd`` text; null when missing, malformed or impossible."""
    return _iso(col)[1]


def iso_date_ok(col: Column | str) -> Column:
    """True for missing text or a valid ISO day."""
    valid, _ = _iso(col)
    return null_if_missing(_c(col)).isNull() | F.coalesce(valid, F.lit(False))
