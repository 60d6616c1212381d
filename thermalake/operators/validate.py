"""Eager validation of raw readings.

A daily job must fail before it writes anything when any row, indoor or outdoor, holds a temperature
that is not a decimal number or a reading time that is not a valid day-first time. Spark evaluates
lazily and may skip a parse on a row that a later filter drops, so the check runs as its own aggregate
over every row: one pass over two columns, partial counts combined map-side, one row to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.functions.parse import (
    day_first_time_ok,
    decimal_fits,
    decimal_text_ok,
    iso_date_ok,
)


class InvalidValuesError(ValueError):
    """Raised when a batch holds values that the strict parsers reject."""


def raise_if_bad(rows: DataFrame, bad: dict[str, tuple[int | None, Column]]) -> None:
    """Fail if any count of ``bad`` (column name -> count of invalid values, their condition) isn't 0.

    Only then is an example looked up in ``rows``: a text kept as an example would turn the counting hash
    aggregate into a sort of all rows.
    """
    problems = []
    for name, (n, condition) in bad.items():
        if n:
            example = rows.where(condition).select(name).first()[0]
            problems.append(f"{n} invalid {name} value(s), e.g. {example!r}")
    if problems:
        raise InvalidValuesError("; ".join(problems))


def require_valid_readings(raw: DataFrame, temp: str = "temp", noted_date: str = "noted_date") -> None:
    """Fail with InvalidValuesError when any temp or noted_date of any row is invalid."""
    require_valid(raw, {temp: ~decimal_text_ok(temp), noted_date: ~day_first_time_ok(noted_date)})


def require_valid(rows: DataFrame, invalid: dict[str, Column]) -> None:
    """Fail when any row meets the condition given for a column."""
    counts = rows.select(*[F.count_if(condition) for condition in invalid.values()]).first()
    raise_if_bad(rows, {name: (n, condition) for (name, condition), n in zip(invalid.items(), counts)})


def require_valid_batch(batch: DataFrame, columns=("id", "room_id", "noted_date", "temp", "out_in")) -> None:
    """Checks a clean batch before a load touches the target table.

    Every named column must exist; a present noted_date must be an ISO day and a present temp a decimal
    number that the target's type can hold (up to 20 integer digits).
    """
    missing_cols = [c for c in columns if c not in batch.columns]
    if missing_cols:
        raise InvalidValuesError(f"batch lacks column(s) {missing_cols}")
    require_valid(batch, {"temp": ~decimal_fits("temp"), "noted_date": ~iso_date_ok("noted_date")})


def strict_column(value: Column, ok: Column, what: str, text: Column) -> Column:
    """``value``, or a task failure naming ``what`` and the offending ``text`` when ``ok`` is false.

    For streaming queries, where no separate validation pass exists, the check travels with the value.
    """
    message = F.concat(F.lit(f"invalid {what}: "), F.coalesce(text, F.lit("null")))
    return F.when(ok, value).otherwise(F.raise_error(message))
