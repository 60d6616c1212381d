"""Joins whose smaller side is broadcast only after its rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(table: DataFrame, most_rows: int = 4_000_000) -> DataFrame:
    """``table``, a written table of a few short columns, marked for broadcast if it has up to ``most_rows`` rows.

    Beyond that Spark shuffles both sides of the join.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
