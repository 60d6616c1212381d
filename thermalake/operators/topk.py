"""Top-k and bottom-k with explicit null and tie rules.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
only those reach the final merge, so no global sort runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 5, tie_break: Sequence[str] = (), descending: bool = True) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``by``; nulls rank last; ``rank`` is 1-based."""
    primary = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    order = [primary, *[F.asc_nulls_last(c) for c in tie_break]]
    best = df.orderBy(*order).limit(k)
    # The window below runs over at most k rows.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def bottom_k(df: DataFrame, by: str, k: int = 5, tie_break: Sequence[str] = ()) -> DataFrame:
    return top_k(df, by, k, tie_break, descending=False)
