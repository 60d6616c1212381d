"""Iterative sigma clipping.

Each pass removes the values farther than ``k`` population standard deviations from the mean of what
remains, until a pass removes nothing. The passes run on the distinct values with their counts (the
input compacted once and written to the checkpoint folder), so a pass costs an aggregate over a small table, not a scan of
the readings. The kept rows are then those satisfying every pass's condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.session import materialize


def sigma_clip_conditions(values: DataFrame, value: str, k: float = 3.0) -> list[tuple[float, float]]:
    """``(mean, std)`` of every pass that removed something, in order."""
    counts = materialize(
        values.where(F.col(value).isNotNull())
        .groupBy(F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c")),
        "clip-counts",
    )
    passes: list[tuple[float, float]] = []
    keep: Column = F.lit(True)
    while True:
        remaining = counts.where(keep)
        stats = remaining.agg(F.sum("c").alias("n"), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("m")).first()
        if not stats["n"]:
            break
        m = stats["m"]
        var = remaining.agg((F.sum(F.col("c") * (F.col("v") - F.lit(m)) ** 2) / F.sum("c")).alias("var")).first()["var"]
        s = float(var) ** 0.5
        inside = F.abs(F.col("v") - F.lit(m)) <= F.lit(k * s)
        removed = remaining.where(~inside).agg(F.count(F.lit(1)).alias("x")).first()["x"]
        if removed == 0:
            break
        passes.append((m, s))
        keep = keep & inside
    return passes


def within_passes(col: Column, passes: list[tuple[float, float]], k: float = 3.0) -> Column:
    cond = F.lit(True)
    for m, s in passes:
        cond = cond & (F.abs(col - F.lit(m)) <= F.lit(k * s))
    return cond
