"""Exact and approximate percentiles that hold at any scale.

``exact_percentiles`` returns the value at 0-based position ``(n - 1) * q`` of the sorted values,
linearly interpolated between neighbours (the definition pandas and numpy use by default).

1. The input is compacted to ``(group, value, count)`` (partial aggregation runs map-side) and written
   once to the checkpoint folder, so the raw rows are scanned exactly once.
2. Each group's distinct values are cut into ranges with a mergeable quantile sketch; rows are counted per
   range; the running totals locate the ranges holding the needed ranks; only those ranges are sorted. The
   number of ranges grows with the distinct values, so that a single sort sees about ``range_values`` of
   them, and doesn't affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalake.session import materialize


def ranks(n: Column, q: float) -> tuple[Column, Column, Column]:
    """1-based ranks of the lower and upper neighbour and the interpolation fraction for ``q``."""
    pos = (n - 1).cast("double") * F.lit(float(q))
    base = F.floor(pos)
    lower = base + 1
    upper = F.least(lower + 1, n)
    return lower, upper, pos - base


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, as grouping treats it."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    range_values: int = 100_000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group of ``by`` (or one row overall): ``*by, n, <names...>``.

    ``n`` counts the non-null values, repeats included. A null key forms its own group. With no
    grouping, exactly one row is returned, with ``n = 0`` and null percentiles for empty input.
    """
    if len(probs) != len(names):
        raise ValueError("one name per probability is required")
    _require_range(range_values)
    counts = materialize(value_counts(df, value, by), "value-counts")
    return percentiles_of_counts(counts, probs, names, by, range_values, accuracy)


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, _v, _c``: each group's distinct non-null values with their counts (map-side combined)."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def percentiles_of_counts(
    counts: DataFrame,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    range_values: int = 100_000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact percentiles from a written ``*by, _v, _c`` table (see ``value_counts``)."""
    _require_range(range_values)
    keys = list(by)
    counts = counts.select(*keys, "_v", "_c")
    widest = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return _percentiles_by_range(counts, keys, probs, names, 2 + widest // range_values, accuracy)


def _require_range(range_values: int) -> None:
    if range_values < 1:
        raise ValueError(f"range_values must be 1 or more, not {range_values}")


def _percentiles_by_range(
    counts: DataFrame, keys: list[str], probs: Sequence[float], names: Sequence[str], buckets: int, accuracy: int
) -> DataFrame:
    fracs = [i / buckets for i in range(1, buckets)]
    sketch = F.struct(F.sum("_c").alias("_n"), F.percentile_approx("_v", fracs, accuracy).alias("_edges"))
    if keys:
        edges = counts.groupBy(*keys).agg(sketch.alias("_s"))
        with_sketch = _join(counts, edges, keys)
    else:
        # One global sketch, evaluated once as a scalar subquery: no join with the counts.
        with_sketch = counts.select("_v", "_c", counts.agg(sketch.alias("_s")).scalar().alias("_s"))
    bucketed = with_sketch.select(*keys, "_v", "_c", "_s._n", "_s._edges").withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col("_v")))
    )

    # Row count per value range; a group has at most `buckets` of them.
    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_start", F.coalesce(F.sum("_bc").over(before), F.lit(0)))

    def holds(rank: Column, prev: str, width: str) -> Column:
        return (F.col(prev) < rank) & (rank <= F.col(prev) + F.col(width))

    wanted = F.lit(False)
    for q in probs:
        lower, upper, _ = ranks(F.col("_n"), q)
        wanted = wanted | holds(lower, "_start", "_bc") | holds(upper, "_start", "_bc")
    needed = per_bucket.where(wanted).select(*keys, "_b", "_start")

    # Exact ranks inside the needed ranges only.
    running = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        _join(bucketed.select(*keys, "_b", "_v", "_c", "_n"), needed, [*keys, "_b"])
        .withColumn("_cum", F.col("_start") + F.sum("_c").over(running))
        .withColumn("_prev", F.col("_cum") - F.col("_c"))
    )
    picks = [F.first("_n").alias("_n")]
    for i, q in enumerate(probs):
        lower, upper, _ = ranks(F.col("_n"), q)
        picks.append(F.max(F.when(holds(lower, "_prev", "_c"), F.col("_v"))).alias(f"_lo{i}"))
        picks.append(F.max(F.when(holds(upper, "_prev", "_c"), F.col("_v"))).alias(f"_hi{i}"))
    neighbours = ranked.groupBy(*keys).agg(*picks)

    cols = []
    for i, (q, name) in enumerate(zip(probs, names)):
        _, _, frac = ranks(F.col("_n"), q)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        cols.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n")
    return neighbours.select(*keys, n, *cols)


def approx_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """``*by, n, <names...>`` from Spark's mergeable quantile sketch.

    The rank error is at most ``n / accuracy``; every returned value is one of the input values.
    ``n`` is exact.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_p"),
    )
    return agg.select(*by, "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(names)])
