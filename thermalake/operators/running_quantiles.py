"""Exact percentiles of all values up to each day, kept up to date from stored counts.

The state is a table of value counts for each day. New readings add their counts, and every day's percentiles follow
from the counts alone: readings are never read twice. A late reading counts on its own day and so changes that day and
the later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalake.operators.loads import overwrite_mode
from thermalake.operators.quantiles import ranks
from thermalake.session import materialize


def add_value_counts(values: DataFrame, table: str, batch: str) -> None:
    """Add the counts of ``values`` (``day``, ``value``) to the state ``table``, which is created when absent.

    A batch that is added again replaces what it added before. Rows without a day or value are ignored.
    """
    spark = values.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (day DATE, value DOUBLE, n BIGINT, batch STRING) USING parquet PARTITIONED BY (batch)")
    present = values.where(F.col("day").isNotNull() & F.col("value").isNotNull())
    counts = present.groupBy("day", F.col("value").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    with overwrite_mode(spark, "dynamic"):
        counts.withColumn("batch", F.lit(batch)).write.insertInto(table, overwrite=True)


def _to_date(counts: DataFrame, keys: Sequence[str], days: DataFrame) -> DataFrame:
    """``*keys, day, upto``: for each key and every one of ``days``, the sum of ``n`` up to that day."""
    every_day = days.agg(F.collect_list("day")).scalar()
    grid = counts.select(*keys).distinct().select(*keys, every_day.alias("days")).select(*keys, F.explode("days").alias("day"))
    own = counts.groupBy(*keys, "day").agg(F.sum("n").alias("n"))
    upto = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy(*keys).orderBy("day"))
    return grid.join(own, [*keys, "day"], "left").select(*keys, "day", upto.alias("upto"))


def percentiles_to_date(spark: SparkSession, table: str, probs: Sequence[float], names: Sequence[str], ranges: int = 500, since=None) -> DataFrame:
    """``day, n, *names`` for every day with a value (from ``since`` on, if given), from the state ``table``.

    The percentiles are those of ``quantiles.exact_percentiles`` over all values up to the day. Values are cut into
    ``ranges``; counts by range and day show in which ranges a day's ranks lie, and only the values of those ranges are
    followed day by day. So the work grows with the days and with the distinct values, not with the readings.
    """
    stored = spark.table(table).groupBy("day", "value").agg(F.sum("n").alias("n"))
    edges = spark.table(table).select("value").distinct().agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10_000)).scalar()
    with_edges = stored.select("day", "value", "n", edges.alias("edges"))
    counts = materialize(with_edges.select("day", "value", "n", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("range")), "ranged-counts")
    days = counts.select("day").distinct()

    by_range = Window.partitionBy("day").orderBy("range")
    below = F.coalesce(F.sum("upto").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spread = _to_date(counts, ["range"], days).select("day", "range", "upto", below.alias("below"), F.sum("upto").over(Window.partitionBy("day")).alias("n"))
    if since is not None:
        spread = spread.where(F.col("day") >= F.lit(since))
    holds = lambda rank, before, width: (F.col(before) < rank) & (rank <= F.col(before) + F.col(width))
    wanted = F.lit(False)
    for q in probs:
        for rank in ranks(F.col("n"), q)[:2]:
            wanted = wanted | holds(rank, "below", "upto")
    needed = materialize(spread.where(wanted).select("day", "range", "below", "n"), "needed-ranges")

    close = counts.join(needed.select("range").distinct(), "range", "left_semi")
    followed = _to_date(close, ["range", "value"], days).where("upto > 0").join(needed, ["day", "range"])
    by_value = Window.partitionBy("day", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = followed.withColumn("before", F.col("below") + F.sum("upto").over(by_value) - F.col("upto"))
    picks = [F.max(F.when(holds(rank, "before", "upto"), F.col("value"))).alias(f"_{i}_{j}") for i, q in enumerate(probs) for j, rank in enumerate(ranks(F.col("n"), q)[:2])]
    found = placed.groupBy("day").agg(F.first("n").alias("n"), *picks)
    between = lambda i, q: F.when(F.col(f"_{i}_0") == F.col(f"_{i}_1"), F.col(f"_{i}_0")).otherwise(F.col(f"_{i}_0") + (F.col(f"_{i}_1") - F.col(f"_{i}_0")) * ranks(F.col("n"), q)[2])
    return found.select("day", "n", *[between(i, q).alias(name) for i, (q, name) in enumerate(zip(probs, names))])
