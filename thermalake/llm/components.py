"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.session import materialize


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node seen from ``u``: the larger ones, or the smaller ones and ``u``."""
    if larger:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        return both.join(least, "u").where("v > u").select("v", "least")
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").where("v != least").select("v", "least").union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links`` (``a``, ``b``; longs).

    Alternates two steps that replace links by links to ever smaller nodes until each component is a star;
    their number grows with the logarithm of the graph's diameter. Each round is written once.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    state = None
    while True:
        links = _point_to_least(links, larger=True).toDF("u", "v").distinct()
        links = materialize(_point_to_least(links, larger=False).toDF("u", "v").where("u != v").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.toDF("node", "component").union(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
