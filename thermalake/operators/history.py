"""History of delivered readings: which values each id had between which deliveries, and which never reached the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("room_id", "noted_date", "temp", "out_in")


def version_history(deliveries: DataFrame) -> DataFrame:
    """``id``, its values, ``valid_from`` and ``valid_to`` for every version of every id.

    ``deliveries`` holds conformed readings with ``delivered_on``. A version starts at an id's first delivery and at
    each later one that brings other values; deliveries that lack the id change nothing. ``valid_to`` is the start of
    the next version, null for the last. One shuffle by id serves both steps; copies in a delivery need no step of
    their own, as they come next to each other.
    """
    in_order = Window.partitionBy("id").orderBy("delivered_on", *VALUES)
    rows = deliveries.select("id", *VALUES, "delivered_on")
    before = F.lag(F.struct("delivered_on", *VALUES)).over(in_order)
    changed = F.lit(False)
    for name in VALUES:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    new_delivery = ~F.col("delivered_on").eqNullSafe(F.col("_before.delivered_on"))
    starts = rows.withColumn("_before", before).where(F.col("_before").isNull() | (new_delivery & changed)).drop("_before")
    by_start = Window.partitionBy("id").orderBy("delivered_on")
    return starts.select("id", *VALUES, F.col("delivered_on").alias("valid_from"), F.lead("delivered_on").over(by_start).alias("valid_to"))


def missed_by_reloads(deliveries: DataFrame, days_back: int = 3) -> DataFrame:
    """``id, last_delivered, noted_date, temp, status`` of ids whose latest values the target table lacks.

    Every delivery replaced the target's days from ``days_back`` days before it on, so a delivered row is still there
    if it lies in its own delivery's window and before that of the next one. ``status`` is ``outdated`` when another
    row of the id is there, else ``missing``. Undated rows are never loaded. Equal rows of an id are brought together
    first, so that an id in all deliveries is never gathered.
    """
    window = F.date_sub("delivered_on", days_back)
    days = deliveries.select("delivered_on").distinct()  # one row for each delivery
    windows = days.select("delivered_on", window.alias("_from"), F.lead(window).over(Window.orderBy("delivered_on")).alias("_until"))
    there = (F.col("noted_date") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("noted_date") < F.col("_until")))
    placed = deliveries.join(windows, "delivered_on").withColumn("_there", F.coalesce(there, F.lit(False)))
    versions = placed.groupBy("id", *VALUES).agg(F.max("delivered_on").alias("delivered_on"), F.max("_there").alias("_there"))
    latest = F.max(F.struct("delivered_on", *VALUES, "_there")).alias("latest")
    ids = versions.groupBy("id").agg(latest, F.max("_there").alias("_any"))
    status = F.when(F.col("_any"), "outdated").otherwise("missing")
    return ids.where("NOT latest._there").select("id", F.col("latest.delivered_on").alias("last_delivered"), "latest.noted_date", "latest.temp", status.alias("status"))
