"""Flattening of pet documents into text tables.

One row per pet record and favourite food (``explode_outer`` keeps records without foods as one row). Each
document is expanded where it is read, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalake.functions.labels import strip_unicode
from thermalake.sources.json_documents import PET_FIELDS

PET_CSV_COLUMNS = ("birthYear", "favFood", "name", "photo", "species")


def _text(c):
    return F.coalesce(F.col(c), F.lit(""))


def pet_records(parsed: DataFrame) -> DataFrame:
    """``doc_id, record_no, name, species, birthYear, photo, n_fav_foods`` per element of ``pets``."""
    rec = parsed.select("doc_id", F.posexplode("pets").alias("pos", "p"))
    foods = F.col("p.favFoods")
    return rec.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        *[F.coalesce(F.col(f"p.{f}"), F.lit("")).alias(f) for f in PET_FIELDS],
        F.when(foods.isNull(), F.lit(0)).otherwise(F.size(foods)).cast("int").alias("n_fav_foods"),
    )


def explode_fav_foods(parsed: DataFrame) -> DataFrame:
    """``doc_id, record_no, food_no, favFood``; a record without foods gives one row with food_no null."""
    rec = parsed.select("doc_id", F.posexplode("pets").alias("pos", "p"))
    foods = rec.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.posexplode_outer("p.favFoods").alias("fpos", "food"),
    )
    return foods.select(
        "doc_id",
        "record_no",
        (F.col("fpos") + 1).cast("int").alias("food_no"),
        _text("food").alias("favFood"),
    )


def flatten_pets(parsed: DataFrame) -> DataFrame:
    """``birthYear, favFood, name, photo, species`` (all text, "" for absent or null values)."""
    rec = parsed.select(F.explode("pets").alias("p"))
    rows = rec.select(*[F.col(f"p.{f}").alias(f) for f in PET_FIELDS], F.explode_outer("p.favFoods").alias("favFood"))
    return rows.select(*[_text(c).alias(c) for c in PET_CSV_COLUMNS])


def species_top_foods(parsed: DataFrame, k: int = 5) -> DataFrame:
    """``species, rank, food, pets``: the ``k`` foods that most pets of each species list, ties by code point.

    Species and foods are compared in lower case without surrounding white space; empty ones are left out. A pet
    counts once for a food that it lists repeatedly. Spark keeps only the first ``k`` of each task before it ranks.
    """
    plain = lambda text: F.lower(strip_unicode(F.coalesce(text, F.lit(""))))
    pets = parsed.select(F.explode("pets").alias("p")).select(
        plain(F.col("p.species")).alias("species"), F.array_distinct(F.transform("p.favFoods", plain)).alias("foods")
    )
    liked = pets.where(F.col("species") != "").select("species", F.explode("foods").alias("food")).where(F.col("food") != "")
    counted = liked.groupBy("species", "food").agg(F.count(F.lit(1)).alias("pets"))
    best_first = Window.partitionBy("species").orderBy(F.desc("pets"), "food")
    return counted.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("species", "rank", "food", "pets")


def align_columns(*frames: DataFrame, default: str = "") -> DataFrame:
    """Rows of all frames under the union of their columns, sorted by code point; gaps are ``default``.

    Rows are not deduplicated.
    """
    if not frames:
        raise ValueError("at least one frame is required")
    columns = sorted({c for f in frames for c in f.columns})
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*[F.coalesce(F.col(c).cast("string"), F.lit(default)).alias(c) for c in columns])
