"""Columns of food records, named from the tags of their children.

* ``calories`` gives ``calories_total`` and ``calories_fat`` from its attributes ("" when absent);
* ``vitamins``, ``minerals`` and every other child with elements of its own is a group: each element in it gives
  ``<group>_<tag>``, one level deep;
* any other child is a leaf and gives a column of its own name.

A column that a record sets more than once keeps the last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.functions.let import let
from thermalake.functions.parse import to_double

ENERGY_TAG = "calories"
ENERGY_ATTRIBUTES = ("total", "fat")
GROUP_TAGS = ("vitamins", "minerals")


def _cell(column: Column, value: Column, kind: str, group: Column | None = None) -> Column:
    grp = F.lit(None).cast("string") if group is None else group
    return F.struct(column.alias("column"), value.alias("value"), F.lit(kind).alias("kind"), grp.alias("grp"))


def _attribute(child: Column, name: str) -> Column:
    return F.coalesce(child["attributes"][name], F.lit(""))


def _cells_of(child: Column) -> Column:
    """The cells that one child sets."""
    tag = child["tag"]
    energy = F.array(*[_cell(F.lit(f"{ENERGY_TAG}_{a}"), _attribute(child, a), "attribute") for a in ENERGY_ATTRIBUTES])
    group = F.transform(child["parts"], lambda part: _cell(F.concat_ws("_", tag, part["tag"]), part["text"], "group", tag))
    leaf = F.array(_cell(tag, child["text"], "leaf"))
    is_group = tag.isin(*GROUP_TAGS) | (F.size(child["parts"]) > 0)
    return F.when(tag == ENERGY_TAG, energy).when(is_group, group).otherwise(leaf)


def _last_of_each_name(cells: Column) -> Column:
    """The cells that no later cell of the same column replaces, last one first."""
    found_last = lambda found, names: F.filter(found, lambda cell, i: F.array_position(names, cell["column"]) == i + 1)
    return let(F.reverse(cells), lambda found: let(found["column"], lambda names: found_last(found, names)))


def with_cells(records: DataFrame, *more: str) -> DataFrame:
    """``doc_id, record_no, cells``: each record's cells (column, value, kind, grp), one for each column.

    Columns of ``records`` named in ``more`` stay.
    """
    every = F.flatten(F.transform("children", _cells_of))
    return records.select("doc_id", "record_no", *more, _last_of_each_name(every).alias("cells"))


def food_cells(records: DataFrame) -> DataFrame:
    """``doc_id, record_no, column, value, kind, grp``: one row per column that a record sets."""
    return with_cells(records).select("doc_id", "record_no", F.inline("cells"))


def energy_attributes(records: DataFrame) -> DataFrame:
    """``doc_id, record_no, calories_total, calories_fat`` of each record's last calories child ("" without one)."""
    last = F.try_element_at(F.filter("children", lambda child: child["tag"] == ENERGY_TAG), F.lit(-1))
    return records.select("doc_id", "record_no", *[_attribute(last, a).alias(f"{ENERGY_TAG}_{a}") for a in ENERGY_ATTRIBUTES])


def repeated_tags(records: DataFrame) -> DataFrame:
    """``doc_id, record_no, tag, occurrences`` of tags that a record's direct children share."""
    tags = records.withColumn("tags", F.col("children.tag")).withColumn("tag", F.explode(F.array_distinct("tags")))
    occurrences = F.size(F.filter("tags", lambda t: t == F.col("tag")))
    return tags.select("doc_id", "record_no", "tag", occurrences.alias("occurrences")).where("occurrences > 1")


def daily_value_percents(records: DataFrame) -> DataFrame:
    """What percentage of its document's daily value each record supplies, a row for each nutrient that both state.

    ``records`` come with their document's ``daily_values``, so the two branches of a document meet without a join.
    Only decimal numbers count, and no daily value of 0.
    """
    cells = with_cells(records, "daily_values").select("doc_id", "record_no", "daily_values", F.explode("cells").alias("cell"))
    stated = cells.where(F.col("cell.kind") == "leaf").select(
        "doc_id", "record_no", F.col("cell.column").alias("nutrient"), to_double("cell.value").alias("amount"), F.col("daily_values")[F.col("cell.column")].alias("daily")
    )
    both = stated.select("doc_id", "record_no", "nutrient", "amount", to_double("daily.text").alias("daily_value"), F.col("daily.units").alias("units"))
    valued = both.where(F.col("amount").isNotNull() & (F.col("daily_value") != 0))
    return valued.withColumn("percent", 100 * F.col("amount") / F.col("daily_value"))


def column_names(cells: DataFrame) -> list[str]:
    """All columns that ``with_cells`` found, sorted by code point: as many as the documents have kinds of tags."""
    return sorted(r["column"] for r in cells.select(F.explode("cells.column").alias("column")).distinct().collect())


def wide_values(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """``values``: each record's texts under ``names``, in that order; "" where it sets none."""
    by_name = F.map_from_entries(F.transform("cells", lambda cell: F.struct(cell["column"], cell["value"])))
    header = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    return cells.select(by_name.alias("by_name")).select(
        F.transform(header, lambda name: F.coalesce(F.col("by_name")[name], F.lit(""))).alias("values")
    )


def wide_rows(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """One text column for each of ``names``, which may hold dots or differ only by case."""
    values = wide_values(cells, names)
    return values.select(*[F.col("values")[i].alias(name) for i, name in enumerate(names)])
