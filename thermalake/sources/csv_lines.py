"""Uploaded CSV files held as text lines: ``file_name, line_no, line`` (line 1 is the file's header).

Every file names its columns in its own order, so fields are bound by header name per file, not by
position. Lines are split with Spark's CSV parser (``from_csv``: double-quote quoting, doubled quotes
inside), so no Python touches the rows. The headers are joined to their files' lines on ``file_name``;
adaptive execution broadcasts the header table when it is small and splits an oversized file otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.functions.let import let
from thermalake.functions.missing import null_if_missing

# Reading columns and the header names that carry them in uploaded files.
READING_HEADER_NAMES = {
    "id": "id",
    "room_id": "room_id/id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out_in": "out/in",
}
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""}


def split_fields(line: str, width: int) -> Column:
    """The fields of a CSV line as an array of ``width`` strings (missing trailing fields are null)."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    return let(F.from_csv(F.col(line), schema, CSV_OPTIONS), lambda parsed: F.array(*[parsed.getField(f"c{i}") for i in range(width)]))


def header_width(headers: DataFrame) -> int:
    """An upper bound on the field count of any header: its commas plus one (one aggregate row).

    Quoted commas only add trailing null fields, which the binding drops.
    """
    widest = headers.agg(F.max(F.size(F.split(F.col("line"), ",", -1)))).first()[0]
    return max(int(widest or 1), 1)


def bound_fields() -> Column:
    """A line's ``values`` as a map from its file's header ``names``."""
    kept = F.filter(F.arrays_zip("names", "values"), lambda p: p["names"].isNotNull())
    return F.map_from_entries(F.transform(kept, lambda p: F.struct(p["names"], p["values"])))


def bind_by_header(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields``: each data line's fields as a map from its file's header names."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", "line")
    width = header_width(headers)
    names = headers.select("file_name", split_fields("line", width).alias("names"))
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", split_fields("line", width).alias("values"))
    return data.join(names, "file_name").select("file_name", "line_no", bound_fields().alias("fields"))


def reading_texts() -> list[Column]:
    """The reading columns of a line's ``fields`` as text, missing tokens nulled."""
    return [null_if_missing(F.col("fields")[header]).alias(col) for col, header in READING_HEADER_NAMES.items()]


def reading_columns(bound: DataFrame) -> DataFrame:
    """``file_name, line_no, id, room_id, noted_date, temp, out_in`` as text, missing tokens nulled."""
    return bound.select("file_name", "line_no", *reading_texts())
