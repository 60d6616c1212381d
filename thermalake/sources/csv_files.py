"""CSV files on storage.

* ``read_csv_lines`` reads every file under a path as ``file_name, line_no, line`` (each file whole, split
  into numbered lines in Spark), the layout the header-bound scan in ``sources.csv_lines`` takes. Files
  may name their columns in any order.
* ``read_written_csv`` reads back a CSV directory written by ``operators.sinks.write_csv`` (the header
  line alone in the first part): fields are parsed by Spark's CSV reader with the known column names,
  quoted line breaks included, and the header row is dropped. ``written_header`` gives its column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITTEN_DIALECT = dict(header=False, quote='"', escape='"', multiLine=True, nullValue="\u0000", emptyValue="")


def decoded_path(path: Column) -> Column:
    """A file's path as it is on disk; file metadata gives it as a URI, with a space as ``%20``."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _relative(path_col, root: str):
    plain = F.regexp_replace(path_col, "^file:(//)?", "")
    base = root.rstrip("/") + "/"
    for prefix in ("file://", "file:"):
        if base.startswith(prefix):
            base = base[len(prefix):]
    return F.when(plain.startswith(base), F.expr(f"substring(regexp_replace(_path, '^file:(//)?', ''), {len(base) + 1})")).otherwise(plain)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` for every file under ``folder`` (names relative to it)."""
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(decoded_path(F.col("_metadata.file_path")).alias("_path"), "value")
    )
    lines = files.select(
        _relative(F.col("_path"), folder).alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def written_header(spark: SparkSession, path: str, line_sep: str = "\r\n") -> list[str]:
    """The column names of a CSV directory written by ``operators.sinks.write_csv``."""
    return list(spark.read.options(**WRITTEN_DIALECT, lineSep=line_sep).csv(f"{path}/part-00000*").first())


def read_written_csv(spark: SparkSession, path: str, header: Sequence[str], line_sep: str = "\r\n") -> DataFrame:
    """The rows of a CSV directory written with ``header``; every field is text, empty fields are ""."""
    schema = ", ".join(f"c{i} STRING" for i in range(len(header)))
    rows = (
        spark.read.schema(schema)
        .options(**WRITTEN_DIALECT, lineSep=line_sep)
        .csv(path)
    )
    # The header is the one line of the first part file.
    first_part = F.col("_metadata.file_name").startswith("part-00000")
    is_header = first_part
    for i, name in enumerate(header):
        is_header = is_header & (F.col(f"c{i}") == F.lit(name))
    data = rows.where(~F.coalesce(is_header, F.lit(False)))
    return data.select(*[F.coalesce(F.col(f"c{i}"), F.lit("")).alias(name) for i, name in enumerate(header)])
