"""CSV sinks with an exact dialect.

Large outputs are written as a directory of text part files: ``part-00000`` holds only the header line
and the data parts follow, so the part files read in name order form one CSV with a single header,
while every executor writes its own part in parallel. Small ranked reports go to one file with their
lines in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.functions.csvtext import csv_header, csv_line
from thermalake.session import materialize


def csv_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``line``: each row as one CSV line in the column order given."""
    return df.select(csv_line(*columns).alias("line"))


def write_csv_lines(body: DataFrame, path: str, header: Sequence[str], line_sep: str = "\r\n", from_written: bool = False) -> int:
    """Replace the CSV at ``path`` by ``header`` and the one text column of ``body``; returns the number of rows.

    The lines are first written aside, so a run that fails on its data leaves the previous CSV as it is. With
    ``from_written``, ``body`` only formats a written table and needs no such copy.
    """
    spark = body.sparkSession
    ready = body.toDF("value") if from_written else materialize(body.toDF("value"), "csv-lines")
    head = spark.createDataFrame([(csv_header(list(header)),)], "value string").coalesce(1)
    # Union keeps the partitions of its first input first, so the header becomes part-00000.
    head.unionAll(ready).write.mode("overwrite").option("lineSep", line_sep).text(path)
    return ready.count()


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    header: Sequence[str] | None = None,
    line_sep: str = "\r\n",
    from_written: bool = False,
) -> int:
    """Replace ``path`` by the rows of ``df`` as CSV text (minimal quoting, UTF-8, no BOM); returns their number."""
    return write_csv_lines(df.select(csv_line(*columns)), path, header or columns, line_sep, from_written)


def write_ordered_report(lines: DataFrame, path: str, order_by: str = "line_no", line_sep: str = "\n") -> None:
    """Write a small report's ``line`` column to one file, lines in ``order_by`` order."""
    (
        lines.repartition(1)
        .sortWithinPartitions(order_by)
        .select(F.col("line").alias("value"))
        .write.mode("overwrite")
        .option("lineSep", line_sep)
        .text(path)
    )
