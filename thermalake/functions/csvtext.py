"""CSV text with minimal double-quote quoting, built as a Column.

A field holding a comma, a double quote, CR or LF is wrapped in double quotes with inner quotes doubled;
every other field, the empty one included, is written bare. Building the line in the JVM keeps the
bytes exact: Spark's own CSV writer rewrites line breaks inside quoted fields to its line separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(col: Column | str) -> Column:
    c = F.coalesce((F.col(col) if isinstance(col, str) else col).cast("string"), F.lit(""))
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(c)


def csv_line(*cols: Column | str) -> Column:
    """One CSV line (without its line end) from the given columns, nulls written as empty fields."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def csv_line_of(values: Column) -> Column:
    """One CSV line from an array of texts."""
    return F.array_join(F.transform(values, csv_field), ",")


def csv_header(names: list[str]) -> str:
    """The header line for the given column names, quoted by the same rule as the data."""
    out = []
    for n in names:
        if any(ch in n for ch in ',"\r\n'):
            out.append('"' + n.replace('"', '""') + '"')
        else:
            out.append(n)
    return ",".join(out)
