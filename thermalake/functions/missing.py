"""Missing-value tokens of sensor CSV exports.

Text cells that stand for a missing value are matched exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The NA spellings that common CSV readers (pandas' default na_values) treat as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(col: Column | str) -> Column:
    """True when the text is null or one of the missing tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """The text itself, or null when it is a missing token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_TOKENS), c)
