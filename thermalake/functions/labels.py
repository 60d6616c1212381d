"""Placement labels: strip Unicode white space and lower-case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermalake.functions.missing import null_if_missing

# Leading or trailing white space in the Unicode sense (tabs, line breaks, no-break spaces) plus the
# information separators U+001C..U+001F, which Python's str.strip() also removes.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, STRIP_PATTERN, "")


def normalize_label(col: Column | str) -> Column:
    """Lower-cased label without surrounding white space; null for a missing label.

    Inner characters stay, so ``'i n'`` stays ``'i n'``.
    """
    return F.lower(strip_unicode(null_if_missing(col)))
