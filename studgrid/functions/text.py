"""Scalar expressions for matching names and keys.

Names are looked up the way the catalog's database compares text: case is
ignored and trailing spaces do not count, while leading and inner white
space do.  Keys, in contrast, are always compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: space, tab and line breaks.
_EDGE_SPACE = r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$"


def name_equals(col: Column | str, value: str) -> Column:
    """True where ``col`` equals ``value`` ignoring case and trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c)) == F.lower(F.rtrim(F.lit(value)))


def report_key(col: Column | str) -> Column:
    """A report name's grouping key: lower case without trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def edge_trim(col: Column | str) -> Column:
    """Remove surrounding white space (not only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trimmed_key(col: Column | str) -> Column:
    """Lower case with surrounding white space removed (near-miss matching)."""
    return F.lower(edge_trim(col))
