"""Text normalisation and comparison.

Names, cities and lines of cover are compared case-insensitively and without
trailing blanks, the way the original single-server application relied on its
collation.  Leading blanks, inner blanks, accents and punctuation stay significant.
Storing normalised text keeps equality filters pushable to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Upper-case (Unicode) and strip trailing blanks."""
    return F.upper(F.rtrim(_col(c)))


def text_equals(c: Column | str, value: str | None) -> Column:
    """True where the column matches ``value`` after both are normalised."""
    if value is None:
        return F.lit(False)
    return normalize_text(c) == normalize_text(F.lit(value))


def is_missing(c: Column | str) -> Column:
    """NULL, or empty once trailing blanks are removed."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == "")


def too_long(c: Column | str, limit: int) -> Column:
    """Text longer than ``limit`` characters after trailing blanks are removed."""
    return F.length(F.rtrim(_col(c))) > limit
