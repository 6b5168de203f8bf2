"""Calendar helpers for purchase dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_year(c: Column | str) -> Column:
    """The calendar year of a purchase date, as an int (NULL for a NULL date)."""
    return F.year(F.col(c) if isinstance(c, str) else c)
