"""Typing of raw text: ids, zips, dates and amounts typed by people or partners.

Every parser trims blanks, treats empty text as missing and returns NULL for text that
does not parse, so one projection types a whole feed without failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policybook.schema import AMOUNT_TYPE

# A whole number written in digits only: no sign, exponent, separators or final line break.
WHOLE_NUMBER = r"^[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim blanks on both sides; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_present(c: Column | str) -> Column:
    """Not NULL and not empty after trimming."""
    return clean(c).isNotNull()


def parse_whole(c: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """A whole number in digits that fits ``dtype``, else NULL."""
    t = clean(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def parse_id(c: Column | str) -> Column:
    return parse_whole(c, T.LongType())


def parse_zip(c: Column | str) -> Column:
    """Zip text to int; leading zeros are dropped ('02134' is 2134)."""
    return parse_whole(c, T.IntegerType())


def parse_date(c: Column | str) -> Column:
    """Year-month-day text to a date; impossible calendar dates give NULL."""
    t = clean(c)
    return F.when(t.rlike(YEAR_MONTH_DAY), F.try_to_date(t, "yyyy-M-d"))


def parse_amount(c: Column | str, dtype: T.DecimalType = AMOUNT_TYPE) -> Column:
    """Decimal text rounded half up to the scale of ``dtype``; NULL if not a number or too large."""
    t = clean(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(dtype))


def amount_within(amount: Column, max_amount: str | Decimal) -> Column:
    """Absolute value at most ``max_amount``; negative amounts (refunds) are legal."""
    return F.abs(amount) <= F.lit(Decimal(str(max_amount)))


_WHOLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def coerce(c: Column | str, dtype: T.DataType) -> Column:
    """Typed-in text as ``dtype``: NULL where it does not parse or does not fit.

    Whole numbers for integral types, decimals rounded half up to the type's scale,
    year-month-day dates; text stays as it is.
    """
    if isinstance(dtype, T.DecimalType):
        return parse_amount(c, dtype)
    if isinstance(dtype, _WHOLE_TYPES):
        return parse_whole(c, dtype)
    if isinstance(dtype, T.DateType):
        return parse_date(c)
    if isinstance(dtype, T.StringType):
        return _col(c)
    raise TypeError(f"no rule for typing text as {dtype.simpleString()}")
