"""Building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.schema import SALES

SALE_COLUMNS = ["purchase_id", "agent_id", "client_id", "policy_id", "date_purchased", "amount"]


def match_scalar(df: DataFrame, column: str, sub: DataFrame) -> DataFrame:
    """Rows of ``df`` where ``column = (sub)``, ``sub`` being a one-column subquery.

    As in SQL, a subquery with no row matches nothing, and one with two or more rows
    fails when the plan runs (SCALAR_SUBQUERY_TOO_MANY_ROWS), even if the values are
    equal.  The check runs inside the query plan; no value passes through the driver.
    """
    return df.where(F.col(column) == sub.scalar())


def distinct_sales(book: Book, rows: DataFrame | None = None) -> DataFrame:
    """Sales with exact copies removed (copies share their purchase_id).

    Removing copies shuffles the whole fact table by purchase_id, so it is skipped
    when the book knows the table's keys are unique (a validated load, extended
    only with fresh keys).  ``rows`` limits it to some of the sales; copies are equal
    rows, so filtering first gives the same result and shuffles less.
    """
    rows = book.sales if rows is None else rows
    if book.has_unique_keys(SALES):
        return rows
    return rows.dropDuplicates(["purchase_id"])
