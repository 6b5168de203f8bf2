"""Running caller-supplied SQL text against the book, with values bound as parameters.

Values are never pasted into the text: named markers (``:name``) are bound through
``spark.sql(text, args)``, so quotes and spaces in a value are ordinary data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from policybook.book import Book


def run_sql(book: Book, text: str, args: dict | None = None) -> DataFrame:
    """Run ``text`` in a session of its own, which has the tables as views under their own names.

    The caller's views stay as they are, also those named like a table.  The session takes over the
    caller's settings.
    """
    session = book.spark.newSession()
    for key, value in book.spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    replace(book, spark=session).register_views()
    return session.sql(text, args=args or {})
