"""Comparison of two versions of the book, to review a load or a night's changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.schema import BOOK_TABLES, KEYS, SCHEMAS


def compare_versions(old: Book, new: Book) -> DataFrame:
    """``table_name``, ``row_key``, ``change``, ``changed_columns`` for every key that differs.

    ``change`` is ADDED, REMOVED or CHANGED; only CHANGED rows list columns.  NULL equals NULL,
    and exact copies count once.  If different rows share a key, the smallest of each version
    is compared.
    """
    return reduce(DataFrame.unionByName, [_compare_table(old, new, t) for t in BOOK_TABLES])


def _compare_table(old: Book, new: Book, table: str) -> DataFrame:
    key, columns = KEYS[table], SCHEMAS[table].fieldNames()
    both = old.df(table).withColumn("version", F.lit("old")).unionByName(new.df(table).withColumn("version", F.lit("new")))
    # Both versions meet in one grouping by key, so neither is joined.
    side = lambda version: F.min(F.when(F.col("version") == version, F.struct(*columns))).alias(version)
    rows = both.groupBy(key).agg(side("old"), side("new"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    changed = F.array_compact(F.array(*differs))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(F.size(changed) > 0, "CHANGED")
    return rows.select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_key"), change.alias("change"), changed.alias("changed_columns")
    ).where("change is not null").withColumn("changed_columns", F.when(F.col("change") == "CHANGED", F.col("changed_columns")))
