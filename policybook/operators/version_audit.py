"""Which constraint violations a new version of the book brought or cured.

Two versions usually share most of their files.  Only keys that the other files and removal
lists hold can differ, so only their rows are checked, plus the sales whose parent came or
went.  Versions that share no file of a table have all its rows checked.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.operators.integrity import DOMAIN, FOREIGN_KEY, FOREIGN_KEYS, NOT_NULL, PRIMARY_KEY, domain_flags, parent_flags, required_columns
from policybook.schema import BOOK_TABLES, DEFAULT_MAX_AMOUNT, KEYS, SALES
from policybook.session import materialize


def audit_changes(old: Book, new: Book, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """``table_name``, ``row_key``, ``column_name``, ``rule``, ``change`` for each violation in one version only.

    ``change`` is NEW for a violation that only the new version has, and CURED for one that
    only the old version had.  A violation counts once, however many rows of its key show it.
    Rows without a key are compared as if they shared one.
    """
    keys = {t: changed_keys(old, new, t) for t in BOOK_TABLES}
    if keys[SALES] is not None:
        keys[SALES] = keys[SALES].unionByName(_sales_of_changed_parents(old, new, keys))
    keys = {t: None if k is None else materialize(k.distinct(), "changed-keys") for t, k in keys.items()}
    return reduce(DataFrame.unionByName, [_audit_table(old, new, t, keys[t], max_amount) for t in BOOK_TABLES])


def changed_keys(old: Book, new: Book, table: str) -> DataFrame | None:
    """Every key (``row_key``) whose rows may differ between the versions; None if they share no file of the table."""
    stored = [old.tables[table], new.tables[table]]
    held = [Counter(s.paths for s in t.segments) for t in stored]
    shared = {paths for paths, n in held[0].items() if held[1][paths] == n}
    if not shared:
        return None
    differing = {p for t in stored for s in t.segments if s.paths not in shared for p in s.paths}
    for paths in shared:
        lists = [set(s.removed) for t in stored for s in t.segments if s.paths == paths]
        differing |= set.union(*lists) - set.intersection(*lists)
    key = KEYS[table]
    parts = [old.spark.read.schema(f"{key} bigint").parquet(p) for p in sorted(differing)]
    parts += [rows for t in stored for rows in (t.pending, t.pending_removed) if rows is not None]
    none = old.spark.range(1).where(F.lit(False)).select(F.col("id").alias("row_key"))
    return reduce(DataFrame.unionByName, [p.select(F.col(key).alias("row_key")) for p in parts], none)


def _rows_of(book: Book, table: str, keys: DataFrame | None) -> DataFrame:
    rows = book.df(table)
    return rows if keys is None else rows.join(keys, F.col(KEYS[table]).eqNullSafe(F.col("row_key")), "left_semi")


def _sales_of_changed_parents(old: Book, new: Book, keys: dict[str, DataFrame | None]) -> DataFrame:
    """Keys of the sales, in either version, that name a parent which only one version has."""
    found = []
    for column, _, parent_column, parent in FOREIGN_KEYS:
        sides = [_rows_of(b, parent, keys[parent]).select(F.col(parent_column).alias("parent"), F.lit(b is new).alias("is_new")) for b in (old, new)]
        once = sides[0].unionByName(sides[1]).groupBy("parent").agg(F.min("is_new").alias("a"), F.max("is_new").alias("b")).where("a = b")
        once = materialize(once.select("parent"), "changed-parents")
        found += [b.sales.join(once, F.col(column) == F.col("parent"), "left_semi").select(F.col(KEYS[SALES]).alias("row_key")) for b in (old, new)]
    return reduce(DataFrame.unionByName, found)


def _audit_table(old: Book, new: Book, table: str, keys: DataFrame | None, max_amount: str | Decimal) -> DataFrame:
    """Both versions meet in one grouping by key, which holds each rule's answer for either version."""
    sides = []
    for book in (old, new):
        rows = _rows_of(book, table, keys)
        sides.append((parent_flags(book, rows) if table == SALES else rows).withColumn("_new", F.lit(book is new)))
    key = KEYS[table]
    broken: list[tuple[str, str, Column]] = [(c, NOT_NULL, F.col(c).isNull()) for c in required_columns(table)]
    broken += [(c, DOMAIN, condition) for c, condition in domain_flags(table, max_amount).items()]
    if table == SALES:
        broken += [(c, FOREIGN_KEY, F.col(f"{c}_orphan")) for c, *_ in FOREIGN_KEYS]

    def answers(of_version: Column) -> Column:
        any_row = [F.coalesce(F.bool_or(of_version & condition), F.lit(False)) for _, _, condition in broken]
        return F.array((F.count_if(of_version) > 1) & F.col(key).isNotNull(), *any_row)

    names = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")) for c, r in [(key, PRIMARY_KEY), *[b[:2] for b in broken]]])
    both = sides[0].unionByName(sides[1]).groupBy(key).agg(answers(~F.col("_new")).alias("before"), answers(F.col("_new")).alias("after"))
    each = both.select(F.col(key).alias("row_key"), F.explode(F.arrays_zip(names.alias("name"), "before", "after")).alias("v"))
    return each.where("v.before <> v.after").select(
        F.lit(table).alias("table_name"), "row_key", "v.name.column_name", "v.name.rule", F.when(F.col("v.after"), "NEW").otherwise("CURED").alias("change")
    )
