"""The book: the four stored tables as one immutable bundle of DataFrames.

A stored table is a list of segments.  A segment is a set of Parquet folders of rows
plus the folders of keys removed from those rows since they were written.  Appending
rows adds a segment; removing rows (a cancelled sale) writes only the removed keys.
A change therefore costs what it changes, not the size of the table, and every
earlier version stays readable.  ``compact`` rewrites a table as one clean segment
when the removal lists grow long.

A written book version is a folder holding a small manifest (``_book.parquet``) that
names each table's segments and the next free ids, so later runs continue numbering
where earlier runs stopped.  A plain folder of ``<table>.parquet`` extracts also
opens as a book.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.operators.ids import next_free_ids
from policybook.schema import BOOK_TABLES, KEYS, SCHEMAS
from policybook.session import path_exists

MANIFEST = "_book.parquet"
#: The next free ids stored beside plain table extracts.
COUNTERS = "_next_ids.parquet"
MANIFEST_SCHEMA = (
    "table_name string, segment int, paths array<string>, removed array<string>, next_id bigint, unique_keys boolean, counted boolean"
)


@dataclass(frozen=True)
class Segment:
    """Rows written in ``paths``, less the keys listed in the ``removed`` folders."""

    paths: tuple[str, ...]
    removed: tuple[str, ...] = ()


@dataclass(frozen=True)
class StoredTable:
    """A table: written segments, plus rows and removed keys pending a write.

    ``unique_keys`` records that no two rows of the whole table share a key, so
    readers may skip removing exact copies - a full shuffle of the table.  It holds
    for validated loads and stays true while only rows with fresh keys are added.
    """

    segments: tuple[Segment, ...] = ()
    pending: DataFrame | None = None
    pending_removed: DataFrame | None = None
    unique_keys: bool = False


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class Book:
    spark: SparkSession
    tables: dict[str, StoredTable]
    next_ids: dict[str, int] = field(default_factory=dict)
    #: Whether ``next_ids`` lie above every key written so far, so that no key needs to be read for them.
    counted: bool = False

    def _keys(self, table: str, paths: tuple[str, ...]) -> DataFrame:
        key = KEYS[table]
        return self.spark.read.schema(f"{key} bigint").parquet(*paths)

    def df(self, table: str) -> DataFrame:
        stored = self.tables[table]
        key = KEYS[table]
        parts = []
        for seg in stored.segments:
            rows = self.spark.read.schema(SCHEMAS[table]).parquet(*seg.paths)
            removed = [self._keys(table, seg.removed)] if seg.removed else []
            if stored.pending_removed is not None:
                removed.append(stored.pending_removed.select(key))
            if removed:
                rows = rows.join(_union(removed), key, "left_anti")
            parts.append(rows)
        if stored.pending is not None:
            parts.append(stored.pending.select(*SCHEMAS[table].fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return _union(parts)

    def key_history(self, table: str) -> DataFrame:
        """Every key the table has held: written keys, removed ones included, and pending keys.

        Removal only lists keys, so the written segments still hold removed rows;
        this is what a new id must stay clear of.
        """
        stored = self.tables[table]
        key = KEYS[table]
        parts = [self._keys(table, seg.paths) for seg in stored.segments]
        if stored.pending is not None:
            parts.append(stored.pending.select(key))
        if stored.pending_removed is not None:
            parts.append(stored.pending_removed.select(key))
        if not parts:
            return self.spark.createDataFrame([], f"{key} bigint")
        return _union(parts)

    @property
    def policy(self) -> DataFrame:
        return self.df("policy_catalog")

    @property
    def agents(self) -> DataFrame:
        return self.df("agents")

    @property
    def clients(self) -> DataFrame:
        return self.df("policyholders")

    @property
    def sales(self) -> DataFrame:
        return self.df("policies_sold")

    def _with(self, table: str, stored: StoredTable) -> "Book":
        return replace(self, tables={**self.tables, table: stored})

    def has_unique_keys(self, table: str) -> bool:
        return self.tables[table].unique_keys

    def append(self, table: str, rows: DataFrame, fresh_keys: bool = False) -> "Book":
        """A new book whose ``table`` also holds ``rows``; stored segments are reused.

        ``fresh_keys`` promises that the rows' keys are unique and held by no row
        of the table, which keeps a table with unique keys marked as such.
        """
        stored = self.tables[table]
        rows = rows.select(*SCHEMAS[table].fieldNames())
        pending = rows if stored.pending is None else stored.pending.unionByName(rows)
        return self._with(table, replace(stored, pending=pending, unique_keys=stored.unique_keys and fresh_keys))

    def remove(self, table: str, keys: DataFrame) -> "Book":
        """A new book without the rows (all copies) whose key is in ``keys``."""
        stored = self.tables[table]
        key = KEYS[table]
        keys = keys.select(F.col(key).cast("long").alias(key)).where(F.col(key).isNotNull())
        pending = stored.pending
        if pending is not None:
            pending = pending.join(keys, key, "left_anti")
        removed = keys if stored.pending_removed is None else stored.pending_removed.unionByName(keys)
        return self._with(table, StoredTable(stored.segments, pending, removed, stored.unique_keys))

    def with_segment(self, table: str, paths: tuple[str, ...], fresh_keys: bool = False) -> "Book":
        """A new book whose ``table`` also holds the rows already written in ``paths``."""
        stored = self.tables[table]
        return self._with(
            table,
            replace(stored, segments=stored.segments + (Segment(tuple(paths)),), unique_keys=stored.unique_keys and fresh_keys),
        )

    def rewrite(self, table: str, rows: DataFrame, unique_keys: bool = False) -> "Book":
        """A new book whose ``table`` holds exactly ``rows``."""
        return self._with(table, StoredTable((), rows.select(*SCHEMAS[table].fieldNames()), unique_keys=unique_keys))

    def with_counters(self) -> "Book":
        """This book with the next free id of each table; its keys are read only if no version stored the ids."""
        return replace(self, next_ids=next_free_ids(self), counted=True)

    def with_next_ids(self, next_ids: dict[str, int]) -> "Book":
        return replace(self, next_ids={**self.next_ids, **next_ids})

    def register_views(self) -> None:
        """Expose the four tables as temporary views under their own names."""
        for t in BOOK_TABLES:
            self.df(t).createOrReplaceTempView(t)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def stored_counters(spark: SparkSession, folder: str) -> dict[str, int]:
    """The next free ids saved with a folder of extracts; none if nobody saved them."""
    path = f"{folder.rstrip('/')}/{COUNTERS}"
    if not path_exists(spark, path):
        return {}
    return {r[0]: r[1] for r in spark.read.parquet(path).groupBy("table_name").agg(F.max("next_id")).collect()}


def read_book(spark: SparkSession, folder: str) -> Book:
    """Open a book: a written version (with a manifest) or a folder of table extracts."""
    manifest = f"{folder.rstrip('/')}/{MANIFEST}"
    if path_exists(spark, manifest):
        rows = spark.read.parquet(manifest).orderBy("table_name", "segment").collect()
        segments: dict[str, list[Segment]] = {t: [] for t in BOOK_TABLES}
        next_ids: dict[str, int] = {}
        unique = {t: False for t in BOOK_TABLES}
        counted = "counted" in rows[0].asDict() and all(r["counted"] for r in rows)
        for r in rows:
            if r["paths"]:
                segments[r["table_name"]].append(Segment(tuple(r["paths"]), tuple(r["removed"] or ())))
            if r["next_id"] is not None:
                next_ids[r["table_name"]] = r["next_id"]
            if r["segment"] == 0 and "unique_keys" in r.asDict():
                unique[r["table_name"]] = bool(r["unique_keys"])
        return Book(spark, {t: StoredTable(tuple(segments[t]), unique_keys=unique[t]) for t in BOOK_TABLES}, next_ids, counted)
    return Book(spark, {t: StoredTable((Segment((table_path(folder, t),)),)) for t in BOOK_TABLES}, stored_counters(spark, folder))


def write_book(book: Book, folder: str, mode: str = "errorifexists") -> Book:
    """Write pending rows and removed keys into ``folder``, plus a manifest of every segment.

    The folder should be new; folders of earlier versions are referenced, not copied,
    so the previous version stays intact and readable.  ``mode="overwrite"`` lets a
    replayed step rewrite the same version with the same content.  Every version stores the
    next free ids; for them, only the keys of rows written here are read.
    """
    spark = book.spark
    written = {t: replace(s, pending=None, pending_removed=None) for t, s in book.tables.items()}
    next_ids = next_free_ids(replace(book, tables=written))
    tables: dict[str, StoredTable] = {}
    new: dict[str, StoredTable] = {t: StoredTable() for t in BOOK_TABLES}
    for t in BOOK_TABLES:
        stored = book.tables[t]
        segments = list(stored.segments)
        if stored.pending_removed is not None and segments:
            target = f"{folder.rstrip('/')}/{t}.removed.parquet"
            stored.pending_removed.select(KEYS[t]).distinct().write.mode(mode).parquet(target)
            segments = [Segment(s.paths, s.removed + (target,)) for s in segments]
        if stored.pending is not None:
            target = table_path(folder, t)
            stored.pending.select(*SCHEMAS[t].fieldNames()).write.mode(mode).parquet(target)
            segments.append(Segment((target,)))
            new[t] = StoredTable((Segment((target,)),))
        tables[t] = StoredTable(tuple(segments), unique_keys=stored.unique_keys)
    next_ids = next_free_ids(Book(spark, new, next_ids))
    rows = []
    for t in BOOK_TABLES:
        segs = tables[t].segments or (Segment(()),)
        for i, s in enumerate(segs):
            rows.append(
                (t, i, list(s.paths), list(s.removed), next_ids.get(t) if i == 0 else None, tables[t].unique_keys, True)
            )
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode(mode).parquet(
        f"{folder.rstrip('/')}/{MANIFEST}"
    )
    return Book(spark, tables, next_ids, counted=True)


def compact(book: Book, table: str) -> Book:
    """A book whose ``table`` is rewritten as one segment when next written.

    Rewriting drops the removed rows for good, so the next free ids are stored
    first; later runs still never hand out a removed key.
    """
    return book.with_counters().rewrite(table, book.df(table), book.has_unique_keys(table))


def merge_small_segments(book: Book, most: int = 16) -> Book:
    """A book whose tables have few segments and removal lists again when next written.

    A table with more than ``most`` of either keeps its first segment, which holds the bulk
    of its rows, where it is.  All later rows become one segment and all removed keys one
    list, so the cost follows what changed since, not the size of the table.
    """
    long = [
        t for t, stored in book.tables.items()
        if len(stored.segments) > most or any(len(s.removed) > most for s in stored.segments)
    ]
    if not long:
        return book
    merged = book.with_counters()
    for t in long:
        stored = book.tables[t]
        first = stored.segments[0]
        later = book._with(t, replace(stored, segments=stored.segments[1:])).df(t)
        removed = [book._keys(t, first.removed)] if first.removed else []
        if stored.pending_removed is not None:
            removed.append(stored.pending_removed.select(KEYS[t]))
        merged = merged._with(t, StoredTable((Segment(first.paths),), later, _union(removed) if removed else None, stored.unique_keys))
    return merged


def book_from_frames(
    spark: SparkSession, frames: dict[str, DataFrame], next_ids: dict[str, int] | None = None, unique_keys: bool = False
) -> Book:
    """A book over in-memory DataFrames (all rows pending a write).

    ``unique_keys`` promises that no two rows of any given table share a key.
    """
    tables = {}
    for t in BOOK_TABLES:
        df = frames.get(t)
        if df is None:
            df = spark.createDataFrame([], SCHEMAS[t])
        tables[t] = StoredTable((), df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[t].fields]), unique_keys=unique_keys)
    return Book(spark, tables, dict(next_ids or {}))
