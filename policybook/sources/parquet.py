"""Parquet input and output with declared schemas.

Tables are always read with their declared schema rather than an inferred one, so a
file that drifted in type fails loudly (``check_schema``) instead of silently changing
the meaning of a column.  Writes never touch a folder the same job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policybook.book import COUNTERS, Book, table_path
from policybook.functions.parse import coerce
from policybook.operators.ids import next_free_ids_table
from policybook.schema import BOOK_TABLES, SCHEMAS
from policybook.session import path_exists, qualified

SAVE_MODES = ("errorifexists", "overwrite", "append")


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every row and column of a stored table, typed by its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A feed table (requests, sale_intake, lookups) from ``folder`` with its declared schema."""
    return scan_table(spark, table_path(folder, table), table)


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    widening = {
        (T.IntegerType(), T.LongType()),
        (T.ShortType(), T.IntegerType()),
        (T.ShortType(), T.LongType()),
        (T.ByteType(), T.IntegerType()),
        (T.ByteType(), T.LongType()),
    }
    if (found, declared) in widening:
        return True
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    return False


def check_schema(spark: SparkSession, path: str, table: str) -> None:
    """Fail unless the file holds exactly the declared columns with compatible types."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    declared = {f.name: f.dataType for f in SCHEMAS[table].fields}
    if set(found) != set(declared):
        raise SchemaMismatch(f"{table}: columns {sorted(found)} differ from declared {sorted(declared)}")
    bad = [c for c in declared if not _compatible(found[c], declared[c])]
    if bad:
        raise SchemaMismatch(f"{table}: columns {bad} have types {[str(found[c]) for c in bad]}")


def load_table(raw: DataFrame, table: str) -> DataFrame:
    """Type any DataFrame holding a table's columns, by name.

    Text columns that should hold numbers or dates are parsed (``coerce``), so a
    value that does not parse becomes NULL for the NOT NULL and domain checks to
    report instead of failing the job; typed columns are cast to the declared type.
    """
    found = {f.name: f.dataType for f in raw.schema.fields}

    def typed(f: T.StructField) -> F.Column:
        if isinstance(found.get(f.name), T.StringType) and not isinstance(f.dataType, T.StringType):
            return coerce(f.name, f.dataType).alias(f.name)
        return F.col(f.name).cast(f.dataType).alias(f.name)

    return raw.select(*[typed(f) for f in SCHEMAS[table].fields])


def save_tables(book: Book, folder: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the four tables under ``folder``, each as ``<table>.parquet``, with declared types.

    ``errorifexists`` fails if a target exists, ``overwrite`` replaces it and ``append``
    adds the rows.  Overwriting a folder the book itself reads is refused, since the
    rows would be destroyed before they are read.  The next free ids are saved beside the
    tables, so ids of cancelled sales are not handed out again.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    targets = {t: table_path(folder, t) for t in BOOK_TABLES}
    if mode == "overwrite":
        sources = {qualified(book.spark, p) for t in BOOK_TABLES for s in book.tables[t].segments for p in (*s.paths, *s.removed)}
        clash = [t for t, p in targets.items() if qualified(book.spark, p) in sources]
        if clash:
            raise ValueError(f"refusing to overwrite {clash}: the same job reads them")
    if mode == "errorifexists":
        taken = [p for p in targets.values() if path_exists(book.spark, p)]
        if taken:
            raise FileExistsError(f"already stored: {taken}")
    next_free_ids_table(book).write.mode("overwrite" if mode == "overwrite" else "append").parquet(f"{folder.rstrip('/')}/{COUNTERS}")
    for t in BOOK_TABLES:
        load_table(book.df(t), t).write.mode(mode).parquet(targets[t])
    return targets


def rows_written(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Per table, the number of rows read back from where it was written."""
    parts = [scan_table(spark, p, t).agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(t).alias("table_name"), "rows_written") for t, p in targets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
