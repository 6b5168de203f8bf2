"""Moving the book between a relational database and Spark over JDBC.

Import reads each table in parallel: the key range is split into ``num_partitions``
slices, each read by its own task with its own connection.  Types are set to the
declared schema on the way in, padding of fixed-width text is removed, and the
source's misspelt rate column (``commision_percentage``) becomes
``commission_percentage``.  Export appends in batches of ``batch_size`` rows per
statement, creating missing tables with VARCHAR(50) text columns.

The database tables are named as in the original schema: CLIENTS, AGENTS, POLICY
and POLICIES_SOLD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.book import Book, book_from_frames
from policybook.schema import AGENTS, BOOK_TABLES, CLIENTS, KEYS, POLICY, SALES, SCHEMAS, TEXT_COLUMNS

DATABASE_TABLES = {CLIENTS: "CLIENTS", AGENTS: "AGENTS", POLICY: "POLICY", SALES: "POLICIES_SOLD"}
MISSPELT_RATE = "commision_percentage"


def _key_bounds(spark: SparkSession, url: str, table: str, key: str, options: dict) -> tuple[int, int]:
    """Smallest and largest key, read with one small query pushed to the database."""
    bounds = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def jdbc_read(spark: SparkSession, url: str, table: str, options: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """One book table from the database, read in ``num_partitions`` parallel key ranges."""
    options = dict(options or {})
    source = DATABASE_TABLES[table]
    key = KEYS[table]
    lo, hi = _key_bounds(spark, url, source, key, options)
    raw = spark.read.jdbc(
        url, source, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=options
    )
    lowered = {c.lower(): c for c in raw.columns}
    cols = []
    for f in SCHEMAS[table].fields:
        source_name = lowered.get(f.name) or (lowered.get(MISSPELT_RATE) if f.name == "commission_percentage" else None)
        c = F.col(source_name)
        if f.name in TEXT_COLUMNS[table]:
            c = F.rtrim(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def import_book(spark: SparkSession, url: str, options: dict | None = None, num_partitions: int = 8) -> Book:
    """All four tables from the database as a book (rows pending a write)."""
    frames = {t: jdbc_read(spark, url, t, options, num_partitions) for t in BOOK_TABLES}
    return book_from_frames(spark, frames)


def _column_types(table: str) -> str:
    return ", ".join(f"{c} VARCHAR(50)" for c in TEXT_COLUMNS[table])


def jdbc_write(df: DataFrame, url: str, table: str, options: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to the database table of the same name, creating it if missing."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if TEXT_COLUMNS[table]:
        writer = writer.option("createTableColumnTypes", _column_types(table))
    writer.jdbc(url, table, properties=dict(options or {}))


def export_book(book: Book, url: str, options: dict | None = None, batch_size: int = 1000) -> DataFrame:
    """Append every table of the book to the database; report the rows each table gained."""
    spark = book.spark
    rows = []
    for t in BOOK_TABLES:
        before = _count(spark, url, t, options)
        jdbc_write(book.df(t), url, t, options, batch_size)
        rows.append((t, _count(spark, url, t, options) - before))
    return spark.createDataFrame(rows, "table_name string, rows_exported bigint")


def _count(spark: SparkSession, url: str, table: str, options: dict | None) -> int:
    try:
        return spark.read.format("jdbc").options(**dict(options or {})).option("url", url).option(
            "query", f"SELECT COUNT(*) AS n FROM {table}"
        ).load().first()[0]
    except Exception as err:
        if any(words in str(err).lower() for words in ("does not exist", "doesn't exist", "not found")):
            return 0
        raise
