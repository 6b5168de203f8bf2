"""Loading table extracts into a validated book.

Extracts are read with their declared schemas (a mismatch fails the load), text is
normalised, rows that are then exactly equal are kept once, and every row that breaks a rule is set aside
with the first rule it breaks, in the order NOT_NULL, DOMAIN, PRIMARY_KEY,
FOREIGN_KEY.  Parents are validated before the sales that point to them, so a sale
is loaded only if its agent, client and product were loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.book import MANIFEST, Book, book_from_frames, read_book, table_path
from policybook.functions.text import normalize_text
from policybook.operators.ids import next_free_ids
from policybook.operators.integrity import DOMAIN, FOREIGN_KEY, NOT_NULL, PRIMARY_KEY
from policybook.schema import AGENTS, BOOK_TABLES, CLIENTS, FOREIGN_KEYS, KEYS, MAX_TEXT_LENGTH, POLICY, SALES, SCHEMAS, TEXT_COLUMNS, required_columns
from policybook.session import materialize, path_exists
from policybook.sources.parquet import check_schema


@dataclass(frozen=True)
class Snapshot:
    """The loaded book, the quarantined rows and per-table counts."""

    book: Book
    quarantine: DataFrame
    counts: DataFrame


def _judge(table: str, raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Normalised rows of one table, repeats once, with ``rule``: NULL when the row loads."""
    key = KEYS[table]
    normalised = raw.select(
        *[normalize_text(f.name).alias(f.name) if f.name in TEXT_COLUMNS[table] else F.col(f.name) for f in SCHEMAS[table].fields]
    ).distinct()
    has_null = F.lit(False)
    for c in required_columns(table):
        has_null = has_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c in TEXT_COLUMNS[table]:
        too_long = too_long | (F.length(F.col(c)) > MAX_TEXT_LENGTH)
    shared = (
        normalised.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") >= 2)
        .select(key, F.lit(True).alias("_shared"))
    )
    judged = normalised.join(shared, key, "left")
    orphan = F.lit(False)
    for column, _, parent_column, parent_table in FOREIGN_KEYS if table == SALES else ():
        loaded = parents[parent_table].select(F.col(parent_column).alias(column)).withColumn(f"_{column}_ok", F.lit(True))
        judged = judged.join(loaded, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_{column}_ok").isNull())
    rule = (
        F.when(has_null, NOT_NULL)
        .when(too_long, DOMAIN)
        .when(F.col("_shared").isNotNull(), PRIMARY_KEY)
        .when(orphan, FOREIGN_KEY)
    )
    return judged.withColumn("rule", rule).select(*SCHEMAS[table].fieldNames(), "rule")


def load_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Validate the four tables in ``folder``, extracts or a written version, into a book of clean tables."""
    stored = read_book(spark, folder)
    if not path_exists(spark, f"{folder.rstrip('/')}/{MANIFEST}"):
        for t in BOOK_TABLES:
            check_schema(spark, table_path(folder, t), t)
    raws = {t: stored.df(t) for t in BOOK_TABLES}
    judged: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for t in (POLICY, AGENTS, CLIENTS, SALES):
        # Three outputs read the verdicts: compute each table's once.
        judged[t] = materialize(_judge(t, raws[t], loaded), "snapshot")
        loaded[t] = judged[t].where(F.col("rule").isNull()).drop("rule")
    quarantine = None
    counts = None
    for t in BOOK_TABLES:
        q = judged[t].where(F.col("rule").isNotNull()).select(
            F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("row_key"), "rule"
        )
        quarantine = q if quarantine is None else quarantine.unionByName(q)
        read = raws[t].agg(F.count(F.lit(1)).alias("rows_read"))
        kept = judged[t].agg(
            F.count_if(F.col("rule").isNull()).alias("rows_loaded"),
            F.count_if(F.col("rule").isNotNull()).alias("rows_quarantined"),
        )
        row = read.select(F.lit(t).alias("table_name"), "rows_read").join(
            kept.select(F.lit(t).alias("table_name"), "rows_loaded", "rows_quarantined"), "table_name"
        )
        counts = row if counts is None else counts.unionByName(row)
    return Snapshot(book_from_frames(spark, loaded, next_free_ids(stored), unique_keys=True), quarantine, counts)
