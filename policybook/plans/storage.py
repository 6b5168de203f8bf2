"""Jobs that store, read, load and query the book as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.book import MANIFEST, read_book, table_path, write_book
from policybook.operators.snapshot import load_snapshot
from policybook.schema import SALES
from policybook.session import fresh_dir, path_exists
from policybook.sources.parquet import rows_written, save_tables, scan_table
from policybook.sources.sql import run_sql as run_bound_sql

# Sales of one agent, with the agent id bound as a named parameter.
SALES_OF_AGENT_SQL = """
SELECT DISTINCT purchase_id, agent_id, client_id, policy_id, date_purchased, amount
FROM policies_sold
WHERE agent_id = :agent_id
"""


def save_book(spark: SparkSession, folder: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Store the four tables under ``target`` (a fresh folder by default); count what was written."""
    book = read_book(spark, folder)
    target = target or fresh_dir(spark, "saved-book")
    return rows_written(spark, save_tables(book, target, mode))


def scan_book(spark: SparkSession, folder: str, table: str = SALES) -> DataFrame:
    """Every row of one table, from extracts or a written book version, typed by its declared schema."""
    if path_exists(spark, f"{folder.rstrip('/')}/{MANIFEST}"):
        return read_book(spark, folder).df(table)
    return scan_table(spark, table_path(folder, table), table)


def load_book_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the extracts into a new book version; quarantine rule breakers; return counts."""
    snap = load_snapshot(spark, folder)
    out_dir = fresh_dir(spark, "snapshot")
    snap.quarantine.write.parquet(f"{out_dir}/quarantine.parquet")
    write_book(snap.book, f"{out_dir}/book")
    counts = f"{out_dir}/counts.parquet"
    snap.counts.write.parquet(counts)
    return spark.read.parquet(counts)


def run_sql(spark: SparkSession, folder: str, text: str | None = None, args: dict | None = None) -> DataFrame:
    """Run SQL text over the four tables with values bound as parameters.

    Without text, lists the sales of the agent with the smallest id.
    """
    book = read_book(spark, folder)
    if text is None:
        text = SALES_OF_AGENT_SQL
        top = book.agents.agg(F.min("a_id").alias("a")).first()["a"]
        args = {"agent_id": top}
    return run_bound_sql(book, text, args or {})
