"""Jobs that check or change the book: integrity, the sale feed, requests, storage.

A job that changes the book writes, under one fresh folder in the session's shared
folder: the new book version (``book/``), the per-request outcome
(``outcome.parquet``) and, where requests are refused, the refused rows with their
reasons.  It returns the outcome read back from what it wrote, so the caller's
DataFrame no longer depends on the job's lineage.

``feed`` names the folder holding the requests (default: the book's own), and ``target`` the
new folder to write to.  So a later job can work on ``<target>/book``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.book import Book, read_book, write_book
from policybook.functions.text import normalize_text
from policybook.operators import integrity, intake, mutations, request_log, retention
from policybook.operators.ids import next_free_ids_table
from policybook.schema import AGENTS, CLIENTS, DEFAULT_MAX_AMOUNT, KEYS, LOOKUPS, POLICY, REQUESTS, SALE_INTAKE, SALES, SCHEMAS, TEXT_COLUMNS
from policybook.session import fresh_dir
from policybook.sources.parquet import read_feed


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def commit(outcome: mutations.Outcome, label: str, refused_status: tuple[str, ...] = (), target: str | None = None) -> tuple[DataFrame, Book, str]:
    """Write the outcome and the new book version; return the outcome as read back."""
    spark = outcome.book.spark
    out_dir = target or fresh_dir(spark, label)
    result = _written(spark, outcome.outcome, f"{out_dir}/outcome.parquet")
    if refused_status:
        status_col = "status" if "status" in result.columns else result.columns[1]
        result.where(~F.col(status_col).isin(list(refused_status))).write.parquet(f"{out_dir}/refused.parquet")
    book = write_book(outcome.book, f"{out_dir}/book")
    return result, book, out_dir


# Integrity


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(read_book(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_key(read_book(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(read_book(spark, folder))


def foreign_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.foreign_key_report(read_book(spark, folder))


def repeated_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.repeated_sale_rows(read_book(spark, folder))


def next_free_ids(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The next free ids, stored with a new version of the book from which later runs continue."""
    return next_free_ids_table(write_book(read_book(spark, folder), f"{target or fresh_dir(spark, 'next-ids')}/book"))


def book_integrity_audit(
    spark: SparkSession, folder: str, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT, audit_date: dt.date | None = None
) -> DataFrame:
    """Count every violation per table and rule, and store the counts as a dated audit table."""
    counts = integrity.integrity_audit(read_book(spark, folder), max_amount)
    day = (audit_date or _today()).isoformat()
    return _written(spark, counts, f"{fresh_dir(spark, 'audit')}/audit_date={day}")


def guard_delete(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    return integrity.guard_delete(read_book(spark, folder), read_feed(spark, feed or folder, REQUESTS))


# The partner sale feed


def type_sale_intake(spark: SparkSession, folder: str) -> DataFrame:
    return intake.type_sale_intake(read_feed(spark, folder, SALE_INTAKE))


def check_domains(spark: SparkSession, folder: str, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    return intake.check_domains(read_feed(spark, folder, SALE_INTAKE), max_amount)


def bulk_sale_load(
    spark: SparkSession, folder: str, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT, feed: str | None = None, target: str | None = None
) -> DataFrame:
    """Validate the feed, append accepted sales as a new book version, quarantine the rest."""
    book = read_book(spark, folder)
    validated = intake.validate_intake(book, read_feed(spark, feed or folder, SALE_INTAKE), max_amount)
    out_dir = target or fresh_dir(spark, "bulk-sale-load")
    judged = _written(spark, validated, f"{out_dir}/validated.parquet")
    judged.where(F.col("status") != intake.ACCEPTED).write.parquet(f"{out_dir}/quarantine.parquet")
    write_book(book.append(SALES, intake.accepted_sales(judged), fresh_keys=True), f"{out_dir}/book")
    return judged.select("request_id", "purchase_id", "status")


def intake_quality_by_file(
    spark: SparkSession, folder: str, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT, feed: str | None = None
) -> DataFrame:
    book = read_book(spark, folder)
    return intake.intake_quality_by_file(intake.validate_intake(book, read_feed(spark, feed or folder, SALE_INTAKE), max_amount))


# Requests


def assign_ids(spark: SparkSession, folder: str, start: int = 150, feed: str | None = None) -> DataFrame:
    return mutations.assign_ids(read_book(spark, folder), read_feed(spark, feed or folder, REQUESTS), start)


def add_clients(spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None) -> DataFrame:
    book = read_book(spark, folder)
    result, _, _ = commit(mutations.add_clients(book, read_feed(spark, feed or folder, REQUESTS)), "add-clients", ("OK",), target)
    return result


def add_agents(spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None) -> DataFrame:
    """Add agents, and write the full agent listing of the new version beside the outcome."""
    from policybook.operators.lookups import list_agents

    book = read_book(spark, folder)
    result, new_book, out_dir = commit(mutations.add_agents(book, read_feed(spark, feed or folder, REQUESTS)), "add-agents", ("OK",), target)
    list_agents(new_book).write.parquet(f"{out_dir}/agents_listing.parquet")
    return result


def purchase_policies(
    spark: SparkSession, folder: str, purchase_date: dt.date | None = None, feed: str | None = None, target: str | None = None
) -> DataFrame:
    book = read_book(spark, folder)
    change = mutations.purchase_policies(book, read_feed(spark, feed or folder, REQUESTS), purchase_date or _today())
    return commit(change, "purchase-policies", ("OK",), target)[0]


def onboard_and_purchase(
    spark: SparkSession, folder: str, purchase_date: dt.date | None = None, feed: str | None = None, target: str | None = None
) -> DataFrame:
    book = read_book(spark, folder)
    change = mutations.onboard_and_purchase(book, read_feed(spark, feed or folder, REQUESTS), purchase_date or _today())
    return commit(change, "onboard-and-purchase", target=target)[0]


def cancel_purchases(spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None) -> DataFrame:
    book = read_book(spark, folder)
    return commit(mutations.cancel_purchases(book, read_feed(spark, feed or folder, REQUESTS)), "cancel-purchases", ("REMOVED",), target)[0]


def cancel_by_policy(spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None) -> DataFrame:
    book = read_book(spark, folder)
    return commit(mutations.cancel_by_policy(book, read_feed(spark, feed or folder, REQUESTS)), "cancel-by-policy", ("REMOVED",), target)[0]


def apply_request_log(
    spark: SparkSession, folder: str, purchase_date: dt.date | None = None, feed: str | None = None, target: str | None = None
) -> DataFrame:
    """Apply the log in request_id order; write the new book, the outcome and the refused requests."""
    book = read_book(spark, folder)
    change = request_log.apply_request_log(book, read_feed(spark, feed or folder, REQUESTS), purchase_date or _today())
    return commit(change, "request-log", ("OK",), target)[0]


def request_outcome_summary(
    spark: SparkSession, folder: str, purchase_date: dt.date | None = None, feed: str | None = None, target: str | None = None
) -> DataFrame:
    return request_log.outcome_summary(apply_request_log(spark, folder, purchase_date, feed, target))


def insert_rows(
    spark: SparkSession, folder: str, batch: dict[str, DataFrame], max_amount: str | Decimal = DEFAULT_MAX_AMOUNT, target: str | None = None
) -> DataFrame:
    """Insert rows into any of the four tables as one new book version, sales last; report each row's status."""
    book, reports = read_book(spark, folder), []
    for table in (t for t in (POLICY, AGENTS, CLIENTS, SALES) if t in batch):
        texts = {f.name: F.nullif(normalize_text(f.name), F.lit("")) for f in SCHEMAS[table].fields if f.name in TEXT_COLUMNS[table]}
        change = mutations.insert_rows(book, table, batch[table].withColumns(texts), max_amount)
        book = change.book
        reports.append(change.outcome.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), "status"))
    outcome = reduce(DataFrame.unionByName, reports)
    return commit(mutations.Outcome(book, outcome), "insert-rows", ("OK",), target)[0]


def agent_retention_after_cancel(spark: SparkSession, folder: str) -> DataFrame:
    return retention.agent_retention_after_cancel(read_book(spark, folder), read_feed(spark, folder, REQUESTS))


def type_demand_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of cover asked for (in requests or lookups) that no product has."""
    book = read_book(spark, folder)
    asked_requests = (
        mutations.requests_of(read_feed(spark, folder, REQUESTS), "onboard", "purchase")
        .select("request_id", normalize_text("type").alias("type"))
        .where(F.col("type").isNotNull() & (F.col("type") != ""))
        .groupBy("type")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    asked_lookups = (
        read_feed(spark, folder, LOOKUPS)
        .select(normalize_text("type").alias("type"))
        .where(F.col("type").isNotNull() & (F.col("type") != ""))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("lookups"))
    )
    offered = book.policy.select(normalize_text("type").alias("type")).distinct()
    return (
        asked_requests.join(asked_lookups, "type", "full_outer")
        .join(offered, "type", "left_anti")
        .select("type", F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("lookups", F.lit(0)).alias("lookups"))
    )
