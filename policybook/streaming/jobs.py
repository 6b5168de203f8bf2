"""Streaming jobs: the sale feed, service lookups, request counts and the request log.

All four read Parquet files as they arrive with a declared schema, keep a checkpoint,
and can be stopped and restarted without losing or repeating an effect:

* stateless answers (lookups) go through Spark's exactly-once file sink;
* the running counts keep their deduplication state in the state store and write
  the updated counts of each micro-batch as a new, replay-safe batch folder;
* the sale feed and the request log change the book, so each micro-batch reads the
  latest book version, applies its own rows in arrival order and writes its outputs
  under its batch id.  The ids of requests already seen are in the state store, so a
  late copy never comes up again and no batch reads earlier outcomes.  A replayed
  batch starts from the same state and rewrites the same folders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.book import Book, merge_small_segments, read_book, write_book
from policybook.operators import intake
from policybook.operators.lookups import agent_sales_status, selling_agents
from policybook.operators.request_log import OUTCOME_COLUMNS, apply_request_log
from policybook.schema import DEFAULT_MAX_AMOUNT, LOOKUPS_SCHEMA, REQUESTS_SCHEMA, SALE_INTAKE_SCHEMA, SALES
from policybook.session import materialize, path_exists
from policybook.streaming.common import all_batches, batch_path, read_stream, run_to_end

ARRIVAL_ORDER = ("received_at", "request_id")


def utc_day(c: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / 86_400_000_000).cast("int"))


def _start(stream_writer, checkpoint: str):
    return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# Service lookups


def lookup_answers_stream(
    spark: SparkSession, book_folder: str, lookups_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer each arriving lookup against the fixed agents and sales; append to an answer table."""
    book = read_book(spark, book_folder)
    lookups = read_stream(spark, lookups_path, LOOKUPS_SCHEMA, max_files_per_trigger)
    # Micro-batches read this short list instead of all sales.
    answers = agent_sales_status(book, lookups, materialize(selling_agents(book), "selling-agents"))
    writer = answers.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/answers")
    run_to_end(_start(writer, f"{out_dir}/checkpoint"))
    return spark.read.schema("request_id bigint, a_id bigint, status string").parquet(f"{out_dir}/answers")


# Daily request counts


def daily_request_counts_stream(
    spark: SparkSession, requests_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep counts of distinct requests per day of issue and kind, late arrivals included.

    A request counts in the day it was issued however late it arrives, so the
    deduplication state keeps every request id seen (no watermark may drop one).
    Each micro-batch writes the counts it changed; the current count of a day and
    kind is the one written by the latest batch that touched it.
    """
    requests = read_stream(spark, requests_path, REQUESTS_SCHEMA, max_files_per_trigger)
    counts = (
        requests.dropDuplicates(["request_id"])
        .groupBy(utc_day("issued_at").alias("day"), "kind")
        .agg(F.count(F.lit(1)).alias("requests"))
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, "updates", batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_updates)
    run_to_end(_start(writer, f"{out_dir}/checkpoint"))
    return current_counts(spark, out_dir)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every day and kind written so far."""
    updates = all_batches(spark, out_dir, "updates", "day date, kind string, requests bigint, batch_id int")
    return updates.groupBy("day", "kind").agg(F.max_by("requests", "batch_id").alias("requests"))


# The partner sale feed


def sale_intake_stream(
    spark: SparkSession,
    book_folder: str,
    feed_path: str,
    out_dir: str,
    max_amount: str | Decimal = DEFAULT_MAX_AMOUNT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate feed lines as they arrive; append accepted sales and quarantine the rest.

    Lines that share a purchase id are decided by arrival order: purchase ids accepted
    by earlier batches count as stored.  A line already decided by an earlier batch
    (an exact copy arriving later) is skipped.
    """
    feed = read_stream(spark, feed_path, SALE_INTAKE_SCHEMA, max_files_per_trigger).dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch, "arrived")  # the state store must see each batch once
        book = merge_small_segments(_latest_version(spark, out_dir, batch_id, book_folder))
        validated = intake.validate_intake(book, lines, max_amount, order_by=ARRIVAL_ORDER)
        judged_path = batch_path(out_dir, "validated", batch_id)
        validated.write.mode("overwrite").parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        intake.accepted_sales(judged).write.mode("overwrite").parquet(batch_path(out_dir, "accepted", batch_id))
        judged.where(F.col("status") != intake.ACCEPTED).write.mode("overwrite").parquet(
            batch_path(out_dir, "quarantine", batch_id)
        )
        version = book.append(SALES, intake.accepted_sales(judged), fresh_keys=True)
        write_book(version, f"{out_dir}/versions/{batch_id}", mode="overwrite")
        judged.select("request_id", "purchase_id", "status").write.mode("overwrite").parquet(
            batch_path(out_dir, "outcome", batch_id)
        )

    writer = feed.writeStream.foreachBatch(process)
    run_to_end(_start(writer, f"{out_dir}/checkpoint"))
    return all_batches(spark, out_dir, "outcome", "request_id bigint, purchase_id bigint, status string, batch_id int").drop(
        "batch_id"
    )


# The request log


def _latest_version(spark: SparkSession, out_dir: str, before: int, base_folder: str) -> Book:
    for b in range(before - 1, -1, -1):
        folder = f"{out_dir}/versions/{b}"
        if path_exists(spark, f"{folder}/_book.parquet"):
            return read_book(spark, folder)
    return read_book(spark, base_folder)


def request_log_stream(
    spark: SparkSession,
    book_folder: str,
    requests_path: str,
    out_dir: str,
    purchase_date: dt.date,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply arriving requests in arrival order, one book version per micro-batch.

    A micro-batch applies its requests (those no earlier batch applied) to the book
    version left by the previous batch, in (received_at, request_id) order, and
    writes the next version with the next free ids, the outcome rows and the
    refused requests under its batch id.
    """
    requests = read_stream(spark, requests_path, REQUESTS_SCHEMA, max_files_per_trigger).dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(batch, "arrived")  # the state store must see each batch once
        book = merge_small_segments(_latest_version(spark, out_dir, batch_id, book_folder))
        change = apply_request_log(book, fresh, purchase_date, order_by=ARRIVAL_ORDER)
        staged = batch_path(out_dir, "staged", batch_id)
        change.outcome.write.mode("overwrite").parquet(staged)
        outcome = spark.read.parquet(staged)
        write_book(change.book, f"{out_dir}/versions/{batch_id}", mode="overwrite")
        outcome.where(F.col("status") != "OK").write.mode("overwrite").parquet(batch_path(out_dir, "refused", batch_id))
        outcome.write.mode("overwrite").parquet(batch_path(out_dir, "outcome", batch_id))

    writer = requests.writeStream.foreachBatch(process)
    run_to_end(_start(writer, f"{out_dir}/checkpoint"))
    schema = ", ".join(f"{c} {'string' if c in ('kind', 'status') else 'bigint'}" for c in OUTCOME_COLUMNS)
    return all_batches(spark, out_dir, "outcome", schema + ", batch_id int").drop("batch_id")


def latest_book(spark: SparkSession, out_dir: str, base_folder: str) -> Book:
    """The book left by the last completed micro-batch (the base book if none ran)."""
    root = f"{out_dir}/versions"
    if not path_exists(spark, root):
        return read_book(spark, base_folder)
    outcome_root = f"{out_dir}/outcome"
    done = [r[0] for r in spark.read.parquet(outcome_root).select("batch_id").distinct().collect()] if path_exists(spark, outcome_root) else []
    return _latest_version(spark, out_dir, max(done) + 1, base_folder) if done else read_book(spark, base_folder)
