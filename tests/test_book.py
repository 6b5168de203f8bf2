"""Book versions remember when a table's keys are unique, and reports then skip removing copies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from policybook.book import compact, merge_small_segments, read_book, write_book
from policybook.operators import reports
from policybook.operators.common import distinct_sales
from policybook.operators.ids import next_free_ids
from policybook.operators.mutations import cancel_purchases, insert_rows
from policybook.operators.snapshot import load_snapshot
from policybook.plans import changes
from policybook.schema import BOOK_TABLES, REQUESTS, SALES
from policybook.session import fresh_dir
from policybook.sources.parquet import read_feed
from policybook.sources.sql import run_sql
from tests.conftest import rows_of, same_rows


def _forget_unique(book):
    """The same book, with every table treated as possibly holding copies."""
    tables = {t: replace(book.tables[t], unique_keys=False) for t in BOOK_TABLES}
    return replace(book, tables=tables)


def test_validated_load_keeps_unique_keys_through_a_write(spark, odd):
    raw = read_book(spark, odd)
    assert not raw.has_unique_keys(SALES)
    assert "HashAggregate" in distinct_sales(raw)._jdf.queryExecution().executedPlan().toString()

    folder = f"{fresh_dir(spark, 'test-book')}/book"
    write_book(load_snapshot(spark, odd).book, folder)
    book = read_book(spark, folder)
    assert all(book.has_unique_keys(t) for t in BOOK_TABLES)
    plan = distinct_sales(book)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and "Exchange" not in plan
    keys = [r.purchase_id for r in book.sales.select("purchase_id").collect()]
    assert len(keys) == len(set(keys))

    forced = _forget_unique(book)
    for report in (reports.policy_sales_counts, reports.agent_commission_totals, reports.client_purchase_history):
        same_rows(rows_of(report(book)), rows_of(report(forced)))


def test_appends_keep_the_mark_only_with_fresh_keys(spark, odd):
    book = load_snapshot(spark, odd).book
    some = book.sales.limit(3)
    assert not book.append(SALES, some).has_unique_keys(SALES)
    assert book.remove(SALES, some.select("purchase_id")).has_unique_keys(SALES)
    # Re-inserting stored rows is refused on the primary key, so the table stays unique.
    outcome = insert_rows(book, SALES, some)
    assert {r.status for r in outcome.outcome.collect()} == {"PRIMARY_KEY"}
    assert outcome.book.has_unique_keys(SALES)


def test_cancelled_largest_key_is_never_handed_out_again(spark, small):
    book = read_book(spark, small)
    top = book.sales.agg(F.max("purchase_id")).first()[0]
    before = next_free_ids(book)[SALES]
    assert before == top + 1
    cancelled = book.remove(SALES, book.sales.where(F.col("purchase_id") == top).select("purchase_id"))
    assert next_free_ids(cancelled)[SALES] == before

    folder = f"{fresh_dir(spark, 'test-ids')}/book"
    write_book(cancelled, folder)
    reopened = read_book(spark, folder)
    assert reopened.sales.where(F.col("purchase_id") == top).count() == 0
    assert next_free_ids(reopened)[SALES] == before
    # Compaction drops the removed rows for good but keeps the counter.
    compacted_folder = f"{fresh_dir(spark, 'test-ids')}/book"
    write_book(compact(reopened, SALES), compacted_folder)
    assert next_free_ids(read_book(spark, compacted_folder))[SALES] == before


def test_change_jobs_keep_the_unique_mark_of_a_version(spark, odd):
    folder = f"{fresh_dir(spark, 'test-book')}/book"
    write_book(load_snapshot(spark, odd).book, folder)
    change = cancel_purchases(read_book(spark, folder), read_feed(spark, odd, REQUESTS))
    _, _, out_dir = changes.commit(change, "test-cancel", ("REMOVED",))
    book = read_book(spark, f"{out_dir}/book")
    assert all(book.has_unique_keys(t) for t in BOOK_TABLES)
    assert "HashAggregate" not in distinct_sales(book)._jdf.queryExecution().executedPlan().toString()
    removed = {r.purchase_id for r in change.outcome.where("status = 'REMOVED'").collect()}
    assert removed and book.sales.where(F.col("purchase_id").isin(list(removed))).count() == 0


def test_many_small_changes_keep_few_segments(spark, small):
    book = read_book(spark, small)
    stored = book.sales.agg(F.count("*"), F.max("purchase_id")).first()
    sample, keys = book.sales.limit(1), []
    for i in range(5):
        keys.append(stored[1] + 1 + i)
        book = merge_small_segments(book, most=2).append(SALES, sample.withColumn("purchase_id", F.lit(keys[-1])), fresh_keys=True)
        if i % 2:
            book = book.remove(SALES, spark.createDataFrame([(keys.pop(0),)], "purchase_id long"))
        book = write_book(book, fresh_dir(spark, "version"))
        assert len(book.tables[SALES].segments) <= 3
    assert {r[0] for r in book.sales.where(F.col("purchase_id") > stored[1]).select("purchase_id").collect()} == set(keys)
    assert book.sales.count() == stored[0] + len(keys)
    assert next_free_ids(book)[SALES] == stored[1] + 6


def test_caller_sql_leaves_the_callers_views_alone(spark, small):
    spark.range(3).createOrReplaceTempView("agents")
    try:
        found = run_sql(read_book(spark, small), "SELECT count(*) AS n FROM agents WHERE a_id > :low", {"low": 0}).first()["n"]
        assert found == read_book(spark, small).agents.count() != 3
        assert spark.table("agents").count() == 3
    finally:
        spark.catalog.dropTempView("agents")
