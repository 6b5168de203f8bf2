"""Streams give the batch answer however the input is cut into micro-batches or restarted."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from policybook.book import read_book
from policybook.operators import intake
from policybook.operators.lookups import agent_sales_status
from policybook.schema import LOOKUPS, REQUESTS, SALE_INTAKE
from policybook.sources.parquet import read_feed
from policybook.streaming import jobs as streaming
from tests.conftest import rows_of, same_rows, sql_rows
from tests.sequential import apply_log


def split_by_arrival(folder: str, table: str, parts: int, time_col: str, repeat_first: int = 0) -> list[str]:
    """Cut a table into ``parts`` files in arrival order; optionally repeat rows of the first part in the last."""
    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(time_col, "ascending"), ("request_id", "ascending")]))
    out = tempfile.mkdtemp(prefix="run-split-")
    n = data.num_rows
    files = []
    for i in range(parts):
        chunk = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i == parts - 1 and repeat_first:
            # Exact copies of early rows arriving again in a later file, made for the test.
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, data.slice(0, repeat_first)])
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def feed_in_two_runs(files: list[str], run) -> None:
    """Deliver the first half of the files, run the stream, deliver the rest, run it again."""
    src = tempfile.mkdtemp(prefix="run-src-")
    half = len(files) // 2
    start = time.time() - 1000

    def deliver(i: int, f: str) -> None:
        # Arrival order is modification-time order for the file source.
        target = shutil.copy(f, src)
        os.utime(target, (start + 10 * i, start + 10 * i))

    for i, f in enumerate(files[:half]):
        deliver(i, f)
    run(src)
    for i, f in enumerate(files[half:], start=half):
        deliver(i, f)
    run(src)


def out_dir() -> str:
    return tempfile.mkdtemp(prefix="run-out-")


def test_daily_request_counts(spark, small):
    files = split_by_arrival(small, REQUESTS, 4, "received_at", repeat_first=25)
    out = out_dir()
    feed_in_two_runs(files, lambda src: streaming.daily_request_counts_stream(spark, src, out, max_files_per_trigger=1))
    sql = "SELECT CAST(timezone('UTC', issued_at) AS DATE), kind, count(DISTINCT request_id) FROM requests GROUP BY 1, 2"
    same_rows(rows_of(streaming.current_counts(spark, out)), sql_rows(small, sql))


def test_lookup_answers(spark, small):
    files = split_by_arrival(small, LOOKUPS, 3, "asked_at")
    out = out_dir()
    feed_in_two_runs(files, lambda src: streaming.lookup_answers_stream(spark, small, src, out, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/answers")
    want = agent_sales_status(read_book(spark, small), read_feed(spark, small, LOOKUPS))
    same_rows(rows_of(got), rows_of(want))


def test_sale_intake_stream(spark, odd):
    files = split_by_arrival(odd, SALE_INTAKE, 4, "received_at", repeat_first=30)
    out = out_dir()
    results = []
    feed_in_two_runs(
        files, lambda src: results.append(streaming.sale_intake_stream(spark, odd, src, out, max_files_per_trigger=1))
    )
    book = read_book(spark, odd)
    want = intake.validate_intake(book, read_feed(spark, odd, SALE_INTAKE), order_by=streaming.ARRIVAL_ORDER)
    same_rows(rows_of(results[-1]), rows_of(want.select("request_id", "purchase_id", "status")))


def test_request_log_stream(spark, small):
    files = split_by_arrival(small, REQUESTS, 4, "received_at", repeat_first=20)
    out = out_dir()
    day = dt.date(2026, 3, 31)
    results = []
    feed_in_two_runs(
        files, lambda src: results.append(streaming.request_log_stream(spark, small, src, out, day, max_files_per_trigger=1))
    )
    want, next_ids, live = apply_log(small, "arrival")
    same_rows(rows_of(results[-1]), want)
    final = streaming.latest_book(spark, out, small)
    assert final.next_ids == next_ids
    assert {r[0] for r in final.sales.select("purchase_id").distinct().collect()} == live


@pytest.mark.parametrize("table,time_col", [(REQUESTS, "received_at")])
def test_split_keeps_every_row(small, table, time_col):
    files = split_by_arrival(small, table, 3, time_col)
    assert sum(pq.read_metadata(f).num_rows for f in files) == pq.read_metadata(os.path.join(small, f"{table}.parquet")).num_rows
