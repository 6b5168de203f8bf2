"""The set-based request log equals applying requests one at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from policybook.book import read_book, write_book
from policybook.operators.request_log import apply_request_log
from policybook.schema import REQUESTS
from policybook.session import fresh_dir
from policybook.sources.parquet import read_feed
from tests.conftest import rows_of, same_rows
from tests.sequential import apply_log


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("order", ["request_id", "arrival"])
def test_log_matches_one_at_a_time(spark, request, where, order):
    folder = request.getfixturevalue(where)
    order_by = ("request_id",) if order == "request_id" else ("received_at", "request_id")
    book = read_book(spark, folder)
    change = apply_request_log(book, read_feed(spark, folder, REQUESTS), dt.date(2026, 3, 31), order_by)
    want, next_ids, live = apply_log(folder, order)
    same_rows(rows_of(change.outcome), want)
    assert change.book.next_ids == next_ids
    target = fresh_dir(spark, "log-test")
    write_book(change.book, target)
    reopened = read_book(spark, target)
    assert reopened.next_ids == next_ids
    got_live = {r[0] for r in reopened.sales.select("purchase_id").distinct().collect()}
    assert got_live == live
