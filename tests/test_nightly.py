"""The nightly update: the same as its jobs run singly, and able to continue after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from policybook.book import read_book
from policybook.operators import mutations
from policybook.plans import changes
from policybook.plans.nightly import JOBS, nightly_book_update, updated_book
from policybook.schema import AGENTS, BOOK_TABLES, CLIENTS, SALES
from policybook.session import fresh_dir
from tests.conftest import rows_of, same_rows

DAY = dt.date(2026, 4, 1)


@pytest.fixture(scope="module")
def run(spark, small):
    target = fresh_dir(spark, "nightly-test")
    return nightly_book_update(spark, small, DAY, target=target), target


def tables(spark, folder):
    book = read_book(spark, folder)
    return {t: rows_of(book.df(t)) for t in BOOK_TABLES}, book.next_ids


def test_equals_the_jobs_run_singly(spark, small, run):
    report, target = run
    folder, rows = small, []
    for job in JOBS:
        out = fresh_dir(spark, f"single-{job}")
        dated = {"purchase_date": DAY} if job in ("onboard_and_purchase", "purchase_policies") else {}
        for r in getattr(changes, job)(spark, folder, feed=small, target=out, **dated).collect():
            r = r.asDict()
            status = r.get("status") or (r["client_status"] if r["client_status"] != "OK" else r["purchase_status"])
            new_sale = r.get("purchase_id") if job != "cancel_purchases" and status in ("OK", "ACCEPTED") else None
            removed = r.get("sales_removed", int(job == "cancel_purchases" and status == "REMOVED"))
            rows.append((job, r["request_id"], status, r.get("c_id"), r.get("a_id"), new_sale, removed))
        folder = f"{out}/book"
    same_rows(rows_of(report), rows)
    (want, want_ids), (got, got_ids) = tables(spark, folder), tables(spark, updated_book(spark, target))
    assert got_ids == want_ids
    for t in BOOK_TABLES:
        same_rows(got[t], want[t])


def test_stopped_runs_continue(spark, small, run, monkeypatch):
    target, calls = fresh_dir(spark, "nightly-stopped"), []
    for job in ("bulk_sale_load", "onboard_and_purchase", "cancel_by_policy"):
        original = getattr(changes, job)

        def stop(*args, original=original, job=job, **options):
            calls.append(job)
            if calls.count(job) == 1:
                original(*args, **options)  # everything is written, but the run does not live to note it
                raise KeyboardInterrupt
            return original(*args, **options)

        monkeypatch.setattr(changes, job, stop)
    for _ in range(3):
        with pytest.raises(KeyboardInterrupt):
            nightly_book_update(spark, small, DAY, target=target)
    same_rows(rows_of(nightly_book_update(spark, small, target=target)), rows_of(run[0]))
    assert calls == [job for job in ("bulk_sale_load", "onboard_and_purchase", "cancel_by_policy") for _ in range(2)]
    (want, want_ids), (got, got_ids) = (tables(spark, updated_book(spark, t)) for t in (run[1], target))
    assert got_ids == want_ids
    same_rows(got[SALES], want[SALES])
    with pytest.raises(ValueError):
        nightly_book_update(spark, small, dt.date(2020, 1, 1), target=target)


def test_a_later_run_hands_out_new_ids(spark, small, run):
    report, target = run
    again = nightly_book_update(spark, updated_book(spark, target), DAY, feed=small)
    own = F.col("job") != "bulk_sale_load"
    for column in ("new_client_id", "new_agent_id", "new_purchase_id"):
        first, later = ({r[0] for r in x.where(own & F.col(column).isNotNull()).select(column).collect()} for x in (report, again))
        assert first and later and max(first) < min(later)


def test_adding_clients_to_a_version_reads_no_sales(spark, small, run):
    book = read_book(spark, updated_book(spark, run[1]))
    missing = book.tables | {t: type(book.tables[t])((type(book.tables[t].segments[0])(("/no/such/folder",)),)) for t in (AGENTS, SALES)}
    requests = spark.read.parquet(f"{small}/requests.parquet")
    change = mutations.add_clients(type(book)(spark, missing, book.next_ids, book.counted), requests)
    assert change.outcome.agg(F.min("c_id")).first()[0] == book.next_ids[CLIENTS]
