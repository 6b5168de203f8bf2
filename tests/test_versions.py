"""Saving and scanning book versions, NULL parameters, and results that do not change with size."""

import datetime as dt
from collections import Counter

import pytest

from policybook.book import book_from_frames, read_book, table_path, write_book
from policybook.operators.approx import approx_top_selling_policies
from policybook.operators.mutations import assign_ids
from policybook.operators.reports import client_repeat_purchase_gaps
from policybook.operators import regions
from policybook.operators.version_audit import audit_changes, changed_keys
from policybook.operators.versions import compare_versions
from policybook.operators.ids import next_free_ids
from policybook.plans import changes, jobs, storage
from policybook.schema import SCHEMAS
from policybook.session import fresh_dir
from tests.sequential import apply_log


def sales(spark, rows):
    return spark.createDataFrame(rows, "purchase_id long, agent_id long, client_id long, policy_id long, date_purchased date, amount int")


def test_every_equal_share_is_reported(spark):
    rows = spark.range(6000).selectExpr("id purchase_id", "1L agent_id", "1L client_id", "id % 3000 policy_id", "date'2020-01-01' date_purchased", "1 amount")
    found = approx_top_selling_policies(book_from_frames(spark, {"policies_sold": rows}), share=0.0003)
    assert found.count() == 3000


def test_median_lies_between_two_gaps(spark):
    clients = spark.createDataFrame([(1, "A", "B", 1)], SCHEMAS["policyholders"])
    bought = sales(spark, [(i, 1, 1, 1, dt.date(2020, 1, d), 1) for i, d in enumerate((1, 11, 31))])
    row = client_repeat_purchase_gaps(book_from_frames(spark, {"policyholders": clients, "policies_sold": bought})).first()
    assert (row.purchases, row.gaps, row.mean_gap_days, row.median_gap_days, row.max_gap_days) == (3, 2, 15, 15, 20)


def test_null_parameters_find_nothing(spark, small):
    assert jobs.sales_by_agent(spark, small, None).count() == 0
    assert jobs.find_agent(spark, small, None, None).count() == 0
    assert jobs.sales_by_agent(spark, small).count() > 0


def test_agent_filter_reaches_the_scan(spark, small, capsys):
    jobs.sales_by_agent(spark, small, 7).explain("formatted")
    assert "EqualTo(agent_id,7)" in capsys.readouterr().out


def test_saved_and_changed_books_are_scanned_whole(spark, small):
    book = read_book(spark, small)
    some = book.sales.where("purchase_id is not null").limit(5)
    version = fresh_dir(spark, "version")
    write_book(book.append("policies_sold", some), version)
    assert storage.scan_book(spark, version).count() == book.sales.count() + 5
    target = fresh_dir(spark, "saved")
    written = {m: {r.table_name: r.rows_written for r in storage.save_book(spark, small, target, m).collect()} for m in ("errorifexists", "append", "overwrite")}
    assert written["overwrite"] == written["errorifexists"]
    assert written["append"] == {t: 2 * n for t, n in written["overwrite"].items()}


def test_ids_start_where_asked(spark, small):
    requests = spark.read.parquet(table_path(small, "requests"))
    assert assign_ids(book_from_frames(spark, {}), requests, start=10).agg({"c_id": "min"}).first()[0] == 10


def test_saved_book_never_reuses_a_cancelled_id(spark, small):
    book = read_book(spark, small)
    top = book.sales.agg({"purchase_id": "max"}).first()[0]
    version, saved = fresh_dir(spark, "version"), fresh_dir(spark, "saved")
    write_book(book.remove("policies_sold", book.sales.where(f"purchase_id = {top}")), version)
    storage.save_book(spark, version, saved)
    assert next_free_ids(read_book(spark, saved))["policies_sold"] == top + 1
    assert storage.load_book_snapshot(spark, version).count() == 4


def test_a_purchase_can_be_cancelled_in_the_version_it_wrote(spark, small):
    bought, cancelled, feed = (fresh_dir(spark, x) for x in ("bought", "cancelled", "feed"))
    new = changes.purchase_policies(spark, small, target=bought).where("status = 'OK'").orderBy("request_id").first().purchase_id
    assert storage.scan_book(spark, f"{bought}/book").where(f"purchase_id = {new}").count() == 1
    requests = spark.read.parquet(table_path(small, "requests"))
    cancel = requests.limit(1).selectExpr("* except (kind, purchase_id)", "'cancel' kind", f"{new}L purchase_id")
    cancel.write.parquet(table_path(feed, "requests"))
    assert [r.status for r in changes.cancel_purchases(spark, f"{bought}/book", feed, cancelled).collect()] == ["REMOVED"]
    assert storage.scan_book(spark, f"{cancelled}/book").where(f"purchase_id = {new}").count() == 0


def test_commission_report_is_written_in_order(spark, small):
    target = fresh_dir(spark, "report")
    returned = [tuple(r) for r in jobs.commission_per_sale(spark, small, target).collect()]
    parts = spark.read.parquet(target).selectExpr("*", "_metadata.file_name f", "_metadata.row_index i").collect()
    assert [(r.a_name, r.commission_earned_per_sale) for r in sorted(parts, key=lambda r: (r.f, r.i))] == returned


def test_a_long_chain_of_cities_needs_few_rounds(spark, monkeypatch):
    chain = spark.range(65).selectExpr("id c_id", "'N' c_name", "concat('C', id div 2 + id % 2) c_city", "int(id div 2) c_zip")
    stages, write = [], regions.materialize
    monkeypatch.setattr(regions, "materialize", lambda df, label: stages.append(label) or write(df, label))
    found = regions.zip_city_regions(book_from_frames(spark, {"policyholders": chain})).collect()
    assert {(r.region_id, r.region_cities) for r in found} == {(0, 33)}
    assert len(stages) < 20


def test_outcome_summary_counts_each_request_once(spark, small):
    want = {}
    for row in apply_log(small)[0]:
        want[row[1:3]] = want.get(row[1:3], 0) + 1
    assert {(r.kind, r.status): r.requests for r in changes.request_outcome_summary(spark, small).collect()} == want


def test_clients_who_returned_are_those_a_plain_loop_finds(spark, medium):
    book, requests = read_book(spark, medium), spark.read.parquet(table_path(medium, "requests")).distinct()
    sold = [r for r in book.sales.distinct().collect()]
    agents, clients = ({r[0] for r in t.collect()} for t in (book.agents.select("a_id"), book.clients.select("c_id")))
    accepted = {r.request_id for r in changes.purchase_policies(spark, medium).where("status = 'OK'").collect()}
    asked = requests.selectExpr("*", "string(date(issued_at)) day").orderBy("request_id").collect()
    first, again, of_client = {}, {}, {}
    for r in asked:
        if r.kind == "cancel":
            first.setdefault(r.purchase_id, r)
    for s in sold:
        of_client.setdefault(s.client_id, []).append(s)
    for s in sold:
        c = first.get(s.purchase_id)
        if c and s.agent_id in agents and s.client_id in clients:
            back = any(r.request_id in accepted and r.client_id == s.client_id and r.request_id > c.request_id for r in asked)
            back |= any(o != s and str(o.date_purchased) > c.day for o in of_client[s.client_id])
            again.setdefault(s.agent_id, {}).setdefault(s.client_id, []).append(back)
    want = {a: (len(m), sum(map(any, m.values()))) for a, m in again.items()}
    got = changes.agent_retention_after_cancel(spark, medium).collect()
    assert want and {r.a_id: (r.clients_cancelled, r.clients_returned) for r in got} == want


def test_versions_differ_by_key(spark):
    people = lambda rows: book_from_frames(spark, {"policyholders": spark.createDataFrame(rows, SCHEMAS["policyholders"])})
    old = people([(1, "A", "X", 1), (2, "B", "X", None), (3, "C", "X", 3), (3, "C", "X", 3)])
    new = people([(2, "B", "X", None), (3, "c", "X", 4), (4, "D", "X", 5)])
    found = {(r.row_key, r.change): r.changed_columns for r in compare_versions(old, new).collect()}
    assert found == {(1, "REMOVED"): None, (3, "CHANGED"): ["c_name", "c_zip"], (4, "ADDED"): None}


def violations(book):
    """Every violation of a version, found by plain loops."""
    rows = {t: book.df(t).collect() for t in SCHEMAS if t in book.tables}
    ids = {t: {r[0] for r in held} for t, held in rows.items()}
    parents = {"agent_id": ids["agents"], "client_id": ids["policyholders"], "policy_id": ids["policy_catalog"]}
    found = set()
    for t, held in rows.items():
        keys = [r[0] for r in held]
        found |= {(t, k, held[0].__fields__[0], "PRIMARY_KEY") for k, n in Counter(keys).items() if k is not None and n > 1}
        for r in held:
            for c, v in r.asDict().items():
                if t == "policies_sold" and c in parents:
                    if v is not None and v not in parents[c]:
                        found.add((t, r[0], c, "FOREIGN_KEY"))
                elif v is None:
                    found.add((t, r[0], c, "NOT_NULL"))
                elif isinstance(v, str) and len(v.rstrip(" ")) > 50 or c == "amount" and abs(v) > 9999.99:
                    found.add((t, r[0], c, "DOMAIN"))
    return found


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_brought_and_cured_violations_are_those_of_two_full_audits(spark, folder, request):
    first = read_book(spark, request.getfixturevalue(folder))
    old = write_book(first.remove("policyholders", first.clients.where("c_id % 7 = 0")), fresh_dir(spark, "old"))
    long_name = old.agents.where("a_id % 5 = 0").selectExpr("a_id", "repeat('x', 51) a_name", "a_city", "int(null) a_zip")
    new = old.append("policies_sold", first.sales.where("purchase_id % 9 = 0").selectExpr("* except (amount)", "10000 amount"))
    new = new.append("policyholders", first.clients.where("c_id % 14 = 0")).append("agents", long_name)
    new = new.remove("policy_catalog", first.policy.where("policy_id % 6 = 1")).remove("policies_sold", first.sales.where("purchase_id % 4 = 0"))
    stored = write_book(new, fresh_dir(spark, "new"))
    before, after = violations(old), violations(stored)
    want = {(*v, "NEW") for v in after - before} | {(*v, "CURED") for v in before - after}
    found = [tuple(r) for r in audit_changes(old, stored).collect()]
    assert len(found) == len(set(found)) and set(found) == want and {v[4] for v in want} == {"NEW", "CURED"}
    back = {(*r[:4], {"NEW": "CURED", "CURED": "NEW"}[r[4]]) for r in audit_changes(stored, old).collect()}
    assert back == want
    rewritten = stored
    for t in stored.tables:
        rewritten = rewritten.rewrite(t, stored.df(t))
    assert {tuple(r) for r in audit_changes(old, rewritten).collect()} == want


def test_versions_that_share_files_are_compared_by_changed_keys_alone(spark, small):
    old = read_book(spark, small)
    gone = old.sales.agg({"purchase_id": "max"}).first()[0]
    new = write_book(old.remove("policies_sold", old.sales.where(f"purchase_id = {gone}")), fresh_dir(spark, "less"))
    assert [r.row_key for r in changed_keys(old, new, "policies_sold").collect()] == [gone]
    assert changed_keys(old, new, "agents").count() == 0
    assert audit_changes(old, old).count() == 0
