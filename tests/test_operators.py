"""Single-value matching, text typing and constrained inserts on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policybook.book import book_from_frames, read_book
from policybook.functions.dates import purchase_year
from policybook.functions.parse import coerce
from policybook.operators import lookups, reports
from policybook.operators.common import match_scalar
from policybook.operators.mutations import insert_rows
from policybook.schema import AGENTS, CLIENTS, POLICY, SALES, SCHEMAS
from policybook.sources.parquet import load_table

TOO_MANY = "SCALAR_SUBQUERY_TOO_MANY_ROWS"


def _people(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, city string, zip int")


def _book(spark):
    agents = _people(spark, [(1, "ANN", "TEMPE", 85281), (2, "BOB", "MESA ", 85201), (3, "CY", "tempe", 85282)])
    clients = _people(spark, [(10, "DEE", "TEMPE", 85281), (11, "EVE", "MESA", 85201), (12, "eve", "TEMPE", 85281)])
    policy = spark.createDataFrame([(100, "BASIC", "HOME", 5), (101, "PLUS", "AUTO", 7)], SCHEMAS[POLICY])
    sales = spark.createDataFrame(
        [
            (500, 1, 10, 100, dt.date(2023, 5, 1), Decimal("10.00")),
            (501, 2, 11, 101, dt.date(2024, 1, 2), Decimal("20.00")),
            (502, 1, 12, 101, dt.date(2024, 3, 4), Decimal("30.00")),
            (502, 1, 12, 101, dt.date(2024, 3, 4), Decimal("30.00")),
        ],
        SCHEMAS[SALES],
    )
    return book_from_frames(
        spark,
        {
            AGENTS: agents.toDF("a_id", "a_name", "a_city", "a_zip"),
            CLIENTS: clients.toDF("c_id", "c_name", "c_city", "c_zip"),
            POLICY: policy,
            SALES: sales,
        },
    )


def test_match_scalar_follows_single_value_rule(spark):
    df = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "X")], "id long, city string")
    one = spark.createDataFrame([("X",)], "c string")
    none = spark.createDataFrame([], "c string")
    # Two equal values still break the rule.
    two = spark.createDataFrame([("X",), ("X",)], "c string")
    assert sorted(r.id for r in match_scalar(df, "city", one).collect()) == [1, 3]
    assert match_scalar(df, "city", none).collect() == []
    with pytest.raises(Exception, match=TOO_MANY):
        match_scalar(df, "city", two).collect()


def test_strict_lookups_fail_on_ambiguous_values(spark):
    book = _book(spark)
    # DEE is one client: both TEMPE agents, whatever their case or trailing blanks.
    assert sorted(r.a_id for r in lookups.agents_near_client(book, "dee", strict=True).collect()) == [1, 3]
    assert lookups.agents_near_client(book, "nobody", strict=True).collect() == []
    # EVE names two client rows; the loose form takes both cities, the strict one fails.
    assert sorted(r.a_id for r in lookups.agents_near_client(book, "Eve").collect()) == [1, 2, 3]
    with pytest.raises(Exception, match=TOO_MANY):
        lookups.agents_near_client(book, "Eve", strict=True).collect()
    assert [r.purchase_id for r in lookups.sales_in_client_city(book, "mesa", strict=True).collect()] == [501]
    with pytest.raises(Exception, match=TOO_MANY):
        lookups.sales_in_client_city(book, "tempe", strict=True).collect()
    assert [r.name for r in lookups.policies_sold_by_agent(book, 2, strict=True).collect()] == ["PLUS"]
    with pytest.raises(Exception, match=TOO_MANY):
        lookups.policies_sold_by_agent(book, 1, strict=True).collect()
    with pytest.raises(Exception, match=TOO_MANY):
        reports.policy_counts_for_city(book, "TEMPE", strict=True).collect()


CASES = [
    (" 42 ", T.LongType(), 42),
    ("", T.LongType(), None),
    ("4x", T.LongType(), None),
    ("-3", T.LongType(), None),
    ("1e3", T.IntegerType(), None),
    ("02134", T.IntegerType(), 2134),
    ("99999999999", T.IntegerType(), None),
    ("12.345", T.DecimalType(12, 2), Decimal("12.35")),
    ("-0.005", T.DecimalType(12, 2), Decimal("-0.01")),
    (".5", T.DecimalType(12, 2), Decimal("0.50")),
    ("12,5", T.DecimalType(12, 2), None),
    ("2024-2-9", T.DateType(), dt.date(2024, 2, 9)),
    ("2024-02-30", T.DateType(), None),
    ("09/02/2024", T.DateType(), None),
    (" keep as typed ", T.StringType(), " keep as typed "),
    (None, T.LongType(), None),
]


def test_eligible_agents_share_the_work_of_one_file(spark):
    book = _book(spark)
    clients = _people(spark, [(i, "DEE", "Tempe ", 85281) for i in range(200)]).toDF("c_id", "c_name", "c_city", "c_zip")
    pairs = lookups.eligible_agents(book, clients.coalesce(1)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.c_id, r.agents_id) for r in pairs) == [(i, a) for i in range(200) for a in (1, 3)]
    assert len({r.task for r in pairs}) >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("text,dtype,want", CASES)
def test_coerce_types_text_or_gives_null(spark, text, dtype, want):
    got = spark.createDataFrame([(text,)], "t string").select(coerce("t", dtype).alias("v")).first().v
    assert got == want


def test_purchase_year(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 31),), (None,)], "d date")
    assert [r.y for r in df.select(purchase_year("d").alias("y")).collect()] == [2019, None]


def _expected_sale_status(book_rows, batch):
    """The insert rules written out row by row, for comparison with the Spark plan."""
    agents, clients, policies, stored_sales = book_rows
    distinct = sorted(set(batch), key=repr)
    holders = {}
    for r in distinct:
        if r[0] is not None:
            holders[r[0]] = holders.get(r[0], 0) + 1
    want = []
    for r in distinct:
        pid, agent, client, policy, date, amount = r
        if pid is None or date is None or amount is None:
            status = "NOT_NULL"
        elif abs(amount) > Decimal("9999.99"):
            status = "DOMAIN"
        elif (agent is not None and agent not in agents) or (client is not None and client not in clients) or (
            policy is not None and policy not in policies
        ):
            status = "FOREIGN_KEY"
        elif holders[pid] >= 2 or pid in stored_sales:
            status = "PRIMARY_KEY"
        else:
            status = "OK"
        want.append((*r, status))
    return sorted(want, key=repr)


def test_insert_sales_applies_rules_in_order(spark):
    book = _book(spark)
    d = dt.date(2024, 6, 1)
    batch = [
        (600, 1, 10, 100, d, Decimal("5.00")),  # accepted
        (600, 1, 10, 100, d, Decimal("5.00")),  # exact copy, counts once
        (601, None, None, None, d, Decimal("-2.50")),  # NULL keys and a refund are legal
        (602, 9, 10, 100, d, Decimal("1.00")),  # missing agent
        (603, 1, 10, 100, None, Decimal("1.00")),  # no date
        (604, 1, 10, 100, d, Decimal("10000.00")),  # amount out of range
        (605, 1, 10, 100, d, Decimal("1.00")),  # key held by two different rows
        (605, 2, 11, 101, d, Decimal("2.00")),
        (500, 1, 10, 100, d, Decimal("1.00")),  # key already stored
        (501, 9, 10, 100, d, Decimal("1.00")),  # key already stored, and a missing agent
        (None, 1, 10, 100, d, Decimal("1.00")),  # no key
    ]
    rows = spark.createDataFrame(batch, SCHEMAS[SALES])
    outcome = insert_rows(book, SALES, rows, max_amount="9999.99")
    got = sorted((tuple(r) for r in outcome.outcome.collect()), key=repr)
    want = _expected_sale_status(({1, 2, 3}, {10, 11, 12}, {100, 101}, {500, 501, 502}), batch)
    assert got == want
    assert sorted(r.purchase_id for r in outcome.book.sales.select("purchase_id").distinct().collect()) == [
        500, 501, 502, 600, 601,
    ]


def test_insert_clients_from_text(spark):
    book = _book(spark)
    rows = spark.createDataFrame(
        [
            ("20", "GUS", "TEMPE", "85281"),
            ("21", "HAL", "MESA", "85-201"),  # zip does not parse
            ("22", "X" * 51, "MESA", "85201"),  # name too long
            ("10", "IVY", "MESA", "85201"),  # id already stored
            ("23", None, "MESA", "85201"),  # no name
        ],
        "c_id string, c_name string, c_city string, c_zip string",
    )
    outcome = insert_rows(book, CLIENTS, rows)
    status = {r.c_id: r.status for r in outcome.outcome.collect()}
    assert status == {20: "OK", 21: "DOMAIN", 22: "DOMAIN", 10: "PRIMARY_KEY", 23: "NOT_NULL"}
    added = outcome.book.clients.where(F.col("c_id") == 20).collect()
    assert [(r.c_name, r.c_zip) for r in added] == [("GUS", 85281)]


def test_monthly_running_commission_ends_at_agent_total(spark, medium):
    book = read_book(spark, medium)
    monthly = reports.agent_monthly_commission(book)
    last = latest_running(monthly)
    totals = {r.a_id: r.total_commission for r in reports.agent_commission_totals(book).collect()}
    assert last and last == totals
    sales = {r.a_id: r.sales for r in reports.agent_commission_totals(book).collect()}
    summed = {}
    for r in monthly.collect():
        summed[r.a_id] = summed.get(r.a_id, 0) + r.sales
    assert summed == sales


def latest_running(monthly):
    """The running commission of each agent's latest month."""
    latest = {}
    for r in monthly.collect():
        if r.a_id not in latest or r.month > latest[r.a_id][0]:
            latest[r.a_id] = (r.month, r.running_commission)
    return {k: v for k, (_, v) in latest.items()}


def test_line_share_by_city_on_built_rows(spark):
    book = _book(spark)
    extra = spark.createDataFrame(
        [
            (503, 3, 10, 100, dt.date(2024, 5, 5), Decimal("1.50")),
            (504, None, None, 100, dt.date(2024, 5, 6), Decimal("9.00")),  # no client: not in any city
        ],
        SCHEMAS[SALES],
    )
    book = book.append(SALES, extra)
    got = sorted(tuple(r) for r in reports.policy_line_share_by_city(book).collect())
    # TEMPE: DEE bought HOME twice (500, 503); eve bought AUTO once (502, stored twice).
    assert got == [
        ("MESA", "AUTO", 1, Decimal("20.00"), 1.0, 1),
        ("TEMPE", "AUTO", 1, Decimal("30.00"), 1 / 3, 2),
        ("TEMPE", "HOME", 2, Decimal("11.50"), 2 / 3, 1),
    ]


def test_repeat_purchase_gaps_split_a_busy_client(spark):
    rng = random.Random(7)
    start = dt.date(2020, 1, 1)
    rows, pid = [], 1000
    # Client 10 holds most sales, so its ranks span several range partitions.
    for client, n in ((10, 400), (11, 3), (12, 1)):
        for _ in range(n):
            rows.append((pid, 1, client, 100, start + dt.timedelta(days=rng.randrange(0, 900)), Decimal("1.00")))
            pid += 1
    rows.append(rows[0])  # an exact copy counts once
    rows.append((pid, 1, None, 100, start, Decimal("1.00")))  # no client
    rows.append((pid + 1, 1, 99, 100, start, Decimal("1.00")))  # a client id naming no client
    book = _book(spark)
    book = book_from_frames(
        spark,
        {t: book.df(t) for t in (AGENTS, CLIENTS, POLICY)} | {SALES: spark.createDataFrame(rows, SCHEMAS[SALES])},
    )
    got = {r.c_id: r for r in reports.client_repeat_purchase_gaps(book).collect()}

    want = {}
    for client in (10, 11, 12):
        dates = sorted((r[4], r[0]) for r in set(rows) if r[2] == client)
        gaps = sorted((b[0] - a[0]).days for a, b in zip(dates, dates[1:]))
        want[client] = (
            len(dates), dates[0][0], dates[-1][0], len(gaps),
            sum(gaps) / len(gaps) if gaps else None,
            median(gaps) if gaps else None,
            max(gaps) if gaps else None,
        )
    assert set(got) == set(want)
    for client, w in want.items():
        r = got[client]
        assert (r.purchases, r.first_purchase, r.last_purchase, r.gaps) == w[:4]
        assert (r.mean_gap_days is None and w[4] is None) or abs(r.mean_gap_days - w[4]) < 1e-9
        assert (r.median_gap_days, r.max_gap_days) == w[5:]


def test_load_table_types_raw_text_without_failing(spark):
    raw = spark.createDataFrame(
        [
            ("1", " 7", "3", "100", "2024-1-5", "12.345"),
            ("2", "", None, "x", "2024-13-01", "abc"),  # unparsable values become NULL
        ],
        "purchase_id string, agent_id string, client_id string, policy_id string, date_purchased string, amount string",
    )
    got = [tuple(r) for r in load_table(raw, SALES).orderBy("purchase_id").collect()]
    assert got == [
        (1, 7, 3, 100, dt.date(2024, 1, 5), Decimal("12.35")),
        (2, None, None, None, None, None),
    ]
    assert load_table(raw, SALES).schema == SCHEMAS[SALES]


def test_insert_agents_and_products(spark):
    book = _book(spark)
    agents = spark.createDataFrame(
        [
            (4, "DAN", "MESA", 85201),
            (4, "DAN", "MESA", 85201),  # exact copy, counts once
            (1, "ANN", "TEMPE", 85281),  # key already stored
            (5, "EDDA", None, 85201),  # no city
        ],
        SCHEMAS[AGENTS],
    )
    out = insert_rows(book, AGENTS, agents)
    assert sorted((r.a_id, r.status) for r in out.outcome.collect()) == [(1, "PRIMARY_KEY"), (4, "OK"), (5, "NOT_NULL")]
    assert sorted(r.a_id for r in out.book.agents.collect()) == [1, 2, 3, 4]
    products = spark.createDataFrame(
        [(102, "GOLD", "LIFE", 9), (103, "SILVER", "LIFE", None), (104, "L" * 60, "LIFE", 3)], SCHEMAS[POLICY]
    )
    out = insert_rows(book, POLICY, products)
    assert sorted((r.policy_id, r.status) for r in out.outcome.collect()) == [
        (102, "OK"), (103, "NOT_NULL"), (104, "DOMAIN"),
    ]
