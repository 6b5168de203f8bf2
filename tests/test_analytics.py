"""Approximate, sampled and learned queries against exact answers and their error bounds."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from policybook.book import book_from_frames, read_book
from policybook.operators import approx, sampling, scoring
from policybook.plans import analytics
from policybook.schema import REQUESTS
from policybook.session import materialize
from policybook.sources.parquet import read_feed
from tests.conftest import duck


@pytest.mark.parametrize("where", ["small", "odd"])
def test_distinct_clients_within_error(spark, request, where):
    folder = request.getfixturevalue(where)
    got = {r[0]: r[1] for r in analytics.approx_distinct_clients_per_agent(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT agent_id, count(DISTINCT client_id) FROM policies_sold WHERE agent_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[a] - exact[a]) / max(exact[a], 1) for a in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_distinct_clients_of_a_busy_agent(spark):
    # Made-up sales: agent 1 sells twice to each of 1500 clients, 50 others to one or two clients each.
    pairs = [(1, i % 1500) for i in range(3000)] + [(2 + i % 50, i % 75) for i in range(150)] + [(2, None), (None, 5)]
    sales = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "purchase_id long, agent_id long, client_id long")
    sales = sales.selectExpr("*", "1L AS policy_id", "date'2024-01-01' AS date_purchased", "CAST(1 AS decimal(12,2)) AS amount")
    book = book_from_frames(spark, {"policies_sold": sales})
    spread = approx.approx_distinct_clients_per_agent(book, busy_sales=1000)
    got = dict(map(tuple, spread.collect()))
    assert got == dict(map(tuple, approx.approx_distinct_clients_per_agent(book).collect()))
    assert len(got) == 51 and abs(got[1] - 1500) <= 75


@pytest.mark.parametrize("where", ["small", "odd"])
def test_quantiles_within_rank_error(spark, request, where):
    folder = request.getfixturevalue(where)
    got = analytics.approx_amount_quantiles_by_type(spark, folder).collect()
    rows = duck(folder).execute(
        "SELECT upper(rtrim(p.type)), CAST(s.amount AS DOUBLE) FROM (SELECT DISTINCT * FROM policies_sold) s "
        "JOIN policy_catalog p USING (policy_id)").fetchall()
    by_type: dict[str, list[float]] = {}
    for t, a in rows:
        by_type.setdefault(t, []).append(a)
    assert {r["type"] for r in got} == set(by_type)
    for r in got:
        amounts = sorted(by_type[r["type"]])
        n = len(amounts)
        assert r["sales"] == n
        for q, col in zip((0.25, 0.5, 0.75, 0.99), ("p25", "p50", "p75", "p99")):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _exact_counts(folder):
    return dict(duck(folder).execute(
        "SELECT policy_id, count(*) FROM (SELECT DISTINCT * FROM policies_sold) WHERE policy_id IS NOT NULL GROUP BY 1").fetchall())


@pytest.mark.parametrize("share", [0.01, 0.003, 0.002])
def test_heavy_hitters_meet_their_guarantee(spark, small, share):
    exact = _exact_counts(small)
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_top_selling_policies(read_book(spark, small), share).collect()}
    for p, c in exact.items():
        if c >= share * n:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= (share - 0.001) * n
        assert abs(est - exact[p]) <= 0.001 * n


def test_misra_gries_bound_with_few_counters(spark, small):
    exact = _exact_counts(small)
    n = sum(exact.values())
    k = 40
    got = {r[0]: r[1] for r in approx.approx_top_selling_policies(read_book(spark, small), 0.0, counters=k).collect()}
    assert len(got) <= k
    for p, est in got.items():
        assert est <= exact[p] <= est + n / (k + 1)


def test_heavy_hitters_find_a_hot_product(spark):
    # Made-up sales: product 7 holds a third of all rows, the rest spread thinly.
    rows = [(i, 1, 1, 7 if i % 3 == 0 else 100 + i % 400, dt.date(2024, 1, 1), 10) for i in range(6000)]
    sales = spark.createDataFrame(rows, "purchase_id long, agent_id long, client_id long, policy_id long, date_purchased date, amount int")
    book = book_from_frames(spark, {"policies_sold": sales.withColumn("amount", F.col("amount").cast("decimal(12,2)"))})
    got = {r[0]: r[1] for r in approx.approx_top_selling_policies(book, 0.01).collect()}
    assert set(got) == {7}
    assert abs(got[7] - 2000) <= 6


def test_audit_sample_sizes_and_reproducibility(spark, odd):
    a = analytics.audit_sample_sales(spark, odd, 0.01, seed=3)
    b = analytics.audit_sample_sales(spark, odd, 0.01, seed=3)
    c = analytics.audit_sample_sales(spark, odd, 0.01, seed=4)
    ra, rb, rc = (sorted(tuple(r) for r in x.collect()) for x in (a, b, c))
    assert ra == rb and ra != rc
    sizes = Counter(agent for _, agent in ra)
    per_agent = dict(duck(odd).execute(
        "SELECT agent_id, count(DISTINCT purchase_id) FROM policies_sold WHERE agent_id IS NOT NULL GROUP BY 1").fetchall())
    from decimal import ROUND_HALF_UP, Decimal

    for agent, n in per_agent.items():
        want = max(1, int((Decimal(n) * Decimal("0.01")).quantize(Decimal(1), rounding=ROUND_HALF_UP)))
        assert sizes[agent] == want
    assert len({p for p, _ in ra}) == len(ra)


def test_audit_sample_is_uniform(spark):
    # Made-up: one agent with 20 sales and another with 7; each seed draws 2 and 1 of them.
    rows = [(i, 1 if i < 20 else 2, 1, 1, dt.date(2024, 1, 1)) for i in range(27)]
    sales = spark.createDataFrame(rows, "purchase_id long, agent_id long, client_id long, policy_id long, date_purchased date")
    sales = sales.withColumn("amount", F.lit(1).cast("decimal(12,2)"))
    book = book_from_frames(spark, {"policies_sold": sales})
    picks = Counter()
    seeds = 150
    for seed in range(seeds):
        chosen = [r[0] for r in sampling.audit_sample_sales(book, 0.1, seed).collect()]
        assert sum(1 for p in chosen if p < 20) == 2 and sum(1 for p in chosen if p >= 20) == 1
        picks.update(chosen)
    for p in range(20):
        assert 3 <= picks[p] <= 30
    for p in range(20, 27):
        assert 8 <= picks[p] <= 40


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs the test data")
def test_cancellation_scores_rank_held_out_sales(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    book = read_book(spark, folder)
    requests = read_feed(spark, folder, REQUESTS)
    data = materialize(scoring.labelled_sales(book, requests), "labelled-sales")
    model = scoring.fit_cancellation_model(data)
    scores = scoring.cancellation_risk_scores(data, model)
    labelled = scoring.cancel_labels(scores, requests)
    test = scoring.held_out(labelled)
    assert test.where("label = 1").count() >= 1000
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc >= 0.58
    assert scores.count() == book.sales.select("purchase_id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_propensity_recommends_new_lines_only(spark, small):
    recs = analytics.policy_type_propensity(spark, small).collect()
    held = set(duck(small).execute(
        "SELECT DISTINCT s.client_id, upper(rtrim(p.type)) FROM policies_sold s JOIN policy_catalog p USING (policy_id) "
        "WHERE s.client_id IS NOT NULL").fetchall())
    types = {t for (t,) in duck(small).execute("SELECT DISTINCT upper(rtrim(type)) FROM policy_catalog").fetchall()}
    per_client = Counter(r["c_id"] for r in recs)
    assert recs and max(per_client.values()) <= 3
    for r in recs:
        assert (r["c_id"], r["type"]) not in held
        assert r["type"] in types


def test_propensity_maps_large_client_ids_back(spark):
    big = 2**40
    policy = spark.createDataFrame(
        [(1, "A", "HOME", 5), (2, "B", "AUTO", 5), (3, "C", "BOAT", 5), (4, "D", "LIFE", 5)],
        "policy_id long, name string, type string, commission_percentage int",
    )
    # Four made-up clients with ids beyond the int range; each holds two lines of cover.
    held = {big + 1: (1, 2), big + 2: (2, 3), big + 3: (3, 4), big + 4: (1, 4)}
    rows, pid = [], 1
    for client, products in held.items():
        for p in products:
            rows.append((pid, None, client, p, dt.date(2024, 1, 1), 1))
            pid += 1
    sales = spark.createDataFrame(rows, "purchase_id long, agent_id long, client_id long, policy_id long, date_purchased date, amount int")
    sales = sales.withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    book = book_from_frames(spark, {"policy_catalog": policy, "policies_sold": sales})
    recs = scoring.policy_type_propensity(book, top=3).collect()
    names = {1: "HOME", 2: "AUTO", 3: "BOAT", 4: "LIFE"}
    assert {r.c_id for r in recs} == set(held)
    for r in recs:
        assert r.type in names.values()
        assert r.type not in {names[p] for p in held[r.c_id]}
    assert all(n == 2 for n in Counter(r.c_id for r in recs).values())


def test_propensity_spreads_clients_over_rows_only_at_the_end(spark, small):
    plan = analytics.policy_type_propensity(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == plan.count("Generate ") == 1
    assert "LeftAnti" not in plan


def test_best_new_lines_agree_with_the_model(spark):
    # Made-up purchases: client c holds line i when the bits of c say so; client 15 holds them all.
    names = ["AUTO", "BOAT", "HOME", "LIFE"]
    held = {c: {i: float(1 + (c + i) % 3) for i in range(4) if c >> i & 1} for c in range(1, 16)}
    ratings = spark.createDataFrame([(c, i, n) for c, h in held.items() for i, n in h.items()], "user int, item int, bought float")
    model = ALS(userCol="user", itemCol="item", ratingCol="bought", implicitPrefs=True, rank=4, seed=0, nonnegative=True).fit(ratings)
    clients = spark.createDataFrame(
        [(2**40 + c, c, [(names[i], n) for i, n in h.items()]) for c, h in held.items()],
        "client_id long, user int, held array<struct<type: string, bought: float>>",
    )
    got = {(r.c_id - 2**40, r.rank): (r.type, r.score) for r in scoring.best_new_lines(clients, model, F.lit(names), 2).collect()}
    want = {}
    for user, lines in model.recommendForAllUsers(4).collect():
        new = sorted((-line.rating, names[line.item]) for line in lines if line.item not in held[user])
        want |= {(user, k + 1): (name, -score) for k, (score, name) in enumerate(new[:2])}
    assert set(got) == set(want) and 15 not in {c for c, _ in got}
    for key, (name, score) in want.items():
        assert got[key][0] == name and got[key][1] == pytest.approx(score, abs=1e-6)
