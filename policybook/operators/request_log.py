"""Applying a log of requests in order: add agents, onboard clients with a purchase, cancel.

Each request must see the effects of every earlier request, yet the log is applied
in one set-based job rather than a loop.  That works because the effects form a
chain without cycles:

* an agent's or client's validity depends only on its own text, so new ids are the
  consecutive numbering of the valid requests in log order;
* an onboard purchase depends on which agents exist when it is made: the stored
  agents plus the agents added by earlier requests.  Every row carries the position
  (``_at``) at which it appears, and "earlier" is a comparison of positions, joined
  per city and per agent id;
* a cancel removes a sale that exists when it is made - stored, or created by an
  earlier onboard - and that no earlier cancel removed: of the cancels that qualify
  for one sale, the earliest wins (a grouped minimum, not a window).

The log position is a struct of the ordering columns, so the same code applies the
log in request_id order or in arrival order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.parse import amount_within, parse_amount
from policybook.functions.text import normalize_text
from policybook.operators.ids import assign_consecutive
from policybook.operators.mutations import OK, NOT_FOUND, Outcome, _with_person, requests_of
from policybook.schema import AGENTS, CLIENTS, DEFAULT_MAX_AMOUNT, SALES
from policybook.session import materialize

LOG_KINDS = ("add_agent", "onboard", "cancel")
OUTCOME_COLUMNS = ["request_id", "kind", "status", "new_client_id", "new_agent_id", "new_purchase_id"]


def _before(available_at: Column, at: Column) -> Column:
    """A row available at ``available_at`` (NULL: stored before the log) exists at ``at``."""
    return available_at.isNull() | (available_at < at)


def _numbered(df: DataFrame, ok: Column, order_by: list[str], first: int, name: str) -> DataFrame:
    ids = assign_consecutive(df.where(ok).select(*order_by), order_by, first, name)
    return df.join(ids, order_by, "left")


def apply_request_log(
    book: Book,
    requests: DataFrame,
    purchase_date: dt.date,
    order_by: tuple[str, ...] = ("request_id",),
    max_amount: str | Decimal = DEFAULT_MAX_AMOUNT,
) -> Outcome:
    """Apply add_agent, onboard and cancel requests in ``order_by`` order.

    Other kinds are left out.  Returns the new book (next ids stored with it) and one
    outcome row per request: request_id, kind, status, new_client_id, new_agent_id,
    new_purchase_id.
    """
    order = list(order_by)
    # The log is read by every branch below: deduplicate it once and keep the result.
    reqs = materialize(requests_of(requests, *LOG_KINDS).withColumn("_at", F.struct(*[F.col(c) for c in order])), "request-log")
    book = book.with_counters()
    ids = book.next_ids

    # Agents: validity from the text alone; ids in log order.
    agent_reqs = _with_person(reqs.where(F.col("kind") == "add_agent"))
    agent_reqs = materialize(_numbered(agent_reqs, F.col("person_status") == OK, order, ids[AGENTS], "new_agent_id"), "request-log")
    new_agents = agent_reqs.where(F.col("person_status") == OK).select(
        F.col("new_agent_id").alias("a_id"),
        F.col("new_name").alias("a_name"),
        F.col("new_city").alias("a_city"),
        F.col("new_zip").alias("a_zip"),
        "_at",
    )
    all_agents = book.agents.select("a_id", "a_name", "a_city", "a_zip", F.lit(None).cast(reqs.schema["_at"].dataType).alias("_at")).unionByName(new_agents)

    # Onboard: the client first, then the purchase against agents existing at that point.
    onboard = _with_person(reqs.where(F.col("kind") == "onboard"))
    onboard = _numbered(onboard, F.col("person_status") == OK, order, ids[CLIENTS], "new_client_id")
    types = book.policy.select(normalize_text("type").alias("_type_key")).distinct().withColumn("_offered", F.lit(True))
    city_agents = all_agents.groupBy(normalize_text("a_city").alias("new_city")).agg(
        F.max(F.col("_at").isNull()).alias("_stored_agent"), F.min("_at").alias("_first_new_agent")
    )
    chosen = all_agents.select(
        F.col("a_id").alias("agent_id"), normalize_text("a_city").alias("_agent_city"), F.col("_at").alias("_agent_at")
    )
    products = book.policy.select("policy_id", normalize_text("type").alias("_product_type"))
    amount = parse_amount("amount")
    checked = (
        onboard.withColumn("_type_key", normalize_text("type"))
        .join(types, "_type_key", "left")
        .join(city_agents, "new_city", "left")
        .join(chosen, "agent_id", "left")
        .join(products, "policy_id", "left")
    )
    has_local = F.coalesce(F.col("_stored_agent"), F.lit(False)) | (
        F.col("_first_new_agent").isNotNull() & (F.col("_first_new_agent") < F.col("_at"))
    )
    agent_ok = F.col("_agent_city").isNotNull() & _before(F.col("_agent_at"), F.col("_at")) & (
        F.col("_agent_city") == F.col("new_city")
    )
    status = (
        F.when(F.col("person_status") != OK, F.col("person_status"))
        .when(F.col("_offered").isNull(), "TYPE_NOT_OFFERED")
        .when(~has_local, "NO_AGENT_IN_CITY")
        .when(~agent_ok, "AGENT_NOT_IN_CITY")
        .when(F.col("_product_type").isNull() | (F.col("_product_type") != F.col("_type_key")), "POLICY_NOT_OF_TYPE")
        .when(amount.isNull() | ~amount_within(amount, max_amount), "BAD_AMOUNT")
        .otherwise(OK)
    )
    checked = checked.withColumn("status", status).withColumn("sale_amount", amount)
    checked = materialize(_numbered(checked, F.col("status") == OK, order, ids[SALES], "new_purchase_id"), "request-log")
    new_clients = checked.where(F.col("person_status") == OK).select(
        F.col("new_client_id").alias("c_id"),
        F.col("new_name").alias("c_name"),
        F.col("new_city").alias("c_city"),
        F.col("new_zip").alias("c_zip"),
    )
    new_sales = checked.where(F.col("status") == OK).select(
        F.col("new_purchase_id").alias("purchase_id"),
        "agent_id",
        F.col("new_client_id").alias("client_id"),
        "policy_id",
        F.lit(purchase_date).cast("date").alias("date_purchased"),
        F.col("sale_amount").alias("amount"),
        "_at",
    )

    # Cancels: a sale exists if stored or created earlier; the earliest qualifying cancel wins.
    cancels = reqs.where(F.col("kind") == "cancel").select("request_id", "kind", "purchase_id", "_at")
    # Only the stored sales that some cancel names matter: filter the fact by them first.
    named = cancels.select("purchase_id").where(F.col("purchase_id").isNotNull()).distinct()
    existing = (
        book.sales.select("purchase_id").join(named, "purchase_id", "left_semi").distinct()
        .withColumn("_sale_at", F.lit(None).cast(reqs.schema["_at"].dataType))
        .unionByName(new_sales.select("purchase_id", F.col("_at").alias("_sale_at")))
        .withColumn("_exists", F.lit(True))
    )
    claims = cancels.join(existing, "purchase_id", "left").withColumn(
        "_eligible", F.col("_exists").isNotNull() & _before(F.col("_sale_at"), F.col("_at"))
    )
    first_claim = claims.where("_eligible").groupBy("purchase_id").agg(F.min("_at").alias("_first"))
    judged = materialize(
        claims.join(first_claim, "purchase_id", "left").withColumn(
            "status", F.when(F.col("_eligible") & (F.col("_at") == F.col("_first")), OK).otherwise(NOT_FOUND)
        ),
        "request-log",
    )

    null_id = F.lit(None).cast("long")
    outcome = (
        agent_reqs.select(
            "request_id", "kind", F.col("person_status").alias("status"),
            null_id.alias("new_client_id"), "new_agent_id", null_id.alias("new_purchase_id"),
        )
        .unionByName(checked.select("request_id", "kind", "status", "new_client_id", null_id.alias("new_agent_id"), "new_purchase_id"))
        .unionByName(judged.select("request_id", "kind", "status", null_id.alias("new_client_id"), null_id.alias("new_agent_id"), null_id.alias("new_purchase_id")))
    )

    removed = judged.where(F.col("status") == OK).select("purchase_id")
    made = checked.agg(
        F.count("new_client_id").alias("c"), F.count("new_purchase_id").alias("s")
    ).first()
    counts = {"a": agent_reqs.where(F.col("new_agent_id").isNotNull()).count(), "c": made["c"], "s": made["s"]}
    new_book = (
        book.append(AGENTS, new_agents.drop("_at"), fresh_keys=True)
        .append(CLIENTS, new_clients, fresh_keys=True)
        .append(SALES, new_sales.drop("_at"), fresh_keys=True)
        .remove(SALES, removed)
        .with_next_ids({CLIENTS: ids[CLIENTS] + counts["c"], AGENTS: ids[AGENTS] + counts["a"], SALES: ids[SALES] + counts["s"]})
    )
    return Outcome(new_book, outcome.select(*OUTCOME_COLUMNS))


def outcome_summary(outcome: DataFrame) -> DataFrame:
    """How many requests of each kind ended in each status."""
    return outcome.groupBy("kind", "status").agg(F.count_distinct("request_id").alias("requests"))
