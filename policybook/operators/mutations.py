"""Changes to the book from tables of requests: add clients and agents, buy, cancel.

Each operator validates a whole table of requests with joins, numbers the valid ones
consecutively in request order (``operators.ids``), and returns an ``Outcome``: the
new book (stored folders reused, new rows pending a write) and one outcome row per
request.  The judged requests are written once, as both the outcome and the new rows come
from them; the book itself changes only when ``book.write_book`` is called.

Request tables hold exact copies of some rows; copies share their request_id and
count once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policybook.book import Book
from policybook.functions.parse import amount_within, clean, coerce, is_present, parse_amount, parse_zip
from policybook.functions.text import is_missing, normalize_text, too_long
from policybook.operators.common import distinct_sales
from policybook.operators.ids import assign_consecutive
from policybook.operators.integrity import DOMAIN, FOREIGN_KEY, NOT_NULL, PRIMARY_KEY, domain_flags, parent_flags
from policybook.schema import AGENTS, CLIENTS, DEFAULT_MAX_AMOUNT, FOREIGN_KEYS, KEYS, MAX_TEXT_LENGTH, SALES, SCHEMAS, required_columns
from policybook.session import materialize

OK = "OK"
NOT_FOUND = "NOT_FOUND"
REMOVED = "REMOVED"
PURCHASE_FAILURES = ("UNKNOWN_CLIENT", "TYPE_NOT_OFFERED", "NO_AGENT_IN_CITY", "AGENT_NOT_IN_CITY", "POLICY_NOT_OF_TYPE", "BAD_AMOUNT")


@dataclass(frozen=True)
class Outcome:
    """The book after a change, and one row per request saying what happened to it."""

    book: Book
    outcome: DataFrame


def requests_of(requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds, exact copies once."""
    return requests.where(F.col("kind").isin(list(kinds))).dropDuplicates(["request_id"])


def insert_rows(book: Book, table: str, rows: DataFrame, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT) -> Outcome:
    """Insert rows into any of the four tables, subject to the table's constraints.

    ``rows`` holds the table's columns, typed or as text; text is parsed to the
    declared types.  Exact copies count once.  Each distinct row is accepted (OK) or
    refused with the first rule it breaks, in the order NOT_NULL, DOMAIN (text that
    does not parse or is too long, an amount out of range), FOREIGN_KEY (a sale naming a missing
    agent, client or product) and PRIMARY_KEY (another row of the batch holds its key, or
    the key is stored already).  The outcome has one row per
    distinct row: its columns and ``status``.
    """
    key = KEYS[table]
    found = {f.name: f.dataType for f in rows.schema.fields}
    typed, unparsable = [], {}
    for f in SCHEMAS[table].fields:
        if isinstance(found[f.name], T.StringType) and not isinstance(f.dataType, T.StringType):
            value = coerce(f.name, f.dataType)
            unparsable[f.name] = f"_unparsable_{f.name}"
            typed.append((is_present(f.name) & value.isNull()).alias(unparsable[f.name]))
        else:
            value = F.col(f.name).cast(f.dataType)
        typed.append(value.alias(f.name))
    batch = rows.select(*typed).distinct()
    # Keys held by two distinct rows of the batch, and batch keys already stored; the
    # stored side contributes only its key column, cut down to the batch's keys.
    keys = batch.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) >= 2).alias("_shared"))
    stored = book.df(table).select(key).join(keys.select(key), key, "left_semi").distinct().withColumn("_stored", F.lit(True))
    judged = batch.join(keys, key, "left").join(stored, key, "left")
    orphan = F.lit(False)
    if table == SALES:
        judged = parent_flags(book, judged)
        for column, *_ in FOREIGN_KEYS:
            orphan = orphan | F.col(f"{column}_orphan")
    # A value typed but unparsable is a domain error, not a missing value.
    has_null = F.lit(False)
    for c in required_columns(table):
        has_null = has_null | (F.col(c).isNull() & ~F.col(unparsable[c]) if c in unparsable else F.col(c).isNull())
    bad_value = F.lit(False)
    for flag in unparsable.values():
        bad_value = bad_value | F.col(flag)
    for flag in domain_flags(table, max_amount).values():
        bad_value = bad_value | flag
    status = (
        F.when(has_null, NOT_NULL)
        .when(bad_value, DOMAIN)
        .when(orphan, FOREIGN_KEY)
        .when(F.coalesce(F.col("_shared"), F.lit(False)) | F.col("_stored").isNotNull(), PRIMARY_KEY)
        .otherwise(OK)
    )
    out = materialize(judged.select(*SCHEMAS[table].fieldNames(), status.alias("status")), "inserts")
    accepted = out.where(F.col("status") == OK).drop("status")
    return Outcome(book.append(table, accepted, fresh_keys=True), out)


def person_status(name: str = "name", city: str = "city", zip_: str = "zip") -> Column:
    """NOT_NULL, DOMAIN or OK for a new client or agent typed as name, city and zip text."""
    return (
        F.when(is_missing(name) | is_missing(city) | clean(zip_).isNull(), "NOT_NULL")
        .when(too_long(name, MAX_TEXT_LENGTH) | too_long(city, MAX_TEXT_LENGTH) | parse_zip(zip_).isNull(), "DOMAIN")
        .otherwise(OK)
    )


def _with_person(df: DataFrame) -> DataFrame:
    return df.withColumn("person_status", person_status()).select(
        "*",
        normalize_text("name").alias("new_name"),
        normalize_text("city").alias("new_city"),
        parse_zip("zip").alias("new_zip"),
    )


def _number(df: DataFrame, ok: Column, order_by: list[str], first: int, name: str) -> DataFrame:
    """Ids ``first, first+1, ...`` for rows where ``ok`` holds, in ``order_by`` order."""
    numbered = assign_consecutive(df.where(ok).select(*order_by), order_by, first, name)
    return df.join(numbered, order_by, "left")


def assign_ids(book: Book, requests: DataFrame, start: int = 150) -> DataFrame:
    """Consecutive client ids for the valid add-client requests, in request_id order."""
    reqs = requests_of(requests, "add_client").withColumn("person_status", person_status())
    largest = book.key_history(CLIENTS).agg(F.max("c_id")).first()[0] or 0
    first = max(start, largest + 1, book.next_ids.get(CLIENTS, 0))
    numbered = assign_consecutive(reqs.where(F.col("person_status") == OK).select("request_id"), ["request_id"], first, "c_id")
    return numbered.select("request_id", "c_id")


def _add_people(book: Book, requests: DataFrame, kind: str, table: str, prefix: str) -> Outcome:
    reqs = _with_person(requests_of(requests, kind))
    book = book.with_counters()
    first = book.next_ids[table]
    numbered = materialize(_number(reqs, F.col("person_status") == OK, ["request_id"], first, f"{prefix}_id"), "judged")
    ok = F.col("person_status") == OK
    out = numbered.select(
        "request_id",
        F.col("person_status").alias("status"),
        f"{prefix}_id",
        F.when(ok, F.col("new_name")).alias(f"{prefix}_name"),
        F.when(ok, F.col("new_city")).alias(f"{prefix}_city"),
        F.when(ok, F.col("new_zip")).alias(f"{prefix}_zip"),
    )
    added = out.where(ok).drop("request_id", "status")
    return Outcome(book.append(table, added, fresh_keys=True), out)


def add_clients(book: Book, requests: DataFrame) -> Outcome:
    """Insert clients from add-client requests: normalised text, validated, consecutive ids."""
    return _add_people(book, requests, "add_client", CLIENTS, "c")


def add_agents(book: Book, requests: DataFrame) -> Outcome:
    """Insert agents from add-agent requests: normalised text, validated, consecutive ids."""
    return _add_people(book, requests, "add_agent", AGENTS, "a")


def _purchase_status(
    book: Book,
    reqs: DataFrame,
    city_key: Column,
    known_client: Column,
    max_amount: str | Decimal,
) -> DataFrame:
    """Add ``purchase_status`` and ``sale_amount`` to purchase requests.

    ``city_key`` is the buyer's normalised city.  Checks, in order: the client is
    known, the type is on sale, some agent works in the city, the chosen agent exists
    and works there, the chosen product exists and has the type, the amount parses
    and is within ``max_amount``.
    """
    types = book.policy.select(normalize_text("type").alias("_type_key")).distinct().withColumn("_offered", F.lit(True))
    cities = book.agents.select(normalize_text("a_city").alias("_city_key")).distinct().withColumn("_has_agent", F.lit(True))
    agents = book.agents.select(F.col("a_id").alias("agent_id"), normalize_text("a_city").alias("_agent_city"))
    products = book.policy.select("policy_id", normalize_text("type").alias("_product_type"))
    amount = parse_amount("amount")
    checked = (
        reqs.withColumn("_type_key", normalize_text("type"))
        .withColumn("_city_key", city_key)
        .join(types, "_type_key", "left")
        .join(cities, "_city_key", "left")
        .join(agents, "agent_id", "left")
        .join(products, "policy_id", "left")
    )
    status = (
        F.when(~known_client, "UNKNOWN_CLIENT")
        .when(F.col("_offered").isNull(), "TYPE_NOT_OFFERED")
        .when(F.col("_has_agent").isNull(), "NO_AGENT_IN_CITY")
        .when(F.col("_agent_city").isNull() | (F.col("_agent_city") != F.col("_city_key")), "AGENT_NOT_IN_CITY")
        .when(F.col("_product_type").isNull() | (F.col("_product_type") != F.col("_type_key")), "POLICY_NOT_OF_TYPE")
        .when(amount.isNull() | ~amount_within(amount, max_amount), "BAD_AMOUNT")
        .otherwise(OK)
    )
    return checked.withColumn("purchase_status", status).withColumn("sale_amount", amount).drop(
        "_type_key", "_offered", "_has_agent", "_agent_city", "_product_type"
    )


def _new_sales(numbered: DataFrame, purchase_date: dt.date, client_col: str) -> DataFrame:
    return numbered.where(F.col("purchase_status") == OK).select(
        "purchase_id",
        "agent_id",
        F.col(client_col).alias("client_id"),
        "policy_id",
        F.lit(purchase_date).cast("date").alias("date_purchased"),
        F.col("sale_amount").alias("amount"),
    )


def purchase_policies(
    book: Book, requests: DataFrame, purchase_date: dt.date, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT
) -> Outcome:
    """Record purchases by existing clients after checking type, local agent, product and amount."""
    reqs = requests_of(requests, "purchase").select("request_id", "client_id", "type", "agent_id", "policy_id", "amount")
    clients = book.clients.select(F.col("c_id").alias("client_id"), normalize_text("c_city").alias("_client_city"))
    with_client = reqs.join(clients, "client_id", "left").withColumn("_known", F.col("_client_city").isNotNull())
    checked = _purchase_status(book, with_client, F.col("_client_city"), F.col("_known"), max_amount)
    book = book.with_counters()
    first = book.next_ids[SALES]
    numbered = materialize(_number(checked, F.col("purchase_status") == OK, ["request_id"], first, "purchase_id"), "judged")
    out = numbered.select(
        "request_id",
        F.col("purchase_status").alias("status"),
        "purchase_id",
        F.when(F.col("purchase_status") == OK, F.col("sale_amount")).alias("amount"),
    )
    return Outcome(book.append(SALES, _new_sales(numbered, purchase_date, "client_id"), fresh_keys=True), out)


def onboard_and_purchase(
    book: Book, requests: DataFrame, purchase_date: dt.date, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT
) -> Outcome:
    """Create a client from each onboard request, then buy under the new id.

    The client stays when the purchase fails; a rejected client buys nothing (NO_CLIENT).
    """
    reqs = _with_person(
        requests_of(requests, "onboard").select("request_id", "name", "city", "zip", "type", "agent_id", "policy_id", "amount")
    )
    book = book.with_counters()
    ids = book.next_ids
    with_client = _number(reqs, F.col("person_status") == OK, ["request_id"], ids[CLIENTS], "c_id")
    checked = _purchase_status(
        book, with_client, F.col("new_city"), F.col("person_status") == OK, max_amount
    ).withColumn("purchase_status", F.when(F.col("person_status") != OK, "NO_CLIENT").otherwise(F.col("purchase_status")))
    numbered = materialize(_number(checked, F.col("purchase_status") == OK, ["request_id"], ids[SALES], "purchase_id"), "judged")
    out = numbered.select(
        "request_id",
        F.col("person_status").alias("client_status"),
        "c_id",
        "purchase_status",
        "purchase_id",
    )
    clients = numbered.where(F.col("person_status") == OK).select(
        "c_id", F.col("new_name").alias("c_name"), F.col("new_city").alias("c_city"), F.col("new_zip").alias("c_zip")
    )
    new_book = book.append(CLIENTS, clients, fresh_keys=True).append(SALES, _new_sales(numbered, purchase_date, "c_id"), fresh_keys=True)
    return Outcome(new_book, out)


def _first_claims(reqs: DataFrame, key: str, available: DataFrame) -> DataFrame:
    """Mark the smallest request_id naming each available key as the one that removes it."""
    claims = reqs.join(available, key, "left_semi")
    first = claims.groupBy(key).agg(F.min("request_id").alias("_first"))
    return reqs.join(first, key, "left").withColumn("_wins", F.col("request_id") == F.col("_first"))


def cancel_purchases(book: Book, requests: DataFrame) -> Outcome:
    """Delete the sales named by cancel requests; the first request naming a sale removes it."""
    reqs = requests_of(requests, "cancel").select("request_id", "purchase_id")
    named = reqs.select("purchase_id").where(F.col("purchase_id").isNotNull()).distinct()
    stored = book.sales.select("purchase_id").join(named, "purchase_id", "left_semi").distinct()
    judged = _first_claims(reqs, "purchase_id", stored)
    status = F.when(F.col("_wins"), REMOVED).otherwise(NOT_FOUND).alias("status")
    out = materialize(judged.select("request_id", "purchase_id", status), "judged")
    removed = out.where(F.col("status") == REMOVED).select("purchase_id")
    return Outcome(book.remove(SALES, removed), out)


def cancel_by_policy(book: Book, requests: DataFrame) -> Outcome:
    """Delete every sale of each product named by a cancel-policy request; the product stays."""
    reqs = requests_of(requests, "cancel_policy").select("request_id", "policy_id")
    named = reqs.select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    sales = distinct_sales(book, book.sales.join(named, "policy_id", "left_semi"))
    per_policy = sales.groupBy("policy_id").agg(F.count(F.lit(1)).alias("_sales"))
    judged = _first_claims(reqs, "policy_id", per_policy.select("policy_id")).join(per_policy, "policy_id", "left")
    out = judged.select(
        "request_id",
        "policy_id",
        F.when(F.col("_wins"), REMOVED).otherwise(NOT_FOUND).alias("status"),
        F.when(F.col("_wins"), F.col("_sales")).otherwise(F.lit(0)).cast("long").alias("sales_removed"),
    )
    out = materialize(out, "judged")
    removed_policies = out.where(F.col("status") == REMOVED).select("policy_id")
    removed = book.sales.join(removed_policies, "policy_id", "left_semi").select("purchase_id")
    return Outcome(book.remove(SALES, removed), out)
