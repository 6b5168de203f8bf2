"""Lookups by city, name, agent and line of cover.

The interactive menu answered one question at a time; here each question is a filter
or a join over whole tables, and the "for every client / lookup at once" forms
replace loops over prompts.  Text compares after upper-casing and removing trailing
blanks on both sides; values are bound as data, never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.text import normalize_text, text_equals
from policybook.operators.common import SALE_COLUMNS, distinct_sales, match_scalar

#: Tasks that make the pairs of clients and agents, for each core; several even out cores of unequal speed.
TASKS_PER_CORE = 4


def list_agents(book: Book) -> DataFrame:
    """Every agent under the display column names, values as stored."""
    return book.agents.select(
        F.col("a_id").alias("agents_id"),
        F.col("a_name").alias("agents_name"),
        F.col("a_city").alias("agents_city"),
        F.col("a_zip").alias("agents_zip"),
    )


def list_sales(book: Book) -> DataFrame:
    """Every distinct sale with its six columns."""
    return distinct_sales(book).select(*SALE_COLUMNS)


def agents_in_city(book: Book, city: str) -> DataFrame:
    """Agents of one city, as the first half of menu option one lists them."""
    return list_agents(book).where(text_equals("agents_city", city))


def clients_in_city(book: Book, city: str) -> DataFrame:
    """Clients of one city, as the second half of menu option one lists them."""
    return book.clients.where(text_equals("c_city", city)).select(
        F.col("c_id").alias("clients_id"),
        F.col("c_name").alias("clients_name"),
        F.col("c_city").alias("clients_city"),
        F.col("c_zip").alias("clients_zip"),
    )


def find_agent(book: Book, name: str | None, city: str | None) -> DataFrame:
    """Agents with the given name in the given city; there may be several."""
    return book.agents.where(text_equals("a_name", name) & text_equals("a_city", city)).select(
        "a_id", "a_name", "a_city", "a_zip"
    )


def sales_by_agent(book: Book, agent_id: int | None) -> DataFrame:
    """All distinct sales recorded for one agent id."""
    if agent_id is None:
        return list_sales(book).limit(0)
    found = book.sales.where(F.col("agent_id") == F.lit(agent_id).cast("long"))
    return distinct_sales(book, found).select(*SALE_COLUMNS)


def policies_of_type(book: Book, type_: str | None) -> DataFrame:
    """Products of one line of cover."""
    return book.policy.where(text_equals("type", type_)).select("policy_id", "name", "type", "commission_percentage")


def agents_near_client(book: Book, client_name: str | None, strict: bool = False) -> DataFrame:
    """Agents in the city of any client with the given name, each once.

    With ``strict`` the name must match at most one client row; two or more fail.
    """
    named = book.clients.where(text_equals("c_name", client_name))
    cities = named.select(normalize_text("c_city").alias("city"))
    agents = book.agents.withColumn("city", normalize_text("a_city"))
    near = match_scalar(agents, "city", cities) if strict else agents.join(cities, "city", "left_semi")
    return near.select("a_id", "a_name", "a_city", "a_zip")


def sales_in_client_city(book: Book, city: str, strict: bool = False) -> DataFrame:
    """Distinct sales whose client lives in the city; the agent's city plays no part."""
    clients = book.clients.where(text_equals("c_city", city)).select(F.col("c_id").alias("client_id"))
    found = match_scalar(book.sales, "client_id", clients) if strict else book.sales.join(clients, "client_id", "left_semi")
    return distinct_sales(book, found).select(*SALE_COLUMNS)


def policies_sold_by_agent(book: Book, agent_id: int | None, strict: bool = False) -> DataFrame:
    """The products an agent has sold, one row per product however often sold."""
    if agent_id is None:
        return book.policy.select("name", "type", "commission_percentage").limit(0)
    sold = book.sales.where(F.col("agent_id") == F.lit(agent_id).cast("long")).select("policy_id")
    found = match_scalar(book.policy, "policy_id", sold) if strict else book.policy.join(sold.distinct(), "policy_id", "left_semi")
    return found.select("name", "type", "commission_percentage")


def offered_types(book: Book) -> DataFrame:
    """The normalised lines of cover on sale."""
    return book.policy.select(normalize_text("type").alias("type_key")).distinct()


def policy_type_offered(book: Book, lookups: DataFrame) -> DataFrame:
    """Per lookup: the type as asked, and whether some product has it."""
    types = offered_types(book).withColumn("offered", F.lit(True))
    return (
        lookups.select("request_id", "type")
        .withColumn("type_key", normalize_text("type"))
        .join(types, "type_key", "left")
        .select("request_id", "type", F.coalesce("offered", F.lit(False)).alias("offered"))
    )


def eligible_agents(book: Book, clients: DataFrame | None = None) -> DataFrame:
    """Every (client, agent) pair in the same city: the agents each client may buy from.

    The output is the city-wise product of clients and agents by definition; each
    pair is needed, so nothing is capped.  A client may have thousands of pairs, so the
    clients are first spread evenly: their file alone would give work to a few tasks only.
    """
    clients = book.clients if clients is None else clients
    tasks = TASKS_PER_CORE * book.spark.sparkContext.defaultParallelism
    agents = book.agents.select(
        normalize_text("a_city").alias("city"),
        F.col("a_id").alias("agents_id"),
        F.col("a_name").alias("agents_name"),
        F.col("a_city").alias("your_city"),
    )
    return (
        clients.select("c_id", normalize_text("c_city").alias("city"))
        .repartition(tasks, "c_id")
        .join(agents, "city", "inner")
        .select("c_id", "agents_id", "agents_name", "your_city")
    )


def selling_agents(book: Book) -> DataFrame:
    """The ids of agents that have sold anything, each once."""
    return book.sales.select(F.col("agent_id").alias("a_id")).where(F.col("a_id").isNotNull()).distinct()


def agent_sales_status(book: Book, lookups: DataFrame, sellers: DataFrame | None = None) -> DataFrame:
    """Per lookup and matching agent: HAS_SALES or NO_SALES; NOT_FOUND when no agent matches.

    ``sellers`` gives the result of ``selling_agents`` if it is at hand.
    """
    agents = book.agents.select(
        "a_id", normalize_text("a_name").alias("name_key"), normalize_text("a_city").alias("city_key")
    )
    sellers = (selling_agents(book) if sellers is None else sellers).withColumn("has_sales", F.lit(True))
    asked = lookups.select(
        "request_id", normalize_text("name").alias("name_key"), normalize_text("city").alias("city_key")
    )
    matched = asked.join(agents, ["name_key", "city_key"], "left").join(sellers, "a_id", "left")
    return matched.select(
        "request_id",
        "a_id",
        F.when(F.col("a_id").isNull(), "NOT_FOUND")
        .when(F.col("has_sales"), "HAS_SALES")
        .otherwise("NO_SALES")
        .alias("status"),
    )
