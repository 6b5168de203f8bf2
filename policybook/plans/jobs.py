"""Jobs over a folder of tables: each takes ``(spark, folder)`` plus optional parameters.

A job opens the book (the four stored tables) and any feed it needs from ``folder``,
runs one operator, and returns its result as a DataFrame.  Jobs that change the book
write a new book version under the session's shared folder and return the
per-request outcome read back from what they wrote.

Where a parameter is left out, a job picks a value from the data itself - for
example the city of the agent with the smallest id - so that it always reports on
rows that exist, at any size of book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.book import Book, read_book
from policybook.functions.text import normalize_text
from policybook.operators import baskets, lookups, reports
from policybook.schema import LOOKUPS
from policybook.session import fresh_dir
from policybook.sources.parquet import read_feed

#: Default of parameters for which None is a value, namely SQL's NULL.
NOT_GIVEN = object()


def _book(spark: SparkSession, folder: str) -> Book:
    return read_book(spark, folder)


def _smallest(df: DataFrame, key: str, value: str):
    """The ``value`` of the row with the smallest ``key`` (a distributed top-1), or None."""
    row = df.where(F.col(key).isNotNull()).orderBy(key).select(value).first()
    return None if row is None else row[0]


def default_city(book: Book) -> str | None:
    """The city of the agent with the smallest a_id."""
    return _smallest(book.agents, "a_id", "a_city")


def default_agent_id(book: Book) -> int | None:
    """The smallest a_id."""
    return _smallest(book.agents, "a_id", "a_id")


def default_client_name(book: Book) -> str | None:
    """The name of the client with the smallest c_id."""
    return _smallest(book.clients, "c_id", "c_name")


def unique_client_name(book: Book) -> str | None:
    """The smallest-id client whose normalised name no other client shares."""
    once = (
        book.clients.groupBy(normalize_text("c_name").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("c_id").alias("c_id"))
        .where(F.col("n") == 1)
    )
    return _smallest(once, "c_id", "k")


def default_type(book: Book) -> str | None:
    """The line of cover of the product with the smallest policy_id."""
    return _smallest(book.policy, "policy_id", "type")


# Reports


def commission_per_sale(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the commission report in its order (to a fresh folder by default) and return it."""
    target = target or fresh_dir(spark, "commission-report")
    reports.commission_per_sale(_book(spark, folder)).write.parquet(target)
    return reports.in_commission_order(spark.read.parquet(target)).select("a_name", "commission_earned_per_sale")


def sales_with_policy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_with_policy(_book(spark, folder))


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_detail(_book(spark, folder))


def policy_sales_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.policy_sales_counts(_book(spark, folder))


def best_selling_policy(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return reports.best_selling_policy(_book(spark, folder), k)


def best_selling_policy_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_selling_policy_per_type(_book(spark, folder))


def policy_counts_for_city(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    return reports.policy_counts_for_city(book, city if city is not None else default_city(book))


def policy_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.policy_counts_by_city(_book(spark, folder))


def commission_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commission_rank(_book(spark, folder))


def nth_highest_commission(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return reports.nth_highest_commission(_book(spark, folder), n)


def nth_highest_commission_ties(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return reports.nth_highest_commission_ties(_book(spark, folder), n)


def agent_commission_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_commission_totals(_book(spark, folder))


def agent_commission_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_commission_by_year(_book(spark, folder))


def top_agents_by_commission(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_agents_by_commission(_book(spark, folder), k)


def agent_monthly_commission(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_monthly_commission(_book(spark, folder))


def policy_line_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.policy_line_share_by_city(_book(spark, folder))


def client_repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_repeat_purchase_gaps(_book(spark, folder))


def policy_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.policy_sales_by_year(_book(spark, folder))


def agent_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_product_mix(_book(spark, folder))


def client_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_purchase_history(_book(spark, folder))


def cross_city_sales_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_city_sales_by_agent(_book(spark, folder))


def dormant_agents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dormant_agents(_book(spark, folder))


def unsold_policies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unsold_policies(_book(spark, folder))


def city_roster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_roster(_book(spark, folder))


def clients_without_local_agent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clients_without_local_agent(_book(spark, folder))


def zip_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zip_city_conflicts(_book(spark, folder))


def possible_duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    return reports.possible_duplicate_clients(_book(spark, folder))


# Lookups


def list_agents(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.list_agents(_book(spark, folder))


def list_sales(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.list_sales(_book(spark, folder))


def agents_in_city(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    return lookups.agents_in_city(book, city if city is not None else default_city(book))


def clients_in_city(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    return lookups.clients_in_city(book, city if city is not None else default_city(book))


def find_agent(spark: SparkSession, folder: str, name: str | None = NOT_GIVEN, city: str | None = NOT_GIVEN) -> DataFrame:
    book = _book(spark, folder)
    if name is NOT_GIVEN and city is NOT_GIVEN:
        name = _smallest(book.agents, "a_id", "a_name")
        city = default_city(book)
    return lookups.find_agent(book, None if name is NOT_GIVEN else name, None if city is NOT_GIVEN else city)


def sales_by_agent(spark: SparkSession, folder: str, agent_id: int | None = NOT_GIVEN) -> DataFrame:
    book = _book(spark, folder)
    return lookups.sales_by_agent(book, default_agent_id(book) if agent_id is NOT_GIVEN else agent_id)


def policies_of_type(spark: SparkSession, folder: str, type_: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    return lookups.policies_of_type(book, type_ if type_ is not None else default_type(book))


def agents_near_client(spark: SparkSession, folder: str, client_name: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    name = client_name if client_name is not None else default_client_name(book)
    return lookups.agents_near_client(book, name)


def agents_near_client_strict(spark: SparkSession, folder: str, client_name: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    name = client_name if client_name is not None else unique_client_name(book)
    return lookups.agents_near_client(book, name, strict=True)


def sales_in_client_city(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    book = _book(spark, folder)
    return lookups.sales_in_client_city(book, city if city is not None else default_city(book))


def policies_sold_by_agent(spark: SparkSession, folder: str, agent_id: int | None = None) -> DataFrame:
    book = _book(spark, folder)
    return lookups.policies_sold_by_agent(book, agent_id if agent_id is not None else default_agent_id(book))


def policy_type_offered(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.policy_type_offered(_book(spark, folder), read_feed(spark, folder, LOOKUPS))


def eligible_agents(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.eligible_agents(_book(spark, folder))


def agent_sales_status(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.agent_sales_status(_book(spark, folder), read_feed(spark, folder, LOOKUPS))


def policies_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.policies_bought_together(read_book(spark, folder))
