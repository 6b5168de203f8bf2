"""Products that the same clients hold together, to plan cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.session import materialize


def policies_bought_together(book: Book) -> DataFrame:
    """One row per pair of products with a common client: how many hold both, each, and the lift.

    A lift above 1 means that more clients hold both than chance would give.  Only sales that
    name a stored client and product count, and repeat purchases add nothing.  A client adds
    one row per pair of products held, which the length of the catalog bounds, and pairs are
    counted before they are shuffled.
    """
    clients = book.clients.select(F.col("c_id").alias("client_id"))
    sold = book.sales.select("client_id", "policy_id").distinct()
    held = sold.join(clients, "client_id", "left_semi").join(book.policy.select("policy_id"), "policy_id", "left_semi")
    held = materialize(held, "products-held")
    holders = held.agg(F.count_distinct("client_id")).first()[0]
    sizes = held.groupBy("policy_id").agg(F.count(F.lit(1)).alias("clients"))
    other = held.select("client_id", F.col("policy_id").alias("other_policy_id"))
    pairs = (
        held.join(other, "client_id")
        .where("policy_id < other_policy_id")
        .groupBy("policy_id", "other_policy_id")
        .agg(F.count(F.lit(1)).alias("clients_both"))
    )
    other_sizes = sizes.select(F.col("policy_id").alias("other_policy_id"), F.col("clients").alias("other_clients"))
    lift = F.col("clients_both") * holders / (F.col("clients") * F.col("other_clients"))
    return pairs.join(sizes, "policy_id").join(other_sizes, "other_policy_id").select(
        "policy_id", "other_policy_id", "clients_both", "clients", "other_clients", lift.alias("lift")
    )
