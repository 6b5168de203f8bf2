"""Sales reports: commission, best sellers, rate ranks and per-agent/product/client totals.

Every report counts a sale once even when the table holds exact copies of its row
(copies share the ``purchase_id`` key).  Aggregates are computed on the sales fact
before joining to a dimension, so the join sees one row per key and a hot agent or
product is collapsed by the map-side partial aggregation instead of being shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.money import commission, total_amount, total_commission
from policybook.functions.dates import purchase_year
from policybook.functions.text import normalize_text, text_equals
from policybook.operators.common import SALE_COLUMNS, distinct_sales, match_scalar
from policybook.operators.ids import rank_in_order
from policybook.schema import TOTAL_COMMISSION_TYPE


def in_commission_order(report: DataFrame) -> DataFrame:
    """Highest commission first, ties by purchase_id."""
    return report.orderBy(F.desc("commission_earned_per_sale"), F.asc("purchase_id"))


def sales_with_policy(book: Book) -> DataFrame:
    """Each distinct sale with its product's name, type and rate; unmatched products drop the sale."""
    policy = book.policy.select("policy_id", "name", "type", "commission_percentage")
    return distinct_sales(book).join(policy, "policy_id", "inner").select(
        *SALE_COLUMNS, "name", "type", "commission_percentage"
    )


def sales_detail(book: Book) -> DataFrame:
    """The star join: each sale with its product and its agent's name. Clients are not joined."""
    agents = book.agents.select(F.col("a_id").alias("agent_id"), "a_name")
    return sales_with_policy(book).join(agents, "agent_id", "inner").select(
        *SALE_COLUMNS, "name", "type", "commission_percentage", "a_name"
    )


def commission_per_sale(book: Book) -> DataFrame:
    """Commission earned on every sale with the agent's name, highest first, ties by purchase_id."""
    detail = sales_detail(book).select(
        "purchase_id", "a_name", commission("commission_percentage", "amount").alias("commission_earned_per_sale")
    )
    return in_commission_order(detail)


def _sold_counts(book: Book) -> DataFrame:
    """Distinct sales per policy_id, for products that exist in the catalog."""
    counts = distinct_sales(book).where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("num_sold")
    )
    return counts.join(book.policy.select("policy_id", "name", "type"), "policy_id", "inner")


def policy_sales_counts(book: Book) -> DataFrame:
    """All-time number of distinct sales of each sold product."""
    return _sold_counts(book).select("policy_id", "name", "type", "num_sold")


def best_selling_policy(book: Book, k: int = 1) -> DataFrame:
    """The k most-sold products, most sales first, ties by lower policy_id."""
    return (
        _sold_counts(book)
        .orderBy(F.col("num_sold").desc(), F.col("policy_id").asc())
        .limit(k)
        .select("name", "type", "num_sold")
    )


def best_selling_policy_per_type(book: Book) -> DataFrame:
    """Per normalised line of cover, the product with the most sales (ties to the lowest policy_id)."""
    counts = _sold_counts(book).withColumn("type", normalize_text("type"))
    best = counts.groupBy("type").agg(
        F.max_by(
            F.struct("policy_id", "name", "num_sold"),
            F.struct(F.col("num_sold"), (-F.col("policy_id")).alias("neg_id")),
        ).alias("best")
    )
    return best.select("type", "best.policy_id", "best.name", "best.num_sold")


def _city_sales(book: Book) -> DataFrame:
    """Distinct sales to existing clients of existing products, with the client's normalised city."""
    clients = book.clients.select(F.col("c_id").alias("client_id"), normalize_text("c_city").alias("city"))
    policy_ids = book.policy.select("policy_id")
    return (
        distinct_sales(book)
        .select("purchase_id", "client_id", "policy_id")
        .join(clients, "client_id", "inner")
        .join(policy_ids, "policy_id", "left_semi")
    )


def policy_counts_by_city(book: Book) -> DataFrame:
    """Number of each product sold to clients of each city."""
    return _city_sales(book).groupBy("city", "policy_id").agg(F.count(F.lit(1)).alias("num_sold"))


def policy_counts_for_city(book: Book, city: str, strict: bool = False) -> DataFrame:
    """Sales per product to clients of one city; products are told apart by policy_id.

    With ``strict`` the city must match at most one client, as a single-valued
    subquery requires; more raise an error.
    """
    clients = book.clients.where(text_equals("c_city", city)).select(F.col("c_id").alias("client_id"))
    sales = match_scalar(book.sales, "client_id", clients) if strict else book.sales.join(clients, "client_id", "left_semi")
    sales = distinct_sales(book, sales)
    counts = sales.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(F.count(F.lit(1)).alias("num_sold"))
    return counts.join(book.policy.select("policy_id", "name", "type"), "policy_id", "inner").select(
        "num_sold", "name", "type"
    )


def commission_rank(book: Book) -> DataFrame:
    """Each product with the dense rank of its rate (1 for the highest)."""
    rates = book.policy.select("commission_percentage").where(F.col("commission_percentage").isNotNull()).distinct()
    ranked = rank_in_order(rates, [F.col("commission_percentage").desc()], name="r").select(
        "commission_percentage", (F.col("r") + 1).alias("commission_rank")
    )
    return book.policy.join(ranked, "commission_percentage", "inner").select(
        "policy_id", "name", "type", "commission_percentage", "commission_rank"
    )


def nth_highest_commission_ties(book: Book, n: int = 2) -> DataFrame:
    """Every product paying the n-th highest distinct rate."""
    return (
        commission_rank(book)
        .where(F.col("commission_rank") == n)
        .select("policy_id", "name", "type", "commission_percentage")
    )


def nth_highest_commission(book: Book, n: int = 2) -> DataFrame:
    """Exactly one row: the lowest-id product at the n-th highest rate, or all NULL."""
    ties = nth_highest_commission_ties(book, n)
    return ties.agg(
        F.min_by("name", "policy_id").alias("name"),
        F.min_by("type", "policy_id").alias("type"),
        F.max("commission_percentage").alias("commission_percentage"),
    )


def _agent_commissions(book: Book) -> DataFrame:
    """Distinct sales of existing products by a non-NULL agent, with their commission."""
    policy = book.policy.select("policy_id", "commission_percentage")
    return (
        distinct_sales(book)
        .where(F.col("agent_id").isNotNull())
        .join(policy, "policy_id", "inner")
        .select(
            "agent_id",
            "date_purchased",
            commission("commission_percentage", "amount").alias("commission"),
        )
    )


def agent_commission_totals(book: Book) -> DataFrame:
    """Per agent: number of sales and exact total commission."""
    per_agent = _agent_commissions(book).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("sales"), total_commission("commission").alias("total_commission")
    )
    agents = book.agents.select(F.col("a_id").alias("agent_id"), "a_name")
    return per_agent.join(agents, "agent_id", "inner").select(
        F.col("agent_id").alias("a_id"), "a_name", "sales", "total_commission"
    )


def agent_commission_by_year(book: Book) -> DataFrame:
    """Per agent and calendar year of purchase: sales and exact total commission."""
    per_year = (
        _agent_commissions(book)
        .groupBy("agent_id", purchase_year("date_purchased").alias("year"))
        .agg(F.count(F.lit(1)).alias("sales"), total_commission("commission").alias("total_commission"))
    )
    agents = book.agents.select(F.col("a_id").alias("agent_id"))
    return per_year.join(agents, "agent_id", "left_semi").select(
        F.col("agent_id").alias("a_id"), "year", "sales", "total_commission"
    )


def agent_monthly_commission(book: Book) -> DataFrame:
    """Per agent and month of purchase: sales, commission, and the running total to that month.

    Sales are summed per (agent, month) before the window, so a window partition holds
    one agent's months - a few hundred rows however many sales the agent made.
    """
    monthly = (
        _agent_commissions(book)
        .groupBy("agent_id", F.trunc("date_purchased", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), total_commission("commission").alias("commission"))
    )
    agents = book.agents.select(F.col("a_id").alias("agent_id"))
    to_date = Window.partitionBy("agent_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.join(agents, "agent_id", "left_semi").select(
        F.col("agent_id").alias("a_id"),
        "month",
        "sales",
        "commission",
        F.sum("commission").over(to_date).cast(TOTAL_COMMISSION_TYPE).alias("running_commission"),
    )


def policy_line_share_by_city(book: Book) -> DataFrame:
    """Per client city and line of cover: sales, premium, share of the city's sales, rank in the city.

    Sales are first summed per (client, product) on the fact side, so the joins to
    clients and products see at most one row per pair; the windows then run over one
    city's lines of cover at a time.
    """
    pairs = (
        distinct_sales(book)
        .where(F.col("client_id").isNotNull() & F.col("policy_id").isNotNull())
        .groupBy("client_id", "policy_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("paid"))
    )
    clients = book.clients.select(F.col("c_id").alias("client_id"), normalize_text("c_city").alias("city"))
    types = book.policy.select("policy_id", normalize_text("type").alias("type"))
    lines = (
        pairs.join(clients, "client_id", "inner")
        .join(types, "policy_id", "inner")
        .groupBy("city", "type")
        .agg(F.sum("n").alias("sales"), total_amount("paid").alias("premium"))
    )
    city = Window.partitionBy("city")
    by_sales = Window.partitionBy("city").orderBy(F.col("sales").desc())
    return lines.select(
        "city",
        "type",
        "sales",
        "premium",
        (F.col("sales") / F.sum("sales").over(city)).alias("sales_share"),
        F.rank().over(by_sales).alias("rank_in_city"),
    )


def client_repeat_purchase_gaps(book: Book) -> DataFrame:
    """Per client with a purchase: purchases, first and last date, and the days between consecutive purchases.

    A per-client ``lag`` window would place all of one client's sales in one task.
    Instead every distinct sale of an existing client gets its rank in (client,
    date, purchase_id) order - a range-partitioned ranking that splits a busy
    client over many tasks - and the previous purchase is the row ranked one
    lower when it belongs to the same client: an equi-join on a unique key.  Equal
    gaps of a client are counted first, so the exact median needs one row per
    different gap.
    """
    clients = book.clients.select(F.col("c_id").alias("client_id"))
    sales = (
        distinct_sales(book)
        .where(F.col("client_id").isNotNull())
        .join(clients, "client_id", "left_semi")
        .select("client_id", "date_purchased", "purchase_id")
    )
    ranked = rank_in_order(sales, ["client_id", "date_purchased", "purchase_id"], name="pos")
    previous = ranked.select(
        (F.col("pos") + 1).alias("pos"), F.col("client_id").alias("_prev_client"), F.col("date_purchased").alias("_prev_date")
    )
    gap = F.when(F.col("_prev_client") == F.col("client_id"), F.datediff("date_purchased", "_prev_date"))
    with_gaps = ranked.join(previous, "pos", "left").select("client_id", "date_purchased", gap.alias("gap"))
    counted = with_gaps.groupBy("client_id", "gap").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_purchased").alias("first"), F.max("date_purchased").alias("last")
    )
    gaps = F.coalesce(F.sum(F.when(F.col("gap").isNotNull(), F.col("n"))), F.lit(0))
    return counted.groupBy("client_id").agg(
        F.sum("n").alias("purchases"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        gaps.alias("gaps"),
        F.try_divide(F.sum(F.col("gap") * F.col("n")), gaps).alias("mean_gap_days"),
        F.percentile("gap", 0.5, F.col("n")).alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    ).select(F.col("client_id").alias("c_id"), "*").drop("client_id")


def top_agents_by_commission(book: Book, k: int = 10) -> DataFrame:
    """The k agents with the largest total commission, ties by lower a_id."""
    return (
        agent_commission_totals(book)
        .orderBy(F.col("total_commission").desc(), F.col("a_id").asc())
        .limit(k)
        .select("a_id", "a_name", "total_commission")
    )


def policy_sales_by_year(book: Book) -> DataFrame:
    """Per product and year: number of sales and exact premium."""
    per_year = (
        distinct_sales(book)
        .where(F.col("policy_id").isNotNull())
        .groupBy("policy_id", purchase_year("date_purchased").alias("year"))
        .agg(F.count(F.lit(1)).alias("num_sold"), total_amount("amount").alias("total_amount"))
    )
    return per_year.join(book.policy.select("policy_id"), "policy_id", "left_semi")


def agent_product_mix(book: Book) -> DataFrame:
    """Per agent and product sold by that agent: number of sales and exact premium."""
    mix = (
        distinct_sales(book)
        .where(F.col("agent_id").isNotNull() & F.col("policy_id").isNotNull())
        .groupBy("agent_id", "policy_id")
        .agg(F.count(F.lit(1)).alias("num_sold"), total_amount("amount").alias("total_amount"))
        .join(book.policy.select("policy_id"), "policy_id", "left_semi")
        .join(book.agents.select(F.col("a_id").alias("agent_id")), "agent_id", "left_semi")
    )
    return mix.select(F.col("agent_id").alias("a_id"), "policy_id", "num_sold", "total_amount")


def client_purchase_history(book: Book) -> DataFrame:
    """Per client with sales: purchases, premium, first and last date and distinct products."""
    per_client = (
        distinct_sales(book)
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            total_amount("amount").alias("total_amount"),
            F.min("date_purchased").alias("first_purchase"),
            F.max("date_purchased").alias("last_purchase"),
            F.count_distinct("policy_id").alias("distinct_policies"),
        )
    )
    return per_client.join(book.clients.select(F.col("c_id").alias("client_id")), "client_id", "left_semi").select(
        F.col("client_id").alias("c_id"), "purchases", "total_amount", "first_purchase", "last_purchase", "distinct_policies"
    )


def cross_city_sales_by_agent(book: Book) -> DataFrame:
    """Per agent: sales to existing clients, and how many of them went to another city."""
    clients = book.clients.select(F.col("c_id").alias("client_id"), normalize_text("c_city").alias("c_city"))
    agents = book.agents.select(F.col("a_id").alias("agent_id"), normalize_text("a_city").alias("a_city"))
    # Per (agent, client city) first, so the hot agent's rows collapse before the agent join.
    per_city = (
        distinct_sales(book)
        .select("agent_id", "client_id")
        .where(F.col("agent_id").isNotNull())
        .join(clients, "client_id", "inner")
        .groupBy("agent_id", "c_city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_city.join(agents, "agent_id", "inner")
    out = joined.groupBy("agent_id").agg(
        F.sum("n").alias("sales"),
        F.sum(F.when(F.col("c_city") != F.col("a_city"), F.col("n")).otherwise(0)).alias("cross_city_sales"),
    )
    return out.select(
        F.col("agent_id").alias("a_id"),
        F.col("sales").cast("long").alias("sales"),
        F.col("cross_city_sales").cast("long").alias("cross_city_sales"),
        (F.col("cross_city_sales") / F.col("sales")).cast("double").alias("cross_city_share"),
    )


def dormant_agents(book: Book) -> DataFrame:
    """Agents whose a_id appears in no sale."""
    sold = book.sales.select(F.col("agent_id").alias("a_id")).where(F.col("a_id").isNotNull()).distinct()
    return book.agents.join(sold, "a_id", "left_anti").select("a_id", "a_name", "a_city")


def unsold_policies(book: Book) -> DataFrame:
    """Products whose policy_id appears in no sale."""
    sold = book.sales.select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    return book.policy.join(sold, "policy_id", "left_anti").select(
        "policy_id", "name", "type", "commission_percentage"
    )


def city_roster(book: Book) -> DataFrame:
    """Per normalised city: how many agents and clients it has."""
    agents = book.agents.groupBy(normalize_text("a_city").alias("city")).agg(F.count(F.lit(1)).alias("agents"))
    clients = book.clients.groupBy(normalize_text("c_city").alias("city")).agg(F.count(F.lit(1)).alias("clients"))
    return agents.join(clients, "city", "full_outer").select(
        "city", F.coalesce("agents", F.lit(0)).alias("agents"), F.coalesce("clients", F.lit(0)).alias("clients")
    )


def clients_without_local_agent(book: Book) -> DataFrame:
    """Clients whose city has no agent."""
    agent_cities = book.agents.select(normalize_text("a_city").alias("city")).distinct()
    return (
        book.clients.withColumn("city", normalize_text("c_city"))
        .join(agent_cities, "city", "left_anti")
        .select("c_id", "c_name", "c_city")
    )


def zip_city_conflicts(book: Book) -> DataFrame:
    """Zips used with two or more distinct cities by agents and clients."""
    pairs = book.agents.select(F.col("a_zip").alias("zip"), normalize_text("a_city").alias("city")).unionByName(
        book.clients.select(F.col("c_zip").alias("zip"), normalize_text("c_city").alias("city"))
    )
    per_city = pairs.groupBy("zip", "city").agg(F.count(F.lit(1)).alias("n"))
    per_zip = per_city.groupBy("zip").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.array_sort(F.collect_list("city")).alias("cities"),
        F.sum("n").alias("row_count"),
    )
    return per_zip.where(F.col("city_count") >= 2).select(
        "zip", "city_count", "cities", F.col("row_count").cast("long").alias("row_count")
    )


def possible_duplicate_clients(book: Book) -> DataFrame:
    """Groups of two or more clients sharing normalised name, city and zip.

    Groups are counted first, so ids are gathered only for those that are returned.
    """
    person = F.struct(normalize_text("c_name").alias("c_name"), normalize_text("c_city").alias("c_city"), "c_zip")
    clients = book.clients.select(person.alias("person"), "c_id")
    shared = clients.groupBy("person").agg(F.count(F.lit(1)).alias("clients")).where(F.col("clients") >= 2)
    same = clients["person"].eqNullSafe(shared["person"])
    groups = clients.join(shared, same, "left_semi").groupBy("person").agg(
        F.count(F.lit(1)).alias("clients"), F.array_sort(F.collect_list("c_id")).alias("c_ids")
    )
    return groups.select("person.*", "clients", "c_ids")
