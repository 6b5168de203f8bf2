"""The partner sale feed: typing raw text lines, finding bad values, loading good sales.

Feed lines arrive as text.  ``type_sale_intake`` turns each line into a typed sale
with NULL wherever a value is missing or does not parse; ``validate_intake`` gives
every line one status - the first rule it breaks - and ``bulk_sale_load`` appends the
accepted lines to the sales table.  A purchase id may repeat within the feed; the
winner per id is found with a grouped minimum joined back, so a hot id never
gathers its lines in one window partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.parse import amount_within, is_present, parse_amount, parse_date, parse_id
from policybook.schema import DEFAULT_MAX_AMOUNT, SALE_INTAKE, SALES, SCHEMAS

ID_COLUMNS = ("purchase_id", "agent_id", "client_id", "policy_id")
VALUE_COLUMNS = (*ID_COLUMNS, "date_purchased", "amount")
PARENTS = {"agent_id": ("agents", "a_id"), "client_id": ("policyholders", "c_id"), "policy_id": ("policy_catalog", "policy_id")}
ACCEPTED = "ACCEPTED"


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with exact repeats removed (repeats share their request_id)."""
    return feed.dropDuplicates(["request_id"])


def _parsed(c: str) -> Column:
    if c in ID_COLUMNS:
        return parse_id(c)
    if c == "date_purchased":
        return parse_date(c)
    return parse_amount(c)


def type_sale_intake(feed: DataFrame) -> DataFrame:
    """One typed row per distinct line; NULL where a value is missing or does not parse."""
    return distinct_lines(feed).select(
        "request_id", *[_parsed(c).alias(c) for c in VALUE_COLUMNS], "source_file", "received_at"
    )


def _domain_failures(max_amount: str | Decimal) -> dict[str, Column]:
    """Per value column: present in the raw line but not valid once typed."""
    fails = {}
    for c in VALUE_COLUMNS:
        valid = _parsed(c).isNotNull()
        if c == "amount":
            valid = valid & amount_within(parse_amount(c), max_amount)
        fails[c] = is_present(c) & ~valid
    return fails


def check_domains(feed: DataFrame, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """One row per distinct line and column whose present value cannot take its type or range."""
    lines = distinct_lines(feed)
    fails = _domain_failures(max_amount)
    names = F.array_compact(F.array(*[F.when(cond, F.lit(c)) for c, cond in fails.items()]))
    return lines.select(
        F.lit(SALE_INTAKE).alias("table_name"),
        F.col("request_id").alias("row_key"),
        F.explode(names).alias("column_name"),
        F.lit("DOMAIN").alias("rule"),
    )


def validate_intake(
    book: Book,
    feed: DataFrame,
    max_amount: str | Decimal = DEFAULT_MAX_AMOUNT,
    order_by: tuple[str, ...] = ("request_id",),
) -> DataFrame:
    """Every distinct line with its typed values and a status.

    The status is the first of NOT_NULL (purchase id, date or amount missing), DOMAIN
    (a present value that fails its rule), FOREIGN_KEY (an agent, client or product
    id naming no row), PRIMARY_KEY (the purchase id is stored already, or held by an
    otherwise valid line earlier in ``order_by``), else ACCEPTED.
    """
    lines = distinct_lines(feed)
    fails = _domain_failures(max_amount)
    any_domain = F.lit(False)
    for cond in fails.values():
        any_domain = any_domain | cond
    typed = lines.select(
        "request_id",
        "source_file",
        "received_at",
        *[_parsed(c).alias(c) for c in VALUE_COLUMNS],
        (~is_present("purchase_id") | ~is_present("date_purchased") | ~is_present("amount")).alias("_missing"),
        any_domain.alias("_domain"),
    )
    orphan = F.lit(False)
    for c, (table, key) in PARENTS.items():
        parent = book.df(table).select(F.col(key).alias(c)).where(F.col(c).isNotNull()).distinct()
        parent = parent.withColumn(f"_{c}_ok", F.lit(True))
        typed = typed.join(parent, c, "left")
        orphan = orphan | (F.col(c).isNotNull() & F.col(f"_{c}_ok").isNull())
    # Only stored sales whose id the feed names can collide: filter the fact by those ids first.
    named = lines.select(parse_id("purchase_id").alias("purchase_id")).where(F.col("purchase_id").isNotNull()).distinct()
    stored = book.sales.select("purchase_id").join(named, "purchase_id", "left_semi").distinct()
    typed = typed.join(stored.withColumn("_stored", F.lit(True)), "purchase_id", "left")
    pre = (
        F.when(F.col("_missing"), "NOT_NULL")
        .when(F.col("_domain"), "DOMAIN")
        .when(orphan, "FOREIGN_KEY")
        .when(F.col("_stored").isNotNull(), "PRIMARY_KEY")
    )
    typed = typed.withColumn("_pre", pre)
    order = F.struct(*[F.col(c) for c in order_by])
    winners = (
        typed.where(F.col("_pre").isNull())
        .groupBy("purchase_id")
        .agg(F.min(order).alias("_first"))
    )
    judged = typed.join(winners, "purchase_id", "left").withColumn(
        "status",
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(order == F.col("_first"), ACCEPTED)
        .otherwise("PRIMARY_KEY"),
    )
    return judged.select("request_id", *VALUE_COLUMNS, "source_file", "received_at", "status")


def accepted_sales(validated: DataFrame) -> DataFrame:
    """The accepted lines as rows of the sales table."""
    return validated.where(F.col("status") == ACCEPTED).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS[SALES].fields]
    )


def intake_quality_by_file(validated: DataFrame) -> DataFrame:
    """Per delivered file: lines, and how many ended in each status."""
    statuses = {"accepted": ACCEPTED, "not_null": "NOT_NULL", "domain": "DOMAIN", "foreign_key": "FOREIGN_KEY", "primary_key": "PRIMARY_KEY"}
    return validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(name) for name, s in statuses.items()],
    )
