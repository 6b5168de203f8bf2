"""Constraint checks over whole tables.

Parquet tables carry no primary keys, foreign keys or NOT NULL enforcement, so the
constraints the original schema declared are checked as jobs.  Each finder returns
violations as ``(table_name, row_key, column_name, rule)``; the audit counts them.
Every check is a scan plus joins or aggregates on keys - nothing is collected.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.operators.common import distinct_sales
from policybook.schema import (
    AGENTS,
    BOOK_TABLES,
    CLIENTS,
    DEFAULT_MAX_AMOUNT,
    FOREIGN_KEYS,
    KEYS,
    MAX_TEXT_LENGTH,
    POLICY,
    SALES,
    TEXT_COLUMNS,
    required_columns,
)

NOT_NULL, PRIMARY_KEY, FOREIGN_KEY, DOMAIN = "NOT_NULL", "PRIMARY_KEY", "FOREIGN_KEY", "DOMAIN"
RULES = (NOT_NULL, PRIMARY_KEY, FOREIGN_KEY, DOMAIN)

VIOLATION_COLUMNS = ["table_name", "row_key", "column_name", "rule"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _flag_columns(df: DataFrame, flags: dict[str, F.Column]) -> F.Column:
    """An array of the names whose flag is true, in one pass over the row."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))


def null_violations(table: str, rows: DataFrame) -> DataFrame:
    """One row per input row and required column holding NULL (copies each count)."""
    key = KEYS[table]
    flags = {c: F.col(c).isNull() for c in required_columns(table)}
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("long").alias("row_key"),
        F.explode(_flag_columns(rows, flags)).alias("column_name"),
        F.lit(NOT_NULL).alias("rule"),
    )


def check_not_null(book: Book) -> DataFrame:
    """NULLs in the required columns of the four stored tables."""
    return _union([null_violations(t, book.df(t)) for t in BOOK_TABLES])


def key_repeats(table: str, rows: DataFrame) -> DataFrame:
    """Per non-NULL key value held by two or more rows: how many rows hold it."""
    key = KEYS[table]
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") >= 2).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_key"),
        F.lit(key).alias("column_name"),
        F.lit(PRIMARY_KEY).alias("rule"),
        "row_count",
    )


def check_primary_key(book: Book) -> DataFrame:
    """Key values held by more than one row, exact copies included."""
    return _union([key_repeats(t, book.df(t)) for t in BOOK_TABLES])


def parent_flags(book: Book, sales: DataFrame) -> DataFrame:
    """Sales with ``<column>_orphan`` flags: a non-NULL key naming no parent row.

    Each parent contributes its distinct keys; a left join keeps every sale, and a
    hot key on the sales side is split by adaptive skew-join handling.
    """
    out = sales
    for column, _, parent_column, parent_table in FOREIGN_KEYS:
        parent = (
            book.df(parent_table)
            .select(F.col(parent_column).alias(column))
            .where(F.col(column).isNotNull())
            .distinct()
            .withColumn(f"{column}_found", F.lit(True))
        )
        out = out.join(parent, column, "left").withColumn(
            f"{column}_orphan", F.col(column).isNotNull() & F.col(f"{column}_found").isNull()
        )
    return out


def check_foreign_keys(book: Book) -> DataFrame:
    """One row per distinct sale and key column whose non-NULL value names no parent."""
    sales = distinct_sales(book).select("purchase_id", *[fk[0] for fk in FOREIGN_KEYS])
    flagged = parent_flags(book, sales)
    flags = {column: F.col(f"{column}_orphan") for column, *_ in FOREIGN_KEYS}
    return flagged.select(
        F.lit(SALES).alias("table_name"),
        F.col("purchase_id").alias("row_key"),
        F.explode(_flag_columns(flagged, flags)).alias("column_name"),
        F.lit(FOREIGN_KEY).alias("rule"),
    )


def foreign_key_report(book: Book) -> DataFrame:
    """The sales table's three foreign keys with counts of NULL and orphan values."""
    sales = distinct_sales(book).select("purchase_id", *[fk[0] for fk in FOREIGN_KEYS])
    flagged = parent_flags(book, sales)
    aggs = []
    for column, *_ in FOREIGN_KEYS:
        aggs.append(F.count_if(F.col(column).isNull()).alias(f"{column}_null"))
        aggs.append(F.count_if(F.col(f"{column}_orphan")).alias(f"{column}_orph"))
    counts = flagged.agg(*aggs)
    rows = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(constraint).alias("constraint_name"),
            F.lit(parent_column).alias("referenced_column_name"),
            F.lit(parent_table).alias("referenced_table_name"),
            F.col(f"{column}_null").alias("null_rows"),
            F.col(f"{column}_orph").alias("orphan_rows"),
        )
        for column, constraint, parent_column, parent_table in FOREIGN_KEYS
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def domain_flags(table: str, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT) -> dict[str, F.Column]:
    """Per column of a stored table, the condition that its value breaks its declared domain."""
    flags = {c: F.coalesce(F.length(F.rtrim(F.col(c))) > MAX_TEXT_LENGTH, F.lit(False)) for c in TEXT_COLUMNS[table]}
    if table == SALES:
        flags["amount"] = F.coalesce(F.abs(F.col("amount")) > F.lit(Decimal(str(max_amount))), F.lit(False))
    return flags


def guard_delete(book: Book, requests: DataFrame) -> DataFrame:
    """Refuse every delete of a client, agent or product whose key names an existing row.

    Clients, agents and products are protected: the refusal carries SQLSTATE 45000.
    A key that matches no row is no error, as the check fires per deleted row.
    Nothing is ever deleted.
    """
    kinds = {"delete_client": ("client_id", CLIENTS), "delete_agent": ("agent_id", AGENTS), "delete_policy": ("policy_id", POLICY)}
    reqs = requests.where(F.col("kind").isin(list(kinds))).dropDuplicates(["request_id"])
    parts = []
    for kind, (column, table) in kinds.items():
        keys = book.df(table).select(F.col(KEYS[table]).alias("row_key"))
        parts.append(
            reqs.where(F.col("kind") == kind)
            .select("request_id", F.col(column).alias("row_key"))
            .join(keys, "row_key", "left_semi")
            .select("request_id", F.lit(table).alias("table_name"), "row_key")
        )
    return _union(parts).select(
        "request_id",
        "table_name",
        "row_key",
        F.lit("45000").alias("sqlstate"),
        F.lit("Cannot delete from this table").alias("message"),
    )


def integrity_audit(book: Book, max_amount: str | Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """Violation counts per table and rule: exactly one row per table and rule, zeros included.

    Every input row counts, copies included.  NOT_NULL and DOMAIN count (row, column)
    pairs; PRIMARY_KEY counts rows whose key is shared; FOREIGN_KEY counts (sale, key
    column) pairs naming no parent.  The sales table is scanned twice: once for the
    per-row rules joined to the parent keys, once for key repeats.
    """
    parts = []
    for t in BOOK_TABLES:
        rows = book.df(t)
        orphan = F.lit(0).cast("long")
        if t == SALES:
            rows = parent_flags(book, rows)
            for column, *_ in FOREIGN_KEYS:
                orphan = orphan + F.col(f"{column}_orphan").cast("long")
        nulls = F.lit(0).cast("long")
        for c in required_columns(t):
            nulls = nulls + F.col(c).isNull().cast("long")
        domain = F.lit(0).cast("long")
        for cond in domain_flags(t, max_amount).values():
            domain = domain + cond.cast("long")
        sums = rows.agg(F.sum(nulls).alias(NOT_NULL), F.sum(domain).alias(DOMAIN), F.sum(orphan).alias(FOREIGN_KEY))
        per_rule = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in (NOT_NULL, DOMAIN, FOREIGN_KEY)]
        parts.append(sums.select(F.lit(t).alias("table_name"), F.explode(F.array(*per_rule)).alias("v")).select(
            "table_name", "v.rule", "v.violations"))
        parts.append(key_repeats(t, book.df(t)).agg(F.sum("row_count").alias("violations")).select(
            F.lit(t).alias("table_name"), F.lit(PRIMARY_KEY).alias("rule"), "violations"))
    counts = _union(parts)
    every = book.spark.createDataFrame([(t, r) for t in BOOK_TABLES for r in RULES], "table_name string, rule string")
    return every.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )


def repeated_sale_rows(book: Book) -> DataFrame:
    """Purchase ids held by two or more rows, with the number of copies."""
    counts = book.sales.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)
