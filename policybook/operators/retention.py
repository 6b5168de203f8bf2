"""Whether clients came back after one of their sales was cancelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.operators.common import distinct_sales
from policybook.operators.mutations import OK, purchase_policies, requests_of
from policybook.session import materialize


def agent_retention_after_cancel(book: Book, requests: DataFrame) -> DataFrame:
    """Per agent, the clients with a cancelled sale and the share of them who bought again, from anyone.

    A client bought again by an accepted purchase request after the cancel, or by another
    stored sale dated after the day of the cancel.  Each side is first reduced to one row
    per client, so a busy agent or client never gathers in one task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("issued_at") / 86_400_000_000).cast("int"))
    cancels = (
        requests_of(requests, "cancel")
        .where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.min("request_id").alias("cancelled_by"), F.min_by(day, "request_id").alias("cancelled_on"))
    )
    sales = distinct_sales(book).select("purchase_id", "agent_id", "client_id", "date_purchased")
    cancelled = materialize(
        sales.join(cancels, "purchase_id")
        .join(book.agents.select(F.col("a_id").alias("agent_id")), "agent_id", "left_semi")
        .join(book.clients.select(F.col("c_id").alias("client_id")), "client_id", "left_semi"),
        "cancelled",
    )
    # A client's latest sale answers for every cancelled sale but itself; for that one, the latest of the others does.
    theirs = sales.join(cancelled.select("client_id").distinct(), "client_id", "left_semi")
    latest = materialize(
        theirs.groupBy("client_id").agg(F.max(F.struct("date_purchased", "purchase_id")).alias("latest")), "latest-sales"
    )
    others = theirs.join(latest, "client_id").where(~F.col("purchase_id").eqNullSafe(F.col("latest.purchase_id")))
    second = others.groupBy("client_id").agg(F.max("date_purchased").alias("latest_other"))
    # Only the statuses matter here, so the date that new sales would get is of no account.
    accepted = purchase_policies(book, requests, dt.date(1970, 1, 1)).outcome.where(F.col("status") == OK)
    bought = (
        requests_of(requests, "purchase")
        .join(accepted.select("request_id"), "request_id", "left_semi")
        .groupBy("client_id")
        .agg(F.max("request_id").alias("last_request"))
    )
    is_latest = F.col("purchase_id") == F.col("latest.purchase_id")
    newest = F.when(is_latest, F.col("latest_other")).otherwise(F.col("latest.date_purchased"))
    again = (F.col("last_request") > F.col("cancelled_by")) | (newest > F.col("cancelled_on"))
    clients = (
        cancelled.join(latest, "client_id")
        .join(second, "client_id", "left")
        .join(bought, "client_id", "left")
        .groupBy("agent_id", "client_id")
        .agg(F.max(F.coalesce(again, F.lit(False)).cast("long")).alias("again"))
    )
    return clients.groupBy(F.col("agent_id").alias("a_id")).agg(
        F.count(F.lit(1)).alias("clients_cancelled"),
        F.sum("again").alias("clients_returned"),
        F.avg("again").alias("retention_share"),
    )
