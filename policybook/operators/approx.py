"""Approximate aggregates with bounded memory per group.

* distinct clients per agent: HyperLogLog++ (``approx_count_distinct``);
* amount quantiles per line of cover: Greenwald-Khanna summaries (``percentile_approx``);
* best-selling products above a share of all sales: Misra-Gries summaries.

All three are mergeable summaries, so Spark combines them map-side and a hot agent,
type or product never gathers its rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.text import normalize_text
from policybook.operators.common import distinct_sales

QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_clients_per_agent(book: Book, rsd: float = 0.01, busy_sales: int = 1_000_000) -> DataFrame:
    """Per non-NULL agent_id: an estimate of its distinct non-NULL clients.

    One agent's summary takes about 13 KB, so sales are brought together by agent before
    they are summed up: a task then holds the summaries of its own agents, not of all.
    The sales of an agent with more than ``busy_sales`` are spread over several tasks by client.
    """
    sales = book.sales.where(F.col("agent_id").isNotNull()).select("agent_id", "client_id")
    busy = sales.groupBy("agent_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_sales)
    part = F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64("client_id"), F.lit(64))).otherwise(0)
    spread = sales.join(F.broadcast(busy), "agent_id", "left").select("agent_id", "client_id", part.alias("part"))
    return (
        spread.repartition("agent_id", "part")
        .groupBy("agent_id")
        .agg(F.approx_count_distinct("client_id", rsd).alias("approx_clients"))
    )


def approx_amount_quantiles_by_type(book: Book, accuracy: int = 1000) -> DataFrame:
    """Per normalised line of cover: exact sales count and approximate amount quartiles and p99.

    ``accuracy`` bounds the rank error to ``1/accuracy`` of the type's sales.
    """
    types = book.policy.select("policy_id", normalize_text("type").alias("type"))
    sales = distinct_sales(book).select("policy_id", "amount").join(types, "policy_id", "inner")
    per_type = sales.groupBy("type").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("amount", list(QUANTILES), accuracy).alias("q"),
    )
    names = ["p25", "p50", "p75", "p99"]
    return per_type.select(
        "type", "sales", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def _partition_summary(k: int):
    """The Misra-Gries summary of one partition's product ids, with at most ``k`` counters.

    After each batch, when more than ``k`` products are counted, the (k+1)-th largest
    count is subtracted from all and the counters that reach zero are dropped.  The
    function is nested and calls nothing else of this package, so it travels to the
    Python workers by value: they need pandas, not this package on their path.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            for key, c in pdf["policy_id"].value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {key: c - cut for key, c in counts.items() if c > cut}
        yield pd.DataFrame({"policy_id": list(counts.keys()), "n": list(counts.values())}, dtype="int64")

    return summarise


def approx_top_selling_policies(book: Book, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Products holding at least ``share`` of all distinct sales, from Misra-Gries summaries.

    Each partition keeps at most ``counters`` counters, or 2/``share`` if that is more (a ``share`` of 0 asks for no more); the partition summaries are
    summed per product and cut back to ``counters`` again.  Every estimate is below the
    true count by at most N/(counters+1), so reporting estimates of at least
    (share - 1/(counters+1)) * N finds every product at or above the share and none
    far below it.  The catalog is not consulted.
    """
    if share > 0:
        counters = max(counters, math.ceil(2 / share))
    sold = distinct_sales(book).select("policy_id").where(F.col("policy_id").isNotNull())
    total = sold.count()
    summaries = sold.mapInPandas(_partition_summary(counters), "policy_id long, n long")
    merged = summaries.groupBy("policy_id").agg(F.sum("n").alias("n"))
    # The (counters+1)-th largest merged count: one value from a bounded top list.
    top = merged.orderBy(F.col("n").desc()).limit(counters + 1).agg(
        F.count(F.lit(1)).alias("kept"), F.min("n").alias("cut")
    ).first()
    cut = top["cut"] if top["kept"] > counters else 0
    eps = 1.0 / (counters + 1)
    threshold = (share - eps) * total
    return (
        merged.select("policy_id", (F.col("n") - F.lit(cut)).alias("approx_sales"))
        .where((F.col("approx_sales") > 0) & (F.col("approx_sales") >= F.lit(threshold)))
        .select("policy_id", F.col("approx_sales").cast("long").alias("approx_sales"))
    )
