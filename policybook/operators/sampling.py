"""Reproducible audit samples of each agent's sales.

Each sale gets a pseudo-random key from a hash of (seed, purchase_id); an agent's
sample is its sales with the smallest keys, which makes every subset of the sample
size equally likely and the draw repeatable for a seed.  Ranking within an agent is
done by one global sort on (agent_id, key) numbered consecutively (``rank_in_order``)
rather than a window per agent, so an agent holding a third of all sales is spread
over many range partitions instead of one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.operators.common import distinct_sales
from policybook.operators.ids import rank_in_order


def audit_sample_sales(book: Book, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Per agent with n sales, exactly max(1, round_half_up(fraction * n)) sales drawn at random."""
    sales = (
        distinct_sales(book)
        .where(F.col("agent_id").isNotNull())
        .select("purchase_id", "agent_id", F.xxhash64(F.lit(seed), "purchase_id").alias("_key"))
    )
    ranked = rank_in_order(sales, ["agent_id", "_key", "purchase_id"], name="_pos")
    per_agent = ranked.groupBy("agent_id").agg(
        F.min("_pos").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    # Exact decimal product, so that halves round up rather than by binary accident.
    size = F.greatest(F.lit(1), F.round(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction))), 0).cast("long"))
    return (
        ranked.join(per_agent.withColumn("_size", size), "agent_id", "inner")
        .where(F.col("_pos") - F.col("_first") < F.col("_size"))
        .select("purchase_id", "agent_id")
    )
