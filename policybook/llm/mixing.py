"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural
shares, 0 makes all sources equal.  The exponent is bisected until the weights reach a
target, and the weights become token budgets.  Each source then gives whole shuffled
passes over its documents, and part of one more, until its budget is met.  Everything here
is DataFrame expressions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policybook.session import materialize

#: Slices of a shuffled pass; only the slice where a budget ends is ordered row by row.
SLICES = 1 << 16


def source_weights(sources: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> DataFrame:
    """``source``, ``tokens``, ``weight``, ``passes`` for a table of token counts by source.

    Give either target.  ``entropy`` is the least entropy of the weights, as a share of that
    of equal weights.  ``max_repeats`` is the most often that any source's tokens may be
    used.  The exponent is the largest (for entropy) or smallest (for repeats) that keeps
    the target.  ``passes`` scales the weights so that the source used least is used once.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    used = sources.where("tokens > 0")
    total, count = used.agg(F.sum("tokens"), F.count("*")).first()
    if not count:
        return sources.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("passes")).limit(0)
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(4):  # each job evaluates the points of six bisections at once
        step = (high - low) / 64
        points = used.select(share.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i")).withColumn("power", F.pow("share", F.lit(low) + F.col("i") * step))
        sums = points.groupBy("i").agg(
            F.sum("power").alias("all"), F.sum(F.col("power") * F.ln("power")).alias("logs"),
            (F.max(F.col("power") / F.col("share")) / F.min(F.col("power") / F.col("share"))).alias("repeats"),
        )
        if entropy is not None:
            met = F.ln("all") - F.col("logs") / F.col("all") >= entropy * F.ln(F.lit(float(count))) - 1e-12
            at = sums.where(met).agg(F.max("i")).first()[0] or 0
            low, high = low + at * step, min(high, low + (at + 1) * step)
        else:
            at = sums.where(F.col("repeats") <= max_repeats + 1e-12).agg(F.min("i")).first()[0]
            at = 64 if at is None else at
            low, high = max(low, low + (at - 1) * step), low + at * step
    exponent = low if entropy is not None else high
    power = used.withColumn("power", F.pow(share, F.lit(exponent)))
    all_, least = power.agg(F.sum("power"), F.min(F.col("power") / F.col("tokens"))).first()
    return power.select("source", "tokens", (F.col("power") / all_).alias("weight"), (F.col("power") / F.col("tokens") / least).alias("passes"))


def count_words(text: Column) -> Column:
    """The number of words of a text; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None, seed: int = 0) -> DataFrame:
    """All columns of ``docs`` plus ``mix_pass`` (from 1) and ``mix_order``, with rows repeated to meet the weights.

    Every document is used at least once.  In each pass a source's documents come in another
    shuffled order, and the last pass ends with the document that meets the budget.  Sorting
    by ``mix_order`` spreads each source evenly.  A null source is a source of its own.  Rows
    whose text is null or has no words come once, in the first pass.  Repeated rows are
    drawn alike.  Columns that ``docs`` has under these two names are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    counted = docs.select(row.alias("doc"), F.struct("source").alias("source"), count_words(F.col("text")).alias("words"), F.xxhash64("doc_id", "text").alias("row_key"))
    sizes = materialize(counted.groupBy("source").agg(F.sum("words").alias("tokens")), "sources")
    weights = materialize(source_weights(sizes, entropy, max_repeats), "weights")

    # A shuffled pass orders rows by a hash that depends on the pass; 0 to 2^63-1.
    draw = lambda number: F.xxhash64("row_key", number, F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
    last = counted.select("source", "words", "row_key").where("words > 0").join(
        weights.select("source", F.floor("passes").alias("whole"), ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest")), "source"
    ).where("rest >= 1").withColumn("draw", draw(F.col("whole") + 1)).withColumn("slice", F.shiftright("draw", 47))
    slices = last.groupBy("source", "slice", "rest").agg(F.sum("words").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    slices = slices.withColumn("before", upto - F.col("words"))
    edge = slices.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))).select("source", "slice", "before")
    inside = last.join(edge, ["source", "slice"])
    so_far = F.sum("words").over(Window.partitionBy("source", "slice").orderBy("draw", "row_key")) - F.col("words") + F.col("before")
    ends = inside.withColumn("so_far", so_far).where("so_far < rest").groupBy("source").agg(F.max("draw").alias("last_draw"))
    ends = materialize(weights.join(ends, "source", "left").select("source", F.floor("passes").cast("int").alias("whole"), F.coalesce("last_draw", F.lit(-1)).alias("last_draw")), "budgets")

    planned = counted.join(ends, "source", "left")
    more = (F.col("words") > 0) & (draw(F.col("whole") + 1) <= F.col("last_draw"))
    passes = F.when(F.col("words") > 0, F.coalesce("whole", F.lit(1)) + more.cast("int")).otherwise(1)
    drawn = planned.select("doc", "row_key", "whole", "last_draw", passes.alias("passes")).withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.col("passes"))))
    # A source's passes follow one another, spread over the whole of the mixture.
    spread = F.coalesce(F.col("whole") + (F.col("last_draw") + 1) / float(1 << 63), F.lit(1.0))
    place = (F.col("mix_pass") - 1 + draw(F.col("mix_pass").cast("long")) / float(1 << 63)) / spread
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in ("mix_pass", "mix_order")]
    return drawn.select(*kept, "mix_pass", place.alias("mix_order"))
