"""Exact top-k search by inner product, through refined histograms of all scores.

Each round counts the scores of every query in equal bins and keeps the bin that holds the
k-th highest, until a bin is one score wide.  Rows at or above that score are then ranked,
ties to the smaller id.  Every vector is scored in every round and none is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.llm.shared import ship_package
from policybook.llm.vectors import to_matrix
from policybook.session import materialize

BINS = 256


def whole_steps(vector: str, scale: int) -> F.Column:
    """``floor(scale * x)`` of every component, or null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 10, scale: int = 1024, query_block: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's k highest inner products with other rows.

    Components are turned into whole steps of 1/``scale``, so scores are exact integers (below
    2^53).  Vectors that are null or hold null or non-finite components take no part.  A
    shorter vector counts as filled up with zeros.  A query is never compared with rows of
    its own id.  Rows that share an id count once, by the vector that comes first in order, and are a
    query if one of them is.  Queries are taken in blocks of about ``query_block``, each small enough to
    send to every task, so any number of queries works.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ready = vectors.select("vec_id", whole_steps("embedding", scale).alias("v"), is_query.alias("asked")).where("v is not null and vec_id is not null")
    ready = materialize(ready.groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("asked").alias("asked")), "vectors")
    n, width, largest = ready.agg(
        F.count_if("asked"), F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    ).first()
    blocks = max(1, -(-n // query_block))
    parts = [_top_k_block(ready, F.col("asked") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), k, width or 1, int(largest or 0) + 1) for i in range(blocks)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _top_k_block(ready: DataFrame, mine: F.Column, k: int, width: int, bound: int) -> DataFrame:
    spark = ready.sparkSession
    block = ready.where(mine).select("vec_id", "v").orderBy("vec_id").toArrow().combine_chunks()
    ids = block["vec_id"].to_numpy()
    matrix = to_matrix(block["v"].combine_chunks(), width) if len(ids) else np.zeros((0, width))
    sent = spark.sparkContext.broadcast((ids, matrix))
    rows = ready.select("vec_id", "v")
    low, span = np.full(len(ids), -bound), 2 * bound + 1
    above, full = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
    while len(ids):
        step = -(-span // BINS)
        counts = rows.mapInArrow(_histograms(sent, low, span, step, above, k), "query int, bin int, n bigint")
        counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        totals = counts.withColumn("upto", higher)
        left = spark.createDataFrame(list(zip(range(len(ids)), (k - above).tolist())), "query int, need bigint")
        found = totals.join(F.broadcast(left), "query").where(F.col("upto") >= F.col("need")).groupBy("query").agg(
            F.max_by(F.struct("bin", (F.col("upto") - F.col("n")).alias("over")), "bin").alias("at")
        ).select("query", "at.*").toArrow()
        at = found["query"].to_numpy()
        full = np.zeros(len(ids), bool)
        full[at] = True
        low[at] += found["bin"].to_numpy() * step
        above[at] += found["over"].to_numpy()
        if step == 1:
            break
        span = step
    low[~full] = -bound  # fewer than k rows: all of them count
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = rows.mapInArrow(_best(sent, low, k), "query_id bigint, vec_id bigint, score bigint")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scores(sent, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per some rows: their ids, all scores by query (own ids lowest), and which count."""
    ids, queries = sent.value
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part = batch.slice(start, 2048)
            own = part.column(0).to_numpy()
            scores = (queries @ to_matrix(part.column(1), queries.shape[1]).T).astype(np.int64)
            yield own, scores, ids[:, None] != own[None, :]


def _histograms(sent, low: np.ndarray, span: int, step: int, above: np.ndarray, k: int):
    """Counts, in bins of ``step``, of the ``span`` scores from ``low`` on; higher ones are in ``above`` already."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(low), BINS), np.int64)
        for _, scores, others in _scores(sent, batches):
            past = scores - low[:, None]
            query, row = np.nonzero((past >= 0) & (past < span) & others)
            total += np.bincount(query * BINS + past[query, row] // step, minlength=total.size).reshape(total.shape)
        # Bins under the one that holds this task's own k-th score can't hold the k-th of all.
        higher = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, bin_ = np.nonzero((total > 0) & (higher < (k - above)[:, None]))
        yield pa.record_batch({"query": pa.array(query, pa.int32()), "bin": pa.array(bin_, pa.int32()), "n": total[query, bin_]})

    return count


def _best(sent, least: np.ndarray, k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for own, scores, others in _scores(sent, batches):
            query, row = np.nonzero((scores >= least[:, None]) & others)
            kept = [np.concatenate(x) for x in zip(kept, (query, own[row], scores[query, row]))]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [x[order] for x in kept]
            first = np.searchsorted(kept[0], kept[0], "left")
            kept = [x[np.arange(len(first)) - first < k] for x in kept]
        yield pa.record_batch({"query_id": sent.value[0][kept[0]].astype(np.int64), "vec_id": kept[1], "score": kept[2]})

    return best
