"""Consecutive numbering in a global order, without funnelling rows through one task.

A global ``row_number()`` window moves every row into one partition, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning.  Instead the
rows are range-partitioned on the order key into a fixed number of partitions
(sorted within each), each row's position inside its partition is read off, and the
sizes of the earlier partitions - one small number per partition - are added.  The
result is the row's 0-based rank in the total order, whatever the input partitioning.

Range bounds come from sampling, so two evaluations of the same plan may cut the
ranges differently.  The partition id and position are therefore frozen by writing
them once to the session's shared folder before the sizes are counted; that also
cuts the lineage and survives the loss of an executor.
The order key must be unique, so that ties cannot reorder rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policybook.schema import AGENTS, CLIENTS, FIRST_IDS, KEYS, SALES
from policybook.session import materialize

# Bit offset of the partition index inside monotonically_increasing_id().
_PARTITION_SHIFT = 33


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def rank_in_order(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` (ascending unless a column says otherwise)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order_by)
    part = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__rank_part", part)
        .withColumn("__rank_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT))
    )
    ranged = materialize(ranged, "rank")
    sizes = ranged.groupBy("__rank_part").agg(F.count(F.lit(1)).alias("__rank_n"))
    before = Window.orderBy("__rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__rank_part", F.coalesce(F.sum("__rank_n").over(before), F.lit(0)).alias("__rank_off"))
    # One row per range partition: a size fixed by the partition count, not by the data.
    return (
        ranged.join(F.broadcast(offsets), "__rank_part")
        .withColumn(name, F.col("__rank_off") + F.col("__rank_pos"))
        .drop("__rank_part", "__rank_pos", "__rank_off")
    )


def assign_consecutive(
    df: DataFrame,
    order_by: Sequence[Column | str],
    first: Column | int,
    name: str,
) -> DataFrame:
    """Give rows ids ``first``, ``first+1``, ... in ``order_by`` order."""
    first_col = first if isinstance(first, Column) else F.lit(first)
    ranked = rank_in_order(df, order_by, name="_rank")
    return ranked.withColumn(name, (first_col + F.col("_rank")).cast("long")).drop("_rank")


def next_free_ids(book) -> dict[str, int]:
    """Next ids for clients, agents and sales, honouring counters stored with the book.

    Each is the larger of the first id, the largest key the table has held plus one
    (removed keys included, so a cancelled key is never handed out again) and the
    counter stored with the book.  A written version's counters cover all its keys, so only
    rows that still wait to be written are read; otherwise one job reads the key columns.
    """
    parts = []
    for t in (CLIENTS, AGENTS, SALES):
        stored = book.tables[t]
        waiting = stored.pending is not None
        if waiting or not book.counted and (stored.segments or stored.pending_removed is not None):
            keys = stored.pending if book.counted else book.key_history(t)
            parts.append(keys.select(F.lit(t).alias("t"), F.col(KEYS[t]).alias("k")))
    top = {r["t"]: r["m"] for r in reduce(DataFrame.unionByName, parts).groupBy("t").agg(F.max("k").alias("m")).collect()} if parts else {}
    return {t: max(FIRST_IDS[t], (top.get(t) or 0) + 1, book.next_ids.get(t) or 0) for t in (CLIENTS, AGENTS, SALES)}


def next_free_ids_table(book) -> DataFrame:
    """One row per table that hands out ids: table_name and next_id."""
    ids = next_free_ids(book)
    return book.spark.createDataFrame([(t, ids[t]) for t in (CLIENTS, AGENTS, SALES)], "table_name string, next_id bigint")


__all__ = ["KEYS", "assign_consecutive", "next_free_ids", "next_free_ids_table", "rank_in_order"]
