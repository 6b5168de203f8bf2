"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import policybook
from policybook.session import materialize

#: A table of up to this many short rows (about 50 MB) is sent to every task instead of shuffling the texts.
SMALL_ROWS = 500_000
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that tasks can import it there."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = Path(policybook.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="policybook-ship-")) / "policybook_sources.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(root.rglob("*.py")):
            z.write(source, Path("policybook") / source.relative_to(root))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(app)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the cluster's owner sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(names: Iterable[str]) -> list[Column]:
    """Columns by their exact names, also where these hold dots or quotes."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def split_large_groups(rows: DataFrame, keys: list[str], row_id: Column, limit: int) -> DataFrame:
    """Split the pairs of every large group over several smaller groups.

    A group of more than ``limit`` rows is cut into chunks of about ``limit`` rows.  Each
    pair of chunks, and each chunk with itself, becomes a group of its own, so every pair of
    rows still meets exactly once while no task has to hold the whole group.  Adds
    ``chunk`` (the row's own chunk) and ``chunk_a`` <= ``chunk_b`` (the pair of chunks).
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows")).where(F.col("group_rows") > limit)
    chunks = F.coalesce(F.ceil(F.col("group_rows") / limit), F.lit(1)).cast("int")
    chunked = rows.join(sizes, keys, "left").withColumn("chunks", chunks)
    chunked = chunked.withColumn("chunk", F.pmod(F.xxhash64(row_id), F.col("chunks")).cast("int"))
    return (
        chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("chunk_a", F.least("chunk", "other"))
        .withColumn("chunk_b", F.greatest("chunk", "other"))
        .drop("other", "chunks", "group_rows")
    )


def join_small(left: DataFrame, right: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join a written table of short rows without shuffling the rows of ``left`` that have no partner.

    A table whose counted size allows it is broadcast.  For a larger one, only the rows
    that ``split_by_keys`` finds are shuffled.  ``how`` is inner, left or left_anti.
    """
    if right.count() <= SMALL_ROWS:
        return left.join(F.broadcast(right), on, how)
    likely, alone = split_by_keys(left, right, [on] if isinstance(on, str) else on)
    joined = likely.join(right, on, how)
    return joined if how == "inner" else joined.unionByName(alone, allowMissingColumns=True)


def split_by_keys(left: DataFrame, right: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``left`` that may have a partner in ``right``, and those that surely have none.

    Each task gets the hashes of all keys as one bit each: 4096 blocks of 512 words, 16 MB
    however many keys there are.  A row without a partner rarely meets a set bit.
    """
    def place(rows: DataFrame) -> list[Column]:
        key = F.xxhash64(*[rows[name] for name in on])
        return [F.shiftrightunsigned(key, 52), F.shiftrightunsigned(key, 6).bitwiseAND(511).cast("int"), key.bitwiseAND(63).cast("int")]

    block, word, bit = place(right)
    keys = right.select(block.alias("block"), word.alias("word"), bit.alias("bit")).select("block", "word", F.expr("shiftleft(1L, bit)").alias("bits"))
    unset = right.sparkSession.range(4096 * 512).selectExpr("id div 512 AS block", "int(id % 512) AS word", "0L AS bits")
    words = keys.unionByName(unset).groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    bits = materialize(words.groupBy("block").agg(F.transform(in_order, lambda w: w["bits"]).alias("words")), "key-bits")
    block, word, bit = place(left)
    is_set = (bits["block"] == block) & (F.getbit(F.get(bits["words"], word), bit) == 1)
    return left.join(F.broadcast(bits), is_set, "left_semi"), left.join(F.broadcast(bits), is_set, "left_anti")
