"""Drawing documents that resemble a target text collection, by hashed n-gram importance.

Words and word pairs fall into buckets by their CRC-32.  A bucket gains where the target uses
it more often than the corpus, and a document weighs as much as its features gain on average.
A draw without replacement adds seeded Gumbel noise to the weights and takes the best scores.

Few words make up most of any text.  The frequent words' CRC states and the frequent pairs'
buckets are broadcast; a state runs on over a following word.  Rare words and pairs are
hashed where they occur.  So every feature gets its exact bucket, whichever way it takes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.llm.shared import ship_package
from policybook.llm.suffixes import binary_values, holds
from policybook.llm.tokens import text_groups
from policybook.llm.windows import split_words
from policybook.operators.ids import rank_in_order
from policybook.session import materialize

#: Each byte as words see it: A-Z in lower case; digits, letters and all that is not ASCII unchanged; the rest blank.
WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
WORD_BYTES[65:91] += 32


def corpus_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts in one array, and where each text's words begin and end."""
    data, bounds = binary_values(texts)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(WORD_BYTES[data])])
    return split_words(pa.chunked_array([plain]))


@dataclass(frozen=True)
class Head:
    """Frequent words with their CRC states, and frequent pairs with their buckets."""

    words: list[str]
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    @staticmethod
    def of(words: list[str], pairs: list[tuple[str, str]], buckets: int) -> "Head":
        number = {w: i for i, w in enumerate(words)}
        known = sorted((number[a] << 32 | number[b], a, b) for a, b in pairs if a in number and b in number)
        return Head(
            words, np.array([zlib.crc32(w.encode()) for w in words], np.uint32), np.array([k for k, _, _ in known], np.uint64),
            np.array([zlib.crc32(f"{a} {b}".encode()) % buckets for _, a, b in known], np.int64),
        )

    def features(self, words: pa.Array, bounds: np.ndarray, buckets: int, longest: int) -> list[np.ndarray]:
        """The bucket of the word, and with ``longest`` 2 of the pair, that begins at each word; -1 where no pair does."""
        code = pc.index_in(words, pa.array(self.words, words.type))
        rare = words.filter(code.is_null()).dictionary_encode()
        code = pc.fill_null(code, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        tail = [w.encode() for w in rare.dictionary.to_pylist()]
        code[code < 0] = rare.indices.to_numpy(zero_copy_only=False).astype(np.int64) + len(self.words)
        states = np.concatenate([self.states, np.fromiter(map(zlib.crc32, tail), np.uint32, len(tail))]).astype(np.int64)
        out = [(states % buckets)[code]]
        if longest > 1:
            pair = np.full(len(code), -1, np.int64)
            inside = np.ones(len(code), bool)
            inside[bounds[1:][np.diff(bounds) > 0] - 1] = False
            first = np.flatnonzero(inside)
            distinct, at = np.unique(code[first].astype(np.uint64) << np.uint64(32) | code[first + 1].astype(np.uint64), return_inverse=True)
            found, common = np.empty(len(distinct), np.int64), holds(self.pairs, distinct)
            found[common] = self.pair_buckets[np.searchsorted(self.pairs, distinct[common])]
            for i in np.flatnonzero(~common):
                a, b = int(distinct[i]) >> 32, int(distinct[i]) & 0xFFFFFFFF
                after = self.words[b].encode() if b < len(self.words) else tail[b - len(self.words)]
                found[i] = zlib.crc32(b" " + after, int(states[a])) % buckets
            pair[first] = found[at]
            out.append(pair)
        return out


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their texts take a bounded number of bytes."""
    for batch in batches:
        for group in text_groups(batch.column("text")):
            yield batch.slice(*group)


def find_head(docs: DataFrame, buckets: int, longest: int, words: int = 20_000, sample: int = 5000) -> Head:
    """The most frequent words and pairs of about ``sample`` documents.

    Which ones are found changes how fast features get their buckets, never which they get.
    """
    some = docs.select("text").sample(min(1.0, sample / max(1, docs.count())), seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            found, bounds = corpus_words(batch.column("text"))
            parts = [(found, pa.nulls(len(found), found.type))]
            if longest > 1:
                first = np.setdiff1d(np.arange(len(found)), bounds[1:] - 1)
                parts.append((found.take(pa.array(first)), found.take(pa.array(first + 1))))
            for a, b in parts:
                counted = pa.table({"a": a.cast(pa.string()), "b": b.cast(pa.string())}).group_by(["a", "b"]).aggregate([([], "count_all")])
                yield from counted.rename_columns(["a", "b", "n"]).to_batches()

    counted = materialize(some.mapInArrow(count, "a string, b string, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")), "frequent")
    single, pairs = (counted.where(which).orderBy(F.desc("n"), "a", "b").limit(words).collect() for which in ("b is null", "b is not null"))
    return Head.of([r.a for r in single], [(r.a, r.b) for r in pairs], buckets)


def bucket_totals(texts: DataFrame, head, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in _batches(batches):
            for found in head.value.features(*corpus_words(batch.column("text")), buckets, longest):
                totals += np.bincount(found[found >= 0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(totals[used], pa.int64())})

    # One row for each bucket at most reaches the driver.
    rows = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(buckets, np.int64)
    totals[[r.bucket for r in rows]] = [r.n for r in rows]
    return totals


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, likelier the more they resemble ``target``.

    Both tables have a ``text``.  Features are single words and, with ``longest`` 2, pairs of
    neighbours.  Returns for every row of ``docs`` its ``doc_id``, ``n_words``, ``n_features``, ``weight`` (1000 times
    the mean log ratio of its features' buckets, rounded down; 0 without features), ``score`` and
    ``rank``, from 1 for the best score, null if not drawn.  Ties go to the smaller ``doc_id``.
    Null and empty texts have no words.  Rows that share an id get the same noise, and each counts
    as a document.  A missing id is hashed as empty and comes first among equals.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    spark = docs.sparkSession
    ship_package(spark)
    head = spark.sparkContext.broadcast(find_head(docs, buckets, longest))
    own, wanted = (bucket_totals(t, head, buckets, longest).astype(float) for t in (docs, target))
    gains = np.floor(1000 * np.log((wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets)))).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(gains, 0)  # the last entry stands for "no feature"
        for batch in _batches(batches):
            words, bounds = corpus_words(batch.column("text"))
            total, features = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for found in head.value.features(words, bounds, buckets, longest):
                total += np.diff(np.concatenate([[0], np.cumsum(padded[found])])[bounds])
                features += np.diff(np.concatenate([[0], np.cumsum(found >= 0)])[bounds])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": pa.array(np.diff(bounds), pa.int64()),
                "n_features": pa.array(features, pa.int64()), "weight": pa.array(total // np.maximum(features, 1), pa.int64()),
            })

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    noise = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))), "weights")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = rank_in_order(scored.where(enough), [F.desc("score"), "doc_id", "n_features", "weight"], "place")
    ranked = ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
    return ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
