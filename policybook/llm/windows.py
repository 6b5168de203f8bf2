"""Removal of word windows that occur more than once in the corpus.

Every window of ``window`` words gets a Rabin-Karp hash.  Hashes are sorted and made unique
per block of documents, then dealt by value and counted across blocks.  What comes back to
a block is one bit per hash, so neither texts nor positions travel with the counts.
Overlapping repeated windows merge into the longest possible stretches to remove.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.llm.shared import ship_package, shuffle_partitions

#: An odd multiplier and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text that one task holds.
BLOCK_BYTES = 20_000_000


def split_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, split at ASCII white space, and where each text's words begin and end."""
    texts = pc.fill_null(texts.cast(pa.large_string()).combine_chunks(), "")
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return words.filter(real), before[offsets - offsets[0]]


def window_hashes(words: pa.Array, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window that lies within one text, and the word where it starts."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    values = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    values = values[coded.indices.to_numpy()]
    powers = np.full((2, len(values)), [[INVERSE], [BASE]], np.uint64)
    np.multiply.accumulate(powers, axis=1, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[0], dtype=np.uint64)])
    last = np.repeat(bounds[1:], np.diff(bounds)) - window
    starts = np.flatnonzero(np.arange(len(values)) <= last)
    return (sums[starts + window] - sums[starts]) * powers[1][starts], starts


def _hash_block(window: int, buckets: int):
    def hashes(key: tuple, table: pa.Table) -> pa.Table:
        found = np.unique(window_hashes(*split_words(table["text"]), window)[0])
        bucket = (found >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
        edges = np.searchsorted(bucket, np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edges))
        return pa.table({
            "bucket": pa.array(used, pa.int32()), "block": pa.array([key[0].as_py()] * len(used), pa.int32()),
            "hashes": pa.array([found[edges[b] : edges[b + 1]].tobytes() for b in used], pa.binary()),
        })

    return hashes


def _count_bucket(table: pa.Table) -> pa.Table:
    """For each block's hashes, one bit each: whether another block has the hash, too."""
    own = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
    every = np.sort(np.concatenate(own))
    shared = np.append(np.unique(every[1:][every[1:] == every[:-1]]), np.uint64(2**64 - 1))
    shared_last = len(every) > 1 and every[-2] == every[-1] == shared[-1]
    marks = []
    for x in own:
        at = np.searchsorted(shared, x)
        marks.append(np.packbits((shared[at] == x) & ((at < len(shared) - 1) | shared_last)).tobytes())
    return pa.table({"bucket": table["bucket"], "block": table["block"], "marks": pa.array(marks, pa.binary()), "n": pa.array(map(len, own), pa.int32())})


def _cut_block(window: int):
    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        words, bounds = split_words(texts["text"])
        hashes, starts = window_hashes(words, bounds, window)
        found, at, count = np.unique(hashes, return_inverse=True, return_counts=True)
        marks = marks.sort_by("bucket")
        bits = [np.unpackbits(np.frombuffer(m.as_buffer(), np.uint8), count=n.as_py()) for m, n in zip(marks["marks"], marks["n"])]
        repeated = (np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool) | (count > 1))[at]
        edge = np.zeros(len(words) + 1, np.int32)
        np.add.at(edge, starts[repeated], 1)
        np.add.at(edge, starts[repeated] + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        removed, n_words = np.diff(before[bounds]), np.diff(bounds)
        kept = pa.LargeListArray.from_arrays(pa.array(bounds - before[bounds], pa.int64()), words.filter(pa.array(~gone)))
        # Stretches to remove, cut at the ends of texts.
        first = gone & np.append(True, ~gone[:-1])[: len(gone)]
        last = gone & np.append(~gone[1:], True)[: len(gone)]
        inner = bounds[(bounds > 0) & (bounds < len(gone))]
        first[inner], last[inner - 1] = gone[inner], gone[inner - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        stretches = np.searchsorted(first, bounds)
        origin = np.repeat(bounds[:-1], np.diff(stretches))
        spans = pa.StructArray.from_arrays([pa.array(first - origin, pa.int32()), pa.array(last + 1 - origin, pa.int32())], ["first", "end"])
        return pa.table({
            "doc_id": texts["doc_id"].cast(pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(stretches, pa.int32()), spans),
            "kept": pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        })

    return cut


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a window whose words also start anywhere else in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (stretches of word positions,
    end exclusive) and ``kept`` (the remaining words, joined by one space).  Words are split
    at ASCII white space and compared unchanged.  Null and empty texts have no words.  Texts
    shorter than a window are never cut.  Two different windows are taken for equal only
    if their 64-bit hashes collide.  Rows that repeat an id or a text, or have no id, are documents
    like any other; a text of any length stays whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A task holds one block of texts, whose size stays the same however many there are.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(shuffle_partitions(spark), math.ceil(size / BLOCK_BYTES))
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")).repartition(blocks, "block")
    hashes = texts.groupBy("block").applyInArrow(_hash_block(window, blocks), "bucket int, block int, hashes binary")
    marks = hashes.repartition(blocks, "bucket").groupBy("bucket").applyInArrow(_count_bucket, "bucket int, block int, marks binary, n int")
    marks = marks.repartition(blocks, "block")
    return (
        texts.groupBy("block")
        .cogroup(marks.groupBy("block"))
        .applyInArrow(_cut_block(window), "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<first:int,end:int>>, kept string")
    )
