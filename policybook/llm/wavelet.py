"""Token ids in compressed wavelet-matrix shards.

A shard holds the ids of consecutive documents as one bit plane per id bit.  Each plane
lists one bit of every token, after the tokens were split, in order, by the plane above.
With a bit count for every 64 bytes, one shard answers which token stands at a position, how often a
token occurs before it, and where its n-th occurrence is, without unpacking all ids.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.llm.shared import join_small, ship_package
from policybook.llm.tokens import as_binary, encoder
from policybook.operators.ids import rank_in_order
from policybook.session import fresh_dir, materialize

HEADER = struct.Struct("<4sIQQI")  # mark, planes, tokens, documents, bytes of the document table
MARK = b"WVM2"
#: Bytes of a plane between two stored bit counts.
STEP = 64
#: Neighbouring shards whose tokens are summed in one task.
SHARD_RANGE = 10_000
SHARD_SCHEMA = "number bigint, first_doc bigint, n_docs bigint, n_tokens bigint, shard binary"


class WaveletMatrix:
    """A sequence of token ids as bit planes, with access, rank and select.

    ``planes`` hold packed bits, the highest bit of all ids first.  ``counts`` hold each plane's
    ones before every ``STEP`` bytes, and in all; they are stored with the planes and searched as they are.
    """

    def __init__(self, size: int, planes: list[np.ndarray], counts: list[np.ndarray] | None = None):
        self.size, self.planes = size, planes
        self.counts = [self._count(p) for p in planes] if counts is None else counts

    @staticmethod
    def _count(plane: np.ndarray) -> np.ndarray:
        ones = np.zeros(-(-len(plane) // STEP) + 1, np.uint32)
        if len(plane):
            np.cumsum(np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STEP), dtype=np.uint32), out=ones[1:])
        return ones

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        levels = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        now = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            bit = (now >> level & 1).astype(bool)
            planes.append(np.packbits(bit, bitorder="little"))
            now = np.concatenate([now[~bit], now[bit]])
        return cls(len(tokens), planes)

    def _bits(self, plane: np.ndarray) -> np.ndarray:
        return np.unpackbits(plane, count=self.size, bitorder="little").view(bool)

    def tokens(self) -> np.ndarray:
        """All ids, by undoing the splits from the lowest plane up."""
        now = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bit = self._bits(plane)
            zeros = self.size - np.count_nonzero(bit)
            before = np.empty_like(now)
            before[~bit] = now[:zeros]
            before[bit] = now[zeros:] | now.dtype.type(1 << level)
            now = before
        return now

    def _zeros(self, level: int) -> int:
        return self.size - int(self.counts[level][-1])

    def _ones(self, level: int, at: int) -> int:
        """The ones of a plane before a position."""
        step, (byte, rest) = at // (8 * STEP), divmod(at, 8)
        some = self.planes[level][step * STEP : byte + 1]
        ones = int(self.counts[level][step]) + int(np.bitwise_count(some[: byte - step * STEP]).sum())
        return ones + (int(some[-1] & ((1 << rest) - 1)).bit_count() if rest else 0)

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for level, plane in enumerate(self.planes):
            bit, ones = plane[at >> 3] >> (at & 7) & 1, self._ones(level, at)
            token = token << 1 | int(bit)
            at = self._zeros(level) + ones if bit else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            zeros, a, b = self._zeros(level), self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before a position, or in all."""
        if token < 0 or token.bit_length() > len(self.planes):
            return 0
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int, n: int) -> int:
        """The position of the n-th occurrence of a token, from 0; -1 if there are fewer."""
        if not 0 <= n < self.count(token):
            return -1
        at = self._range(token, self.size)[0] + n
        for level in reversed(range(len(self.planes))):
            zeros = self._zeros(level)
            one = at >= zeros
            at = self._nth(level, at - zeros if one else at, one)
        return at

    def _nth(self, level: int, n: int, one: bool) -> int:
        """The position of a plane's n-th one or zero."""
        ones = self.counts[level]
        before = (lambda step: int(ones[step])) if one else (lambda step: step * 8 * STEP - int(ones[step]))
        step = bisect_right(range(len(ones) - 1), n, key=before) - 1
        bits = np.unpackbits(self.planes[level][step * STEP : (step + 1) * STEP], bitorder="little")
        return step * 8 * STEP + int(np.flatnonzero(bits == one)[n - before(step)])


def pack_shard(doc_ids: pa.Array, starts: np.ndarray, tokens: np.ndarray) -> bytes:
    """One shard file: header, document table (ids and where each begins), bit planes, their counts; zstd-compressed."""
    matrix = WaveletMatrix.of(tokens)
    sink = pa.BufferOutputStream()
    documents = pa.record_batch({"doc_id": doc_ids.cast(pa.int64()), "start": pa.array(starts, pa.int64())})
    with pa.ipc.new_stream(sink, documents.schema) as out:
        out.write_batch(documents)
    table = sink.getvalue().to_pybytes()
    header = HEADER.pack(MARK, len(matrix.planes), len(tokens), len(doc_ids), len(table))
    return zstandard.ZstdCompressor(level=1).compress(b"".join([header, table, *(p.tobytes() for p in matrix.planes + matrix.counts)]))


def open_shard(data: bytes) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """The document ids, where each document begins, and the tokens of a shard file."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    mark, planes, size, _, table = HEADER.unpack_from(raw)
    if mark != MARK:
        raise ValueError("not a token shard")
    documents = pa.ipc.open_stream(raw[HEADER.size : HEADER.size + table]).read_all().combine_chunks()
    width, at = (size + 7) // 8, HEADER.size + table
    bits = [np.frombuffer(raw, np.uint8, width, at + i * width) for i in range(planes)]
    steps, at = -(-width // STEP) + 1, at + planes * width
    counts = [np.frombuffer(raw, np.uint32, steps, at + i * steps * 4) for i in range(planes)]
    ids = documents["doc_id"].combine_chunks()
    return ids, documents["start"].to_numpy(), WaveletMatrix(size, bits, counts)


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> str:
    """Encode every text and write the ids, in ascending ``doc_id`` order, as shard files; returns their folder.

    Each text is followed by ``end_id``; a null or empty text is that id alone.  Rows
    without an id come first.  Each row of the written table is one shard file
    (``shard``) with its number in order, its first document and its counts, so any store that Spark can
    write holds them and a lost task is simply repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or fresh_dir(spark, "token-shards")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer)
        # Partitions and their batches are in order of documents, so these numbers are, too.
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate((b for b in batches if b.num_rows), first):
            ids, bounds = pieces.encode(batch.column(1))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            data = pack_shard(batch.column(0), bounds[:-1], ids)
            yield pa.record_batch({
                "number": pa.array([number], pa.int64()), "first_doc": batch.column(0)[:1].cast(pa.int64()), "n_docs": [batch.num_rows], "n_tokens": [len(ids)],
                "shard": pa.array([data], pa.binary()),
            })

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "none").parquet(folder)
    return folder


def read_token_shards(spark, folder: str) -> DataFrame:
    """Every document of a folder of shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    shards = spark.read.parquet(folder)
    # One short row per shard is ranked; ranges of shards are summed first, so no task orders them all.
    placed = rank_in_order(shards.select("number", "n_tokens"), ["number"], "place").withColumn("range", F.floor(F.col("place") / SHARD_RANGE))
    ranges = placed.groupBy("range").agg(F.sum("n_tokens").alias("n"))
    earlier = ranges.select("range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.withColumn("own", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(earlier, "range")
    starts = materialize(starts.select("number", (F.col("earlier") + F.col("own")).alias("shard_start")), "shard-starts")
    placed = join_small(shards.select("number", "shard"), starts, "number", "inner").select("shard_start", "shard")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, starts, matrix = open_shard(data.as_buffer().to_pybytes())
                ids = matrix.tokens().astype("<u4")
                for i in range(0, len(starts), 1000):
                    some = np.append(starts, matrix.size)[i : i + 1001]
                    yield pa.record_batch({
                        "doc_id": doc_ids[i : i + 1000], "start": pa.array(some[:-1] + start, pa.int64()),
                        "n_tokens": pa.array(np.diff(some), pa.int64()),
                        "ids": as_binary(ids[some[0] : some[-1]], some - some[0]),
                    })

    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
