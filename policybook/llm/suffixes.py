"""Removal of long byte strings that occur more than once in the corpus, by prefix doubling.

Sorting every byte position would cost many times the corpus.  So positions are ranked only
where phrases begin, at places that the bytes themselves choose: equal strings are cut
alike.  A phrase's rank is a hash.  Each round pairs a position's rank with the rank one run
further on, so runs double in length, and Spark brings equal pairs together from all over the
corpus.  Positions whose pair is unique drop out, and with them every string around them.

Runs that reach the wanted length are compared as whole stretches.  Only the stretches that
match nothing as a whole, mostly at the ends of repeated passages, are settled byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.llm.shared import ship_package, shuffle_partitions
from policybook.llm.tokens import text_groups

#: An odd multiplier and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes that decide whether a phrase begins.
MARKER = 8
#: Bytes of text that one task compares at a time.
BLOCK_BYTES = 12_000_000
FAR = np.int64(1 << 60)
MESSAGE = "bucket int, block int, step int, asked binary, shown binary"
ANSWER = "block int, step int, repeated binary, first binary"
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the inverse and of the base, or more; kept for later calls."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((INVERSE, BASE)):
            _powers[i] = np.full(n, factor, np.uint64)
            _powers[i][0] = 1
            np.multiply.accumulate(_powers[i], out=_powers[i])
    return _powers


def binary_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; the last entry is the total."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


class Positions:
    """The phrases of some texts, and what is known about the strings of ``length`` bytes that start anywhere in them."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.data, self.bounds = binary_values(texts)
        size, ends = len(self.data), self.bounds[1:]
        down, self.up = powers(size + 1)[:2]
        values = (np.arange(1, 257, dtype=np.uint64) * np.uint64(INVERSE)) ** np.uint64(3)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[self.data] * down[:size], out=self.sums[1:])
        # A phrase begins where a hash of the next bytes is small, about eight times in each string of ``length`` bytes.
        padded = np.concatenate([self.data, np.zeros(MARKER, np.uint8)])
        ahead = np.ndarray(size, "<u8", padded, strides=(1,)) * np.uint64(BASE)
        starts = np.flatnonzero(ahead >> np.uint64(40) < np.uint64((1 << 24) * min(1.0, 8 / length)))
        self.text = np.searchsorted(ends, starts, "right")
        inside = starts + MARKER <= ends[self.text]
        self.starts, self.text = starts[inside], self.text[inside]
        #: For each phrase, the nearest end of a run from there on that is unique in the corpus.
        self.unique_until = np.full(len(self.starts) + 1, FAR)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.up[first]

    def runs(self, phrases: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, end and rank of each run of phrases that fits into a string and holds no unique run."""
        at = np.arange(max(0, len(self.starts) - phrases))
        at = at[self.text[at] == self.text[at + phrases]]
        end = self.starts[at + phrases] + MARKER
        open_ = (end - self.starts[at] <= self.length) & (self.unique_until[at] > end)
        at, end = at[open_], end[open_]
        middle = self.starts[at + phrases // 2]
        # The rank pair: the first half of the run and the rest.
        left, right = self.hashes(self.starts[at], middle), self.hashes(middle, end)
        return at, end, left * np.uint64(BASE) ^ (right + (left >> np.uint64(29)))

    def drop(self, at: np.ndarray, end: np.ndarray) -> None:
        """Note runs that are unique: no string that holds one of them is repeated."""
        np.minimum.at(self.unique_until, at, end)
        self.unique_until = np.minimum.accumulate(self.unique_until[::-1])[::-1]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last start of neighbouring strings that may be repeated, and one rank for all of them together.

        Stretches end where a phrase begins, so that copies of a passage have the same ones.
        """
        ends = self.bounds[1:]
        point = np.concatenate([ends, self.starts])
        text_end = np.concatenate([ends, ends[self.text]])
        until = np.concatenate([self.unique_until[np.searchsorted(self.starts, ends)], self.unique_until[:-1]])
        order = np.argsort(point, kind="stable")
        after = np.concatenate([np.zeros(len(ends), np.int64), np.ones(len(self.starts), np.int64)])[order]
        point, text_end, until = point[order], text_end[order], until[order]
        first = np.concatenate([[0], point + after])[:-1]
        last = np.minimum(np.minimum(point, text_end - self.length), until - self.length - 1)
        open_ = first <= last
        first, last = first[open_], last[open_]
        return first, last, self.hashes(first, last + self.length)


def each_start(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``."""
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def holds(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the sorted ``values``."""
    if not len(values):
        return np.zeros(len(keys), bool)
    return values[np.minimum(np.searchsorted(values, keys), len(values) - 1)] == keys


def short(ranks: np.ndarray) -> np.ndarray:
    return (ranks >> np.uint64(32)).astype(np.uint32)


def twice_at_most(keys: list[np.ndarray]) -> np.ndarray:
    """Sorted keys; one that repeats is held twice, which is enough to know."""
    keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    return keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]


class Answers:
    """What earlier rounds found out about the ranks of one block of texts.

    Repeated runs are known by half of their rank, which halves what travels.  Should a unique run
    look repeated by it, more strings are compared later, with the same result.
    """

    def __init__(self, answers: pa.Table, steps: int, rounds: int):
        self.rounds = rounds
        self.repeated, self.first = (
            [self._gather(answers.filter(pc.equal(answers["step"], step))[name], step) for step in range(steps)] for name in ("repeated", "first")
        )

    def _gather(self, rows: pa.ChunkedArray, step: int) -> np.ndarray:
        kind = np.uint32 if step < self.rounds else np.uint64
        return np.sort(np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in rows)]))

    def positions(self, texts: pa.Array, length: int) -> Positions:
        """The positions of some texts after all rounds of doubling so far."""
        found = Positions(texts, length)
        for step, repeated in enumerate(self.repeated[: self.rounds]):
            at, end, ranks = found.runs(1 << step)
            unique = ~holds(repeated, short(ranks))
            found.drop(at[unique], end[unique])
        return found

    def whole(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches are repeated as a whole, and which of these this block must show to others."""
        return holds(self.repeated[self.rounds], ranks), holds(self.first[self.rounds], ranks)


def _groups(texts: pa.Table):
    column = texts["text"].cast(pa.large_string()).combine_chunks()
    return ((first, column.slice(first, n)) for first, n in text_groups(column))


def _ask(length: int, rounds: int, step: int, buckets: int):
    """Each block's ranks of one round: runs of phrases, then whole stretches, then single strings."""

    def ask(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, block = Answers(answers, step, rounds), key[0].as_py()
        asked, shown = [], []
        for _, group in _groups(texts):
            found = known.positions(group, length)
            if step < rounds:
                asked.append(found.runs(1 << step)[2])
                continue
            first, last, ranks = found.stretches()
            if step == rounds:
                asked.append(ranks)
                continue
            whole, show = known.whole(ranks)
            for which, keys in ((~whole, asked), (show, shown)):
                at = each_start(first[which], last[which])
                keys.append(found.hashes(at, at + length))
        asked, shown = twice_at_most(asked), twice_at_most(shown)
        edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)
        cuts = [np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]) for keys in (asked, shown)]
        used = np.flatnonzero(np.diff(cuts[0]) + np.diff(cuts[1]))
        parts = [[keys[cut[b] : cut[b + 1]].tobytes() for b in used] for keys, cut in zip((asked, shown), cuts)]
        # Earlier answers travel along, so that the next round needs no other table.
        return pa.table({
            "bucket": pa.array([*used, *[block % buckets] * step], pa.int32()),
            "block": pa.array([block] * (len(used) + step), pa.int32()),
            "step": pa.array([step] * len(used) + list(range(step)), pa.int32()),
            "asked": pa.array(parts[0] + [x.tobytes() for x in known.repeated], pa.binary()),
            "shown": pa.array(parts[1] + [x.tobytes() for x in known.first], pa.binary()),
        })

    return ask


def _compare(step: int, rounds: int):
    def compare(table: pa.Table) -> pa.Table:
        """Tell each block which of the ranks it asked for are repeated, and for which stretches it comes first."""
        new = table.filter(pc.equal(table["step"], step)).sort_by("block")
        asked, shown = ([np.frombuffer(x.as_buffer(), np.uint64) for x in new[c]] for c in ("asked", "shown"))
        every = np.sort(np.concatenate([np.zeros(0, np.uint64), *asked, *shown]))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        taken, answers, first = np.zeros(len(repeated), bool), [], []
        for ranks in asked:
            own = np.unique(ranks[holds(repeated, ranks)])
            answers.append((short(own) if step < rounds else own).tobytes())
            if step == rounds:
                at = np.searchsorted(repeated, own)
                first.append(own[~taken[at]].tobytes())
                taken[at] = True
        names = ["block", "step", "repeated", "first"]
        told = pa.table([new["block"], new["step"], pa.array(answers, pa.binary()), pa.array(first or [b""] * len(answers), pa.binary())], names)
        past = table.filter(pc.less(table["step"], step)).select(["block", "step", "asked", "shown"]).rename_columns(names)
        return pa.concat_tables([told, past])

    return compare


def _cut(length: int, rounds: int):
    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, out = Answers(answers, rounds + 2, rounds), []
        for row, group in _groups(texts):
            found = known.positions(group, length)
            first, last, ranks = found.stretches()
            whole, _ = known.whole(ranks)
            at = each_start(first[~whole], last[~whole])
            at = at[holds(known.repeated[rounds + 1], found.hashes(at, at + length))]
            size, bounds = len(found.data), found.bounds
            edges = np.bincount(np.concatenate([first[whole], at]), minlength=size + 1)
            edges -= np.bincount(np.concatenate([last[whole], at]) + length, minlength=size + 1)
            gone = np.cumsum(edges[:size]) > 0
            # Stretches to remove, cut at the ends of texts.
            turns = np.zeros(size + 1, bool)
            turns[1:size] = gone[1:] != gone[:-1]
            turns[bounds] = True
            turns = np.flatnonzero(turns)
            begin = turns[:-1][gone[turns[:-1]]]
            end = turns[1:][gone[turns[:-1]]]
            owner = np.searchsorted(bounds, begin, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begin - bounds[owner], pa.int64()), pa.array(end - bounds[owner], pa.int64())], ["first", "end"])
            before = np.concatenate([[0], np.cumsum(gone)])[bounds]
            kept = [None, pa.py_buffer(bounds - before), pa.py_buffer(found.data[~gone])]
            out.append(pa.table({
                "doc_id": texts["doc_id"].slice(row, len(group)).cast(pa.int64()),
                "n_bytes": pa.array(np.diff(bounds), pa.int64()), "n_removed": pa.array(np.diff(before), pa.int64()),
                "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, bounds), pa.int32()), spans),
                "kept": pa.Array.from_buffers(pa.large_binary(), len(group), kept).cast(pa.binary()),
            }))
        return pa.concat_tables(out) if out else pa.table({
            "doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
            "removed": pa.array([], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), "kept": pa.array([], pa.binary()),
        })

    return cut


def remove_repeated_strings(docs: DataFrame, length: int = 400, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes and strings never cross from one text to the next.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the longest possible stretches
    of byte positions, end exclusive) and ``kept``, the remaining bytes, which may end within
    a character.  Null and empty texts have no bytes, and texts shorter than ``length``
    are never cut.  Rows that repeat another one's text are repeated strings like any
    other, whatever their ids.  A text of any length is compared as a whole.  Two
    different strings are taken for equal only if their 64-bit hashes collide.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(shuffle_partitions(spark), math.ceil(size / block_bytes))
    # Each block sends one bundle of ranks to each bucket, so there are fewer buckets than blocks.
    buckets = math.ceil(blocks / 4)
    #: Runs of phrases double until they are about half as long as a string.
    rounds = 3
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")).repartition(blocks, "block")
    answers = spark.createDataFrame([], ANSWER)
    for step in range(rounds + 2):
        asked = texts.groupBy("block").cogroup(answers.repartition(blocks, "block").groupBy("block")).applyInArrow(_ask(length, rounds, step, buckets), MESSAGE)
        answers = asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_compare(step, rounds), ANSWER)
    return (
        texts.groupBy("block")
        .cogroup(answers.repartition(blocks, "block").groupBy("block"))
        .applyInArrow(_cut(length, rounds), "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<first:bigint,end:bigint>>, kept binary")
    )
