"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most ``d`` bits agree fully on one of ``d + 1`` stretches of
bits.  Rows are therefore dealt by each stretch in turn.  Within a task, the fingerprints
that share a stretch are sorted by Gray rank, which puts shared leading bit patterns side
by side.  Those patterns form the upper nodes of a tree.  Two nodes are compared by the
differences gathered so far, and a whole pair of groups is dropped once they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.llm.components import LocalForest, connected_components
from policybook.llm.shared import ship_package, split_large_groups
from policybook.session import materialize

#: Bits that each tree level adds, and about how many node pairs are compared at once.
LEVEL_BITS, AT_ONCE = 4, 1 << 20


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text: each bit is set if it is set in over half of the shingles' hashes."""
    words = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), "<u8")
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in Gray order; codes with equal leading bits have ranks with equal leading bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def link_within(group: np.ndarray, codes: np.ndarray, chunk: np.ndarray, split: np.ndarray, max_bits: int) -> LocalForest:
    """Join rows of one group whose codes differ in at most ``max_bits`` bits.

    Rows are sorted by group, then Gray rank, and no two rows of a group have equal codes.  ``split`` marks groups that hold two chunks
    of a larger one; there only rows of different ``chunk`` are compared.
    """
    forest = LocalForest(len(codes))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(codes) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(codes))
    several = ends - starts > 1
    # A node is a run of rows [start, end) that share the leading ``depth`` bits.
    stack = [(0, np.stack([starts, ends, starts, ends])[:, several], np.zeros(several.sum(), np.int64))]
    while stack:
        depth, pairs, apart = stack.pop()
        bits = min(LEVEL_BITS, 64 - depth)
        heads = codes >> np.uint64(64 - depth - bits)
        edges = np.append(np.flatnonzero(np.append(True, heads[1:] != heads[:-1])), len(heads))
        low = np.searchsorted(edges, pairs[[0, 2]], "right") - 1
        wide = np.searchsorted(edges, pairs[[1, 3]], "left") - low
        if (wide[0] * wide[1]).sum() > AT_ONCE and pairs.shape[1] > 1:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half], apart[:half]), (depth, pairs[:, half:], apart[half:])]
            continue
        left, right, of = _children(pairs, edges, low, wide)
        apart = apart[of] + np.bitwise_count((heads[left[0]] ^ heads[right[0]]) & np.uint64((1 << bits) - 1))
        near = apart <= max_bits
        pairs, apart = np.stack([*left, *right])[:, near], apart[near]
        # Pairs of single rows end here with a full comparison.
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0][single], pairs[2][single]
        linked = (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits) & (a != b) & (~split[a] | (chunk[a] != chunk[b]))
        forest.join(a[linked], b[linked])
        # Rows that one component already holds need no further look.
        open_ = ~single
        open_[open_] = ~_one_component(forest.root, pairs[:, open_])
        if open_.any():
            stack.append((depth + bits, pairs[:, open_], apart[open_]))
    return forest


def _one_component(root: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether all rows of both runs have one root."""
    changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
    alike = (changes[pairs[1] - 1] == changes[pairs[0]]) & (changes[pairs[3] - 1] == changes[pairs[2]])
    return alike & (root[pairs[0]] == root[pairs[2]])


def _children(pairs: np.ndarray, edges: np.ndarray, low: np.ndarray, wide: np.ndarray) -> tuple:
    """All pairs of child nodes of each pair of nodes, a node with itself once, and the pair each came from."""
    count = wide[0] * wide[1]
    of = np.repeat(np.arange(pairs.shape[1]), count)
    k = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    i, j = low[0][of] + k // wide[1][of], low[1][of] + k % wide[1][of]
    keep = (pairs[0][of] != pairs[2][of]) | (i <= j)
    i, j, of = i[keep], j[keep], of[keep]
    left = np.maximum(edges[i], pairs[0][of]), np.minimum(edges[i + 1], pairs[1][of])
    right = np.maximum(edges[j], pairs[2][of]), np.minimum(edges[j + 1], pairs[3][of])
    return left, right, of


def _links_of_task(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        t = pa.Table.from_batches(rows)
        codes = t["code"].to_numpy().view(np.uint64)
        columns = {c: t[c].to_numpy() for c in ("stretch", "shared", "chunk_a", "chunk_b", "chunk", "representative")}
        rank = gray_rank(codes)
        order = np.lexsort((rank, *(columns[c] for c in ("chunk_b", "chunk_a", "shared", "stretch"))))
        columns = {c: v[order] for c, v in columns.items()}
        keys = [columns[c] for c in ("stretch", "shared", "chunk_a", "chunk_b")]
        group = np.cumsum(np.append(False, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
        forest = link_within(group, codes[order], columns["chunk"], columns["chunk_a"] != columns["chunk_b"], max_bits)
        moved = np.flatnonzero(forest.root != np.arange(len(order)))
        ids = columns["representative"]
        yield pa.record_batch({"a": ids[moved], "b": ids[forest.root[moved]]})

    return links


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``code``, the SimHash of each whole text as a signed long; null and empty texts have code 0."""
    ship_package(docs.sparkSession)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(x.as_py() or "", shingle) for x in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0).cast(pa.int64()), "code": codes.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(of_batches, "doc_id bigint, code bigint")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, group_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id``: the smallest id reachable by links of at most ``max_bits`` differing bits.

    Equal fingerprints count once, however many documents share one.  Texts without words
    have code 0 and link like any other.  Rows without an id link with nothing and have no
    component.  A stretch of bits that over ``group_rows`` fingerprints share is compared
    in chunks by several tasks.
    """
    coded = materialize(fingerprints(docs, shingle), "fingerprints")
    codes = coded.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("representative"))
    codes = materialize(codes, "codes")
    width = -(-64 // (max_bits + 1))
    masked = [
        F.struct(F.lit(i).alias("stretch"), F.shiftrightunsigned("code", i * width).bitwiseAND(F.lit((1 << min(width, 64 - i * width)) - 1)).alias("shared"))
        for i in range(max_bits + 1)
    ]
    dealt = codes.select("code", "representative", F.explode(F.array(*masked)).alias("by")).select("code", "representative", "by.*")
    dealt = split_large_groups(dealt, ["stretch", "shared"], F.col("code"), group_rows)
    links = dealt.repartition("stretch", "shared", "chunk_a", "chunk_b").mapInArrow(_links_of_task(max_bits), "a bigint, b bigint")
    moved = connected_components(links)
    named = codes.join(moved, codes.representative == moved.node, "left").select(
        "code", F.coalesce("component", "representative").alias("component_id")
    )
    found = coded.join(named, "code", "left")
    return found.select("doc_id", "code", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
