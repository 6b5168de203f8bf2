"""Near-duplicate vectors by learned binary codes, multi-index tables and exact reranking.

Iterative quantisation learns rotations under which the signs of a vector's components make
balanced codes that keep angles.  Codes are cut into short pieces, and rows that share a
label and a piece meet in that piece's table.  Their cosine is then computed from the
original vectors, so every reported link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.llm.components import LocalForest, connected_components
from policybook.llm.shared import ship_package, split_large_groups
from policybook.session import materialize


def learn_rotations(sample: np.ndarray, count: int, rounds: int = 30) -> list[np.ndarray]:
    """Orthogonal projections of centred vectors whose signs quantise the sample best, from different starts."""
    _, axes = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))
    projected, found = sample @ axes, []
    for seed in range(count):
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))
        for _ in range(rounds):
            u, _, vt = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (u @ vt).T
        found.append(axes @ rotation)
    return found


def _coder(centre: np.ndarray, rotations: list[np.ndarray], piece: int):
    width = len(centre)
    weights = 1 << np.arange(piece)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = to_matrix(batch.column(2), width)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            pieces = []
            for r in rotations:
                bits = (unit - centre) @ r >= 0
                pieces += [bits[:, i : i + piece] @ weights[: min(piece, width - i)] for i in range(0, max(1, width - piece + 1), piece)]
            keys = np.stack(pieces, axis=1).astype(np.int32)
            yield pa.record_batch({
                "vec_id": batch.column(0).cast(pa.int64()), "label": batch.column(1),
                "keys": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel()), "unit": fixed_binary(unit),
            })

    return code


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of components as doubles, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(flat)) - np.repeat(starts, lengths)] = flat
    return out


def fixed_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as its bytes."""
    size = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(0, len(matrix) * size + 1, size, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def _compare(least: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        t = pa.Table.from_batches(rows).sort_by([(c, "ascending") for c in ("group", "chunk_a", "chunk_b", "vec_id")])
        ids, table, chunk = (t[c].to_numpy() for c in ("vec_id", "table", "chunk"))
        group = np.stack([t[c].to_numpy() for c in ("group", "chunk_a", "chunk_b")])
        split = group[1] != group[2]
        keys = t["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        unit = np.frombuffer(b"".join(t["unit"].to_pylist())).reshape(len(ids), -1)
        number, forest = np.zeros(len(ids), np.int64), LocalForest(len(ids))
        left, shift = np.arange(len(ids)), 0
        while len(left):
            shift += 1
            left = left[left < len(ids) - shift]
            left = left[(group[:, left] == group[:, left + shift]).all(0)]
            for some in np.array_split(left, len(left) // 50_000 + 1):
                a, b = some, some + shift
                # A pair counts in the first table where it meets, and across the chunks of a split group.
                new = (np.argmax(keys[a] == keys[b], axis=1) == table[a]) & (~split[a] | (chunk[a] != chunk[b]))
                a, b = a[new], b[new]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
                a, b = a[near], b[near]
                np.add.at(number, a, 1)
                np.add.at(number, b, 1)
                forest.join(a, b)
        used = np.flatnonzero(number)
        yield pa.record_batch({"vec_id": ids[used], "n": number[used], "root": ids[forest.root[used]]})

    return links


def near_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, piece: int = 12, rotations: int = 2, sample_rows: int = 20_000, group_rows: int = 4096
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vec_id``, ``label``, ``embedding``.

    Rows of one label link if their cosine is at least ``least_cosine``.  ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks that row.  A null label, and a
    null or zero vector or one with null or non-finite components, links with nothing.  A
    shorter vector counts as filled up with zeros.  Rotations are learned on at most
    ``sample_rows`` rows; all rows are coded and compared.  Pairs that differ in every piece
    of their codes are missed, which grows rarer with the cosine.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(
        finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    )
    every = vectors.select("vec_id")
    sample = usable.select("embedding").orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow().combine_chunks()
    if not len(sample):
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = usable.agg(F.max(F.size("embedding"))).first()[0]
    unit = to_matrix(sample["embedding"].combine_chunks(), width)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    centre = unit.mean(0)
    label = vectors.schema["label"].dataType.simpleString()
    learned = learn_rotations(unit - centre, rotations) if len(unit) > 1 else [np.eye(width)]
    coded = usable.mapInArrow(_coder(centre, learned, piece), f"vec_id bigint, label {label}, keys array<int>, unit binary")
    met = coded.select("vec_id", "label", "keys", "unit", F.posexplode("keys").alias("table", "piece"))
    met = met.withColumn("group", F.xxhash64("label", "table", "piece")).drop("label", "piece")
    met = split_large_groups(met, ["group"], F.col("vec_id"), group_rows)
    links = met.repartition("group", "chunk_a", "chunk_b").mapInArrow(_compare(least_cosine), "vec_id bigint, n bigint, root bigint")
    links = materialize(links, "links")
    number = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    found = every.join(number, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
