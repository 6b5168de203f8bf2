"""Connected components of a link table, by alternating star contractions.

Each round re-links every node to the smallest node it can see, first among larger and
then among smaller neighbours, until only stars around the smallest member remain.  All
steps are joins and pre-aggregated groupings, so a node with very many links is spread
over tasks.  Each round's links are written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node but the smallest of each component.

    ``links`` holds two long columns ``a`` and ``b``.  Links with a null end and links
    from a node to itself are ignored.  No links give no rows.
    """
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while not _only_stars(edges):
        edges = materialize(_link_smaller(_link_larger(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent itself."""
    several = edges.groupBy("a").count().where("count > 1").select("a")
    deeper = edges.select(F.col("b").alias("a")).distinct().join(edges.select("a"), "a", "left_semi")
    return several.unionByName(deeper).isEmpty()


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    seen = both.where("b > a").join(smallest, "a")
    return seen.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smallest.select("a", F.col("low").alias("b")).unionByName(moved).distinct()


class LocalForest:
    """Joins numbered items of one task into groups, so that a task reports one link per item, not every pair."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            open_ = a != b
            left, right, a, b = left[open_], right[open_], a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
