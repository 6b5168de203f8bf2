"""A Merkle manifest of a dataset, and the check of single documents against its root.

Documents are the leaves of one tree per source, and the sources' roots are the leaves of a
last tree.  A parent hashes its children's digests one after another.  It keeps a copy of the
hash state from before each child, so a changed child is folded in by resuming that state
with the new digest and the siblings to its right; nothing to its left is hashed again.

Trees are worked on in pages of a few thousand neighbouring nodes, each in one task.  The
tops of all pages are the nodes of the next height, so even a huge source takes few steps.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.llm.shared import join_small, ship_package
from policybook.operators.ids import rank_in_order
from policybook.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of one parent, and levels of parents in one page.
CHILDREN = 3
LEVELS = 8
NODES = "tree bigint, size bigint, node bigint, digest string"
ROUTES = "tree bigint, node bigint, left array<string>, right array<string>"


def field(value: Column) -> Column:
    """A value as text with its length in bytes in front; ``-`` if it is null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


class Slot:
    """A child's place under its parent: the hash state before it and its siblings' digests."""

    __slots__ = ("state", "left", "right")

    def __init__(self, left: str, right: str, state=None):
        self.left, self.right = left, right
        self.state = state or hashlib.sha256(left.encode())

    def fold(self, digest: str) -> str:
        """The parent's digest if this child had the given one."""
        state = self.state.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


def parent(children: list[str]) -> tuple[str, list[Slot]]:
    """A parent's digest and its slots, each with a copy of the state that the hash had there."""
    state, slots = hashlib.sha256(), []
    for i, child in enumerate(children):
        slots.append(Slot("".join(children[:i]), "".join(children[i + 1 :]), state.copy()))
        state.update(child.encode())
    return state.hexdigest(), slots


class Page:
    """The lowest levels above some neighbouring nodes of a tree with ``size`` nodes at their height."""

    def __init__(self, digests: list[str], size: int, children: int, levels: int):
        self.children, self.levels = children, []
        while len(self.levels) < levels if size > children**levels else len(digests) > 1:
            parents = [parent(digests[i : i + children]) for i in range(0, len(digests), children)]
            self.levels.append([slot for _, slots in parents for slot in slots])
            digests = [digest for digest, _ in parents]
        self.top = digests[0]

    def path(self, node: int) -> list[Slot]:
        """The slots from a node up to the page's top."""
        return [slots[node // self.children**level] for level, slots in enumerate(self.levels)]


def _tops(children: int, levels: int):
    def tops(key: tuple, nodes: pa.Table) -> pa.Table:
        tree, page = (k.as_py() for k in key)
        size = nodes["size"][0].as_py()
        top = Page(nodes.sort_by("node")["digest"].to_pylist(), size, children, levels).top
        return pa.table({"tree": [tree], "size": [math.ceil(size / children**levels)], "node": [page], "digest": [top]})

    return tops


def _routes(children: int, levels: int):
    """Each node's siblings on the way to the root: those in its page, then the page's own."""

    def routes(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        page = Page(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), children, levels)
        paths = [page.path(i) for i in range(len(nodes))]
        sides = {side: [[getattr(s, side) for s in path] + above[side][0].as_py() for path in paths] for side in ("left", "right")}
        return pa.table({"tree": nodes["tree"], "node": nodes["node"], **{k: pa.array(v, pa.list_(pa.string())) for k, v in sides.items()}})

    return routes


def _proofs(children: int, levels: int):
    def proofs(key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("node")
        page = Page(leaves["digest"].to_pylist(), leaves["size"][0].as_py(), children, levels)
        rest = [Slot(left, right) for left, right in zip(above["left"][0].as_py(), above["right"][0].as_py())]
        proof, folded = [], []
        for i, digest in enumerate(leaves["received"].to_pylist()):
            path = page.path(i) + rest
            for slot in path:
                digest = slot.fold(digest)
            folded.append(digest)
            proof.append("".join([side for slot in path for side in (slot.left, slot.right)]))
        return leaves.select(["tree", "doc_id"]).append_column("leaf", leaves["digest"]).append_column("proof", pa.array(proof)).append_column("folded_root", pa.array(folded))

    return proofs


class Forest:
    """Trees of nodes, with the tops of their pages at every height up to the single top of each tree."""

    def __init__(self, nodes: DataFrame, children: int, levels: int):
        self.shape = children, levels
        self.page = F.floor(F.col("node") / children**levels).alias("page")
        self.heights = [nodes]
        while len(self.heights) == 1 or not self.heights[-1].where("size > 1").isEmpty():
            pages = self.heights[-1].select("tree", "size", "node", "digest").groupBy("tree", self.page)
            self.heights.append(materialize(pages.applyInArrow(_tops(*self.shape), NODES), "tree-tops"))

    @property
    def tops(self) -> DataFrame:
        return self.heights[-1].select("tree", "digest")

    def routes(self, above: DataFrame, lowest: int) -> DataFrame:
        """Each node's route to the root at a height, given the routes ``above`` of the trees' tops."""
        for nodes in self.heights[-2 : lowest - 1 if lowest else None : -1]:
            above = self.spread(nodes, above, _routes(*self.shape), ROUTES)
        return above

    def spread(self, nodes: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
        pages = above.withColumnRenamed("node", "page").groupBy("tree", "page")
        return nodes.groupBy("tree", self.page).cogroup(pages).applyInArrow(function, schema)


def prove_documents(
    docs: DataFrame, received: Column | None = None, fields: tuple[str, ...] = FIELDS, children: int = CHILDREN, levels: int = LEVELS
) -> DataFrame:
    """Hash ``docs`` into one root, and fold every document as ``received`` back into it.

    A leaf is the hash of the row's ``fields``, which include ``doc_id``, ``source`` and ``text``;
    other columns are ignored.  ``received`` is an expression for the text as it arrived
    elsewhere (default: unchanged).  Returns ``doc_id``, ``leaf``, the source's ``subroot``, the ``root``,
    ``proof`` (the digests of all siblings from the leaf to the root, 64 digits each),
    ``folded_root`` and ``verified``, which says whether the received document gives the same root.

    Leaves are in order of ``doc_id`` within a source, missing values first; rows that share an
    id are ordered by their leaves, and equal rows are leaves of their own.  Null values differ
    from empty ones.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def leaf(text: Column) -> Column:
        return F.sha2(F.concat(*[field(text if name == "text" else F.col(name)) for name in fields]), 256)

    leaves = docs.select(
        "doc_id", F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("source"),
        leaf(F.col("text")).alias("digest"), leaf(F.col("text") if received is None else received).alias("received"),
    )
    leaves = rank_in_order(materialize(leaves, "leaves"), ["named", "source", "doc_id", "digest"], "place")
    sources = materialize(leaves.groupBy("named", "source").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "sources")
    nodes = join_small(leaves, sources, ["named", "source"], "inner").withColumn("node", F.col("place") - F.col("tree"))
    by_source = Forest(nodes.select("tree", "size", "node", "digest", "doc_id", "received"), children, levels)

    subroots = materialize(rank_in_order(by_source.tops, ["tree"], "node"), "subroots")
    top = Forest(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), "node", "digest"), children, levels)
    nothing = F.array().cast("array<string>")
    routes = top.routes(top.tops.select("tree", F.lit(0).cast("long").alias("node"), nothing.alias("left"), nothing.alias("right")), 0)
    routes = routes.drop("tree").join(subroots.select("tree", "node"), "node").withColumn("node", F.lit(0).cast("long"))
    routes = materialize(by_source.routes(routes, 1), "routes")
    proofs = by_source.spread(by_source.heights[0], routes, _proofs(children, levels), "tree bigint, doc_id bigint, leaf string, proof string, folded_root string")
    root = top.tops.select(F.col("digest").alias("root"))
    ends = materialize(subroots.select("tree", F.col("digest").alias("subroot")).join(root, F.lit(True)), "subroots")
    return join_small(proofs, ends, "tree", "inner").select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
