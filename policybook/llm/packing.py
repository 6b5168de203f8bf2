"""Packing documents, in their order, into training sequences of a fixed length.

Cuts are chosen by dynamic programming over document ends and sentence ends.  A cut costs
the padding of the sequence it closes plus a penalty if it splits a document.  The best
earlier cut within reach is the least of a sliding window, which a monotone queue holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from policybook.llm.shared import ship_package
from policybook.llm.tokens import PieceEncoder, as_binary, encoder, text_groups

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
#: Penalties, in padding tokens, for a cut inside a document: at a sentence's end, and elsewhere.
SENTENCE_CUT, INNER_CUT = 2, 16


def choose_cuts(at: np.ndarray, penalty: np.ndarray, length: int) -> np.ndarray:
    """The cheapest cuts among the positions ``at`` (first 0, last the end; no gap over ``length``).

    A sequence costs ``length`` less its tokens, and a cut its penalty.  So the cost up to a
    cut, plus its position, is that of the best earlier cut in reach, plus ``length`` and
    the penalty.  One earlier cut stays the best until it is out of reach.  All cuts up to there
    are settled together, and of these only the last of each penalty can be a best one later.
    """
    out_of_reach = np.searchsorted(at, at + length, "right").tolist()
    cheaper = np.full(len(at), -1)  # the last earlier cut with a smaller penalty
    for value in set(penalty.tolist()):
        before = np.maximum.accumulate(np.where(penalty < value, np.arange(len(at)), -1))
        cheaper[penalty == value] = before[penalty == value]
    cheaper, extra = cheaper.tolist(), (penalty + length).tolist()
    costs, queue, head, j = [0], [0], 0, 1
    best, ends = [], [1]
    while j < len(at):
        while out_of_reach[queue[head]] <= j:
            head += 1
        end = out_of_reach[queue[head]]
        best.append(queue[head])
        ends.append(end)
        useful = [end - 1]
        while cheaper[useful[-1]] >= j:
            useful.append(cheaper[useful[-1]])
        base = costs[head]
        least = base + extra[useful[-1]]
        while costs[-1] >= least:
            costs.pop()
            queue.pop()
        for i in reversed(useful):
            costs.append(base + extra[i])
            queue.append(i)
        j = end
    came = np.repeat(np.array(best, np.int64), np.diff(ends))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j - 1]
    return np.array([0, *reversed(cuts)], np.int64)


def candidate_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Where cuts may lie, with their penalties: document ends, sentence ends, and every ``step`` tokens of a long sentence."""
    penalty = np.full(doc_ends[-1] + 1, -1)
    penalty[0] = penalty[sentence_ends] = SENTENCE_CUT
    penalty[doc_ends] = 0
    at = np.flatnonzero(penalty >= 0)
    gaps = np.diff(at)
    long = np.flatnonzero(gaps > step)
    extra = (gaps[long] - 1) // step
    inner = np.repeat(at[long], extra) + step * (1 + np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra))
    penalty[inner] = INNER_CUT
    everywhere = np.flatnonzero(penalty >= 0)
    return everywhere, penalty[everywhere]


def sentence_end_ids(pieces: PieceEncoder) -> np.ndarray:
    """For each id, whether its text ends a sentence or a line."""
    vocabulary = pieces.tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for text, i in vocabulary.items():
        ends[i] = text.removesuffix("</w>").endswith((".", "!", "?", "Ċ"))
    return ends


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024) -> DataFrame:
    """Place every token of every document in a sequence of at most ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence,
    and ``ids`` as little-endian unsigned 32-bit integers.  Each text is followed by
    ``end_id``; a null or empty text is that id alone.  Rows keep the order in which a task
    reads them, so no shuffle is needed.  A task packs a few megabytes of text at a time, and a
    sequence never spans two such groups.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer)
        ends_sentence = sentence_end_ids(pieces)
        sequence = TaskContext.get().partitionId() << 36
        for batch in (whole.slice(*group) for whole in batches for group in text_groups(whole.column(1))):
            ids, bounds = pieces.encode(batch.column(1))
            sentence_ends = np.flatnonzero(ends_sentence[ids]) + 1
            sentence_ends += np.searchsorted(bounds[1:], sentence_ends, "left")  # end ids that come before
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            cuts = choose_cuts(*candidate_cuts(bounds[1:], sentence_ends, length), length)
            is_edge = np.zeros(len(ids) + 1, bool)
            is_edge[bounds] = is_edge[cuts] = True
            edges = np.flatnonzero(is_edge)
            begin, size = edges[:-1], np.diff(edges)
            doc = np.searchsorted(bounds, begin, "right") - 1
            window = np.searchsorted(cuts, begin, "right") - 1
            columns = {
                "doc_id": batch.column(0).cast(pa.int64()).take(pa.array(doc)), "start": begin - bounds[doc], "length": size,
                "doc_tokens": np.diff(bounds)[doc], "sequence_id": sequence + window, "offset": begin - cuts[window],
            }
            out = pa.record_batch(columns | {"ids": as_binary(ids, edges)})
            for i in range(0, len(out), 4000):
                yield out.slice(i, 4000)
            sequence += len(cuts) - 1

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
