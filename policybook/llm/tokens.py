"""Fast encoding of many texts with a public tokenizer.

Byte-pair encoding works on one word at a time, and words repeat.  So texts are cut only
where the tokenizer itself always cuts, each different piece is encoded once, and the ids
of a text are gathered from its pieces.  The ids equal those of encoding whole texts.
"""

from __future__ import annotations

import ctypes
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARK = "\x1f"
GATHER = 200_000
#: Bytes of text whose pieces are held at once; one longer text is held alone.
TEXT_BYTES = 2_000_000
#: All that the tokenizer takes for white space; ``\s`` alone stands for ASCII here and leaves out non-breaking spaces.
SPACE = r"\s\x0b\x{85}\pZ"
#: White space around which a cut at a space would change what the tokenizer sees.
UNSAFE = rf"[{SPACE}] ([{SPACE}]|$)|\x1f"
#: Letters that the tokenizer's normaliser turns into a letter and a mark, which belongs to what follows the letter.
SPLIT_LETTERS = "".join(c for c in map(chr, range(128, 0x30000)) if c.isalpha() and unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] == "M")
_encoders: dict[str, "PieceEncoder"] = {}


def encoder(path: str) -> "PieceEncoder":
    """This process's encoder for a tokenizer file; later tasks of the same worker reuse its pieces."""
    if path not in _encoders:
        # A task has one core, and the tokenizer's own threads would each hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def text_groups(texts: pa.Array) -> list[tuple[int, int]]:
    """Neighbouring texts in groups of about ``TEXT_BYTES``: the first place and number of each group."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1).tolist(), len(texts)]
    return [(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]


def release_memory() -> None:
    """Give freed memory back to the system, which a worker process would otherwise hold while it waits for tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, from its bytes weighted by their places."""
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    size = np.diff(ends)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    weights = np.multiply.accumulate(np.full(size.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(ends[:-1] - ends[0], size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * weights[place], out=sums[1:])
    return np.diff(sums[ends - ends[0]])


class PieceEncoder:
    """Encodes texts by a tokenizer file of word pieces, either with word ends or with leading spaces."""

    def __init__(self, path: str, max_pieces: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            suffix = json.load(f)["model"].get("end_of_word_suffix")
        self.keeps_spaces = not suffix
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Ids that end a word, or, where spaces are kept, that begin one.
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for word, i in vocabulary.items():
            self.edge[i] = word.startswith("Ġ") if self.keeps_spaces else word.endswith(suffix)
        self.max_pieces = max_pieces
        self.known = pa.array([], pa.large_string())
        #: The hashes of all known pieces in ascending order, and the piece of each.
        self.hashes = np.zeros(0, np.uint64)
        self.hashed = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)
        self.first = np.zeros(0, np.int32)
        self.length = np.zeros(0, np.int32)
        self.uses = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep the half of the pieces that most groups of texts held."""
        kept = np.zeros(len(self.uses), bool)
        kept[np.argsort(-self.uses, kind="stable")[: self.max_pieces // 2]] = True
        self.known = self.known.filter(pa.array(kept))
        still = kept[self.hashed]
        self.hashes, self.hashed = self.hashes[still], (np.cumsum(kept, dtype=np.int32) - 1)[self.hashed[still]]
        old, self.length, self.uses = self.first[kept], self.length[kept], self.uses[kept] // 2
        self.first = np.cumsum(self.length, dtype=np.int32) - self.length
        self.pool = self.pool[np.repeat(old - self.first, self.length) + np.arange(self.length.sum(), dtype=np.int32)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin; the last entry is the total.  Null is empty."""
        parts = [self._encode_some(texts.slice(*group)) for group in text_groups(texts)]
        release_memory()
        starts = np.cumsum([0, *(bounds[-1] for _, bounds in parts)])
        bounds = [own[:-1] + start for (_, own), start in zip(parts, starts)]
        return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in parts)]), np.concatenate([*bounds, starts[-1:]])

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = None
        if self.keeps_spaces:
            whole = pc.match_substring_regex(texts, UNSAFE)
            whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        ids, offsets = self._gather(self._pieces(texts))
        if whole is None or not len(whole):
            return ids, offsets
        parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        for i in whole:
            parts[i] = self._encode_whole(texts[i].as_py())
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    def _pieces(self, texts: pa.Array) -> pa.Array:
        if self.keeps_spaces:
            texts = pc.replace_substring(texts, " ", MARK + " ")
            texts = pc.replace_substring_regex(texts, r"(\pL)([.,])([\s\x1f]|$)", MARK.join((r"\1", r"\2\3")))
            texts = pc.replace_substring_regex(texts, rf"([^{SPACE}\x1f])\n([^{SPACE}\x1f])", MARK.join((r"\1", r"\n", r"\2")).replace(r"\n", "\n"))
            return pc.split_pattern(texts, MARK)
        texts = pc.replace_substring(texts, "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        return pc.split_pattern(pc.replace_substring_regex(texts, rf"([^\PL{SPLIT_LETTERS}])([.,])( |$)", r"\1 \2\3"), " ")

    def _gather(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        coded = pieces.flatten().dictionary_encode()
        if len(self.known) > self.max_pieces:
            self._forget_rare()
        at = self._find(coded.dictionary)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            at[missing] = self._learn(coded.dictionary.take(pa.array(missing)))
        self.uses[at] += 1
        at = at[coded.indices.to_numpy(zero_copy_only=False)]
        length = self.length[at]
        ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        ids = np.empty(ends[-1], np.uint32)
        for i in range(0, len(at), GATHER):  # in steps that fit the processor's cache
            j = min(i + GATHER, len(at))
            source = np.repeat(self.first[at[i:j]] - (ends[i:j] - ends[i]).astype(np.int32), length[i:j])
            source += np.arange(len(source), dtype=np.int32)
            np.take(self.pool, source, out=ids[ends[i] : ends[j]])
        bounds = pieces.offsets.to_numpy(zero_copy_only=False)
        return ids, ends[bounds - bounds[0]]

    def _find(self, words: pa.Array) -> np.ndarray:
        """The number of each known piece, -1 for others.  Hashes only say where to look."""
        if not len(self.known):
            return np.full(len(words), -1)
        at = self.hashed[np.minimum(np.searchsorted(self.hashes, word_hashes(words)), len(self.hashes) - 1)]
        same = pc.equal(self.known.take(pa.array(at)), words).to_numpy(zero_copy_only=False)
        return np.where(same, at, -1).astype(np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode new pieces, store their ids and return their numbers."""
        plain = pc.match_substring_regex(words, r"^ \pL+$" if self.keeps_spaces else r"^\pL+$").to_numpy(zero_copy_only=False)
        length, order, found = np.zeros(len(words), np.int32), [], []
        together = np.flatnonzero(plain)
        for i in range(0, len(together), 500):
            group = together[i : i + 500]
            ids, own = self._encode_joined(words.take(pa.array(group)))
            if own is None:
                plain[group] = False
            else:
                length[group] = own
                order.append(group)
                found.append(ids)
        rest = np.flatnonzero(~plain)
        alone = []
        for i in range(0, len(rest), 1000):  # an encoding takes far more memory than its ids
            batch = self.tokenizer.encode_batch_fast(words.take(pa.array(rest[i : i + 1000])).to_pylist(), add_special_tokens=False)
            alone.extend(np.array(e.ids, np.uint32) for e in batch)
        length[rest] = [len(x) for x in alone]
        order = np.concatenate([*order, rest]).astype(np.int64)
        first = np.empty(len(words), np.int32)
        first[order] = len(self.pool) + np.cumsum(length[order]) - length[order]
        n = len(self.length)
        self.pool = np.concatenate([self.pool, *found, *alone])
        self.first, self.length = np.concatenate([self.first, first]), np.concatenate([self.length, length])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int32)])
        self.known = pa.concat_arrays([self.known, words])
        hashes = word_hashes(words)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.hashed = np.insert(self.hashes, at, hashes[order]), np.insert(self.hashed, at, n + order)
        return np.arange(n, n + len(words))

    def _encode_whole(self, text: str) -> np.ndarray:
        """The ids of one text; the batch call leaves out each token's place, which takes time and memory."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray | None]:
        """The ids of many plain words from one call and each word's number of ids, or None if they can't be told apart."""
        together = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        text = pc.binary_join(together, pa.scalar("" if self.keeps_spaces else " ", pa.large_string()))[0].as_py()
        ids = self._encode_whole(text)
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(words) or (self.keeps_spaces and edges[0] != 0):
            return ids, None
        return ids, np.diff(edges, append=len(ids)) if self.keeps_spaces else np.diff(edges, prepend=-1)


def as_binary(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The ids between neighbouring edges, each stretch as little-endian unsigned 32-bit integers."""
    data = [pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, *data])
