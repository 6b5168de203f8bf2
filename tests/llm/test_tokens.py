"""Token ids: cached encoding equals whole-text encoding, and shards and sequences lose nothing."""

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from policybook.llm import tokens
from policybook.llm.packing import choose_cuts, pack_documents
from policybook.llm.tokens import PieceEncoder
from policybook.llm.wavelet import open_shard, pack_shard, read_token_shards, write_token_shards

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    "", None, "a", "  a  b ", "a \n b", "x\n\ny. Z, w", "foo,. bar", "<|endoftext|> hi. <|ENDOFTEXT|>", "it's  fine\t\t x", "\x1f a b",
    "Å é.", "日本語 テスト。", "a \n", "\n a", "... ,, x., y", "İstanbul Σας ΣΑΣ", "9,5 kg. 12. a1, b", " lead", "trail ", " \n", "a\r\n b", "x   y", "Word word. " * 400,
    "a \u00a0 \u00a0 b", "a\u00a0 b \u00a0", "a\n\u00a0\u00a0b", "a\u2003 \u3000 b", "a\x0b \x85 b",
    "TARİHİ, İ. iİ,", "\u095c, \u095c. \u0958\u095c,", "\u09dc. \u09dd, \u09df,", "\u0a33, \ufb1d.", "ǰ, é. Å,",
]


@pytest.fixture(params=FILES)
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def whole(tokenizer, texts):
    return [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def documents(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, ids string").repartition(3)


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    pieces = PieceEncoder(tokenizer, max_pieces=5)
    for _ in range(2):
        ids, bounds = pieces.encode(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole(tokenizer, TEXTS)


def test_forgetting_rare_pieces_changes_no_ids(tokenizer):
    pieces = PieceEncoder(tokenizer, max_pieces=30)
    texts = TEXTS * 3
    for i in range(0, len(texts), 4):
        ids, bounds = pieces.encode(pa.array(texts[i : i + 4], pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole(tokenizer, texts[i : i + 4])


def test_pieces_with_equal_hashes_are_told_apart(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "word_hashes", lambda words: np.zeros(len(words), np.uint64))
    pieces = PieceEncoder(tokenizer)
    for _ in range(2):
        ids, bounds = pieces.encode(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole(tokenizer, TEXTS)


def test_many_pieces_are_encoded_only_once(tokenizer, monkeypatch):
    letters = "abcdefghijklmnopqrst"
    texts = pa.array([" ".join(f"{a}{b}{c}{d}" for c in letters for d in letters) for a in letters for b in letters])
    pieces = PieceEncoder(tokenizer)
    ids, _ = pieces.encode(texts)
    monkeypatch.setattr(pieces, "_learn", None)
    assert (pieces.encode(texts)[0] == ids).all()


def test_random_texts_of_many_scripts(tokenizer):
    rng = np.random.default_rng(5)
    letters = "İIıiĞşÇé ǅß" + "".join(map(chr, [*range(0x905, 0x97F), *range(0x985, 0x9E4), *range(0x5D0, 0x5EB), *range(0xFB1D, 0xFB40)]))
    texts = ["".join(rng.choice(list(letters + "  .,,..  \n")) for _ in range(60)) for _ in range(300)]
    ids, bounds = PieceEncoder(tokenizer).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole(tokenizer, texts)


def test_wavelet_matrix_answers_like_the_plain_list():
    tokens = np.random.default_rng(1).integers(0, 300, 1999).astype(np.uint32)
    _, _, matrix = open_shard(pack_shard(pa.array([1]), np.array([0]), tokens))
    plain = tokens.tolist()
    assert matrix.tokens().tolist() == plain
    assert [matrix.access(i) for i in range(1999)] == plain
    for token in (*set(plain[:40]), 301, 5000):
        places = [i for i, t in enumerate(plain) if t == token]
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 500) == sum(p < 500 for p in places)
        assert [matrix.find(token, n) for n in range(len(places) + 1)] == [*places, -1]


def test_shards_hold_all_documents_in_order(spark, tokenizer):
    rows = read_token_shards(spark, write_token_shards(documents(spark, TEXTS), tokenizer, 2)).orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(rows, whole(tokenizer, TEXTS), strict=True)):
        ids = [*ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_shards_of_repeated_rows_and_a_very_long_text(spark, tokenizer):
    rows = [(1, "same words", 0)] * 25_000 + [(None, "no id", 0), (2, "long text, " * 300_000, 0)]
    found = read_token_shards(spark, write_token_shards(spark.createDataFrame(rows, "doc_id long, text string, number int"), tokenizer, 2))
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in found.select("start", "doc_id", "n_tokens").collect())
    same, none, long = (len(ids) + 1 for ids in whole(tokenizer, ["same words", "no id", rows[-1][1]]))
    assert found == [(0, None, none), *((none + i * same, 1, same) for i in range(25_000)), (none + 25_000 * same, 2, long)]


def test_packed_pieces_cover_every_token_once(spark, tokenizer):
    rows = pack_documents(documents(spark, TEXTS), tokenizer, 0, length=32).collect()
    for i, ids in enumerate(whole(tokenizer, TEXTS)):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        data = b"".join(bytes(p.ids) for p in pieces)
        assert list(struct.unpack(f"<{len(data) // 4}I", data)) == [*ids, 0]
        assert {p.doc_tokens for p in pieces} == {len(ids) + 1}
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for piece in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 32


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(2)
    for _ in range(50):
        at = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))]))
        penalty = rng.integers(0, 6, len(at))
        best = [0] + [10**9] * (len(at) - 1)
        for j in range(1, len(at)):
            best[j] = min(best[i] + 10 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 10)
        cuts = choose_cuts(at, penalty, 10).tolist()
        assert cuts[0] == 0 and cuts[-1] == at[-1]
        assert sum(10 - (b - a) + penalty[at.tolist().index(b)] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_empty_tables_give_no_rows(spark, tokenizer):
    none = documents(spark, ["x"]).where("false")
    assert read_token_shards(spark, write_token_shards(none, tokenizer, 2)).count() == 0
    assert pack_documents(none, tokenizer, 0).count() == 0
