"""Repeated byte strings against brute force."""

import random

import pytest

from policybook.llm.suffixes import remove_repeated_strings

SCHEMA = "doc_id long, text string, block string, step int, `a.b` int"


def cut_by_hand(texts, n):
    docs, starts = [(t or "").encode() for t in texts], {}
    for d, data in enumerate(docs):
        for i in range(len(data) - n + 1):
            starts.setdefault(data[i : i + n], []).append((d, i))
    gone = [bytearray(len(d)) for d in docs]
    for at in starts.values():
        if len(at) > 1:
            for d, i in at:
                gone[d][i : i + n] = b"\1" * n
    return [
        (len(d), sum(g), sum(1 for i in range(len(g)) if g[i] and not (i and g[i - 1])), bytes(x for x, y in zip(d, g) if not y))
        for d, g in zip(docs, gone)
    ]


def made_texts(rng, n):
    """Random texts that share whole and partial passages, and odd ones."""
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(n - 5, 6 * n))) for _ in range(12)]
    texts = [None, "", "short", "a" * 300, "ab" * 100]
    for _ in range(80):
        text = "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, 150)))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.randint(0, len(passage) // 2)
            text += passage[start : start + rng.randint(5, len(passage))] + "".join(rng.choice("xyz") for _ in range(rng.randint(0, 40)))
        texts.append(text)
    return [*texts, texts[-1]]


@pytest.mark.parametrize("length, block_bytes", [(20, 2000), (60, 2000), (60, 10**8), (7, 5000)])
def test_strings_match_brute_force(spark, length, block_bytes):
    texts = made_texts(random.Random(length), max(length, 12))
    docs = spark.createDataFrame([(i, t, "b", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = remove_repeated_strings(docs, length, block_bytes).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in rows] == cut_by_hand(texts, length)
    assert all(sum(s.end - s.first for s in r.removed) == r.n_removed for r in rows)


def test_very_long_text_and_repeated_rows(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefghijklmnop \n") for _ in range(3_000_000))
    rows = [(1, long), (2, long[2_500_000:2_500_500] + "!"), (3, "x" * 10), (3, "x" * 10), (None, long[:400]), (None, None)]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_bytes", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [
        (0, 0, 0), (0, 400, 400), (1, 3_000_000, 900), (2, 501, 500), (3, 10, 0), (3, 10, 0)
    ]


def test_no_documents(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
