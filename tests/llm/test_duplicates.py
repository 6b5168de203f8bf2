"""Repeated windows, near documents, near vectors and repeated lines against brute force."""

import random

import numpy as np
import pytest
import xxhash

from policybook.llm.components import connected_components
from policybook.llm import shared
from policybook.llm.lines import remove_repeated_lines
from policybook.llm.shared import join_small, split_by_keys
from policybook.llm.simhash import simhash_groups
from policybook.llm.topk import top_k
from policybook.llm.vectors import near_vectors
from policybook.llm.windows import remove_repeated_windows
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, hash string, key int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)


def reach(nodes, linked):
    """The smallest node reachable from each."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    random.Random(3).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def cut_by_hand(texts, n):
    docs = [[w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w] for t in texts]
    starts = {}
    for d, words in enumerate(docs):
        for i in range(len(words) - n + 1):
            starts.setdefault(tuple(words[i : i + n]), []).append((d, i))
    gone = {(d, i + k) for at in starts.values() if len(at) > 1 for d, i in at for k in range(n)}
    return [(len(w), sum((d, i) in gone for i in range(len(w))), " ".join(x for i, x in enumerate(w) if (d, i) not in gone)) for d, w in enumerate(docs)]


def test_windows_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n\t", "x y z", "p q r s t", "p q r s t", "m m m m m m m m", "u v  w\nx y z long " + "w " * 9]
    rows = remove_repeated_windows(documents(spark, texts), 5).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in rows] == cut_by_hand(texts, 5)
    for r in rows:
        assert sum(s.end - s.first for s in r.removed) == r.n_removed


def test_windows_of_repeated_rows_and_a_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(400_000))
    rows = [(1, long), (None, " ".join(f"w{i}" for i in range(300, 350))), (None, "a b c"), (2, "p " * 40), (2, "p " * 40), (3, "q " * 35)]
    found = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 3, 0), (0, 50, 50), (1, 400_000, 50), (2, 40, 40), (2, 40, 40), (3, 35, 0)]


def simhash_by_hand(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    runs = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group_rows", [20_000, 7])
def test_simhash_matches_brute_force(spark, group_rows):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(300)}" for _ in range(150)] for _ in range(6)]
    texts = [None, "", "One", "one", "Two words", "É x y", "é x y"]
    for i in range(150):
        words = list(base[i % 6])
        for _ in range(rng.randrange(3)):
            words[rng.randrange(150)] = f"n{i}"
        texts.append(" ".join(words))
    codes = [simhash_by_hand(t, 3) for t in texts]
    expected = reach(range(len(texts)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    rows = simhash_groups(documents(spark, texts), 3, 3, group_rows).collect()
    assert {r.doc_id: r.code % (1 << 64) for r in rows} == dict(enumerate(codes))
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) / 2


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)


def made_vectors():
    """Groups of close vectors, some of them in two labels, and vectors that can't be compared."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(size=32) * (0.12 if i % 3 else 1.5)).tolist(), i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [float("inf"), 1.0], rows[0][1]]
    return rows + [(300 + i, v, 1) for i, v in enumerate(odd)] + [(400, rows[0][1], None)]


@pytest.mark.parametrize("group_rows", [4096, 5])
def test_near_vectors_match_brute_force(spark, group_rows):
    rows = made_vectors()
    good = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}
    label = {i: x for i, _, x in rows}
    near = {(a, b) for a in good for b in good if a != b and label[a] == label[b] and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.93}
    found = {r.vec_id: r for r in near_vectors(vectors(spark, rows), group_rows=group_rows).collect()}
    assert found.keys() == {r[0] for r in rows}
    links = {i: sum(a == i for a, _ in near) for i in found}
    assert all(r.n_links <= links[i] for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * len(near) > 1000
    expected = reach(list(found), lambda a, b: (a, b) in near)
    assert sum(found[i].component_id == expected[i] for i in found) >= 0.97 * len(found)
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


@pytest.mark.parametrize("block", [4096, 3])
def test_top_k_matches_brute_force(spark, block):
    rows = made_vectors() + [(500 + i, [0.5] * 32, 0) for i in range(30)]
    whole = {i: np.floor(np.pad(np.array(v, np.float32), (0, 32 - len(v))).astype(float) * 1024).astype(int) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:7]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    found = top_k(vectors(spark, rows), F.col("vec_id") % 50 == 0, k=7, query_block=block)
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_keeps_rows_whose_scores_lie_close_together(spark):
    scores = [*range(900_000, 908_000, 1000), 355_745, 355_595, 200_000]
    rows = [(0, [1000.0, 1.0], 1)] + [(i, [float(s // 1000), float(s % 1000)], 1) for i, s in enumerate(scores, 1)]
    found = top_k(vectors(spark, rows), F.col("vec_id") == 0, k=10, scale=1).orderBy("rank").collect()
    assert [r.score for r in found] == sorted(scores, reverse=True)[:10]


def test_top_k_with_fewer_rows_than_asked(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [-1.0], 1), (3, [0.5, 0.5], 1)]
    found = top_k(vectors(spark, rows), F.col("vec_id") == 0, k=5, scale=2).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 3, 6), (0, 2, 1, -4)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_match_brute_force(spark, edits):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(18, 40))).strip() + "." for _ in range(12)]

    def changed(line):
        line = list(line)
        for _ in range(rng.randrange(5)):
            i = rng.randrange(len(line))
            line[i : i + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        return "".join(line)

    texts = ["\n".join(changed(rng.choice(base)) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    texts += [None, "", "\n\n", "short", "short\n\nshort", "shors", texts[0]]
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            near = any(line == s or min(len(line), len(s)) >= 20 and distance(line, s) <= edits for s in seen)
            if line.strip() == "" or not near:
                kept.append(line)
            if line.strip():
                seen.append(line)
        expected.append(None if text is None else "\n".join(kept))
    docs = documents(spark, texts)
    found = remove_repeated_lines(docs, edits, 20)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(expected))


def test_blank_lines_stay_with_any_line_end(spark):
    texts = ["first one\r\n\r\nsecond one\r\n\t\r\n\u00a0\r\nthird", "third\r\n\r\n\r\nfourth\n \n \nsecond one", "a\n\n\nb"]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "\r\n\r\nfourth\n \n ", 2: texts[2]}


def test_lines_of_missing_and_repeated_ids(spark):
    rows = [(2, "one\ntwo"), (None, "two\nthree"), (None, "three\nfour"), (5, "four\nfive"), (5, "five\nsix"), (7, "x" * 3_000_000 + "\none")]
    found = sorted(r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    lines = [line for text in found for line in text.split("\n") if line]
    assert len(found) == 6 and sorted(lines) == sorted(["one", "two", "three", "four", "five", "six", "x" * 3_000_000])


def test_empty_tables_give_no_rows(spark):
    docs, none = documents(spark, ["x"]).where("false"), vectors(spark, made_vectors()).where("false")
    for empty in (remove_repeated_windows(docs), simhash_groups(docs), remove_repeated_lines(docs), near_vectors(none), top_k(none, F.col("vec_id") == 1)):
        assert empty.count() == 0


def test_rows_without_partner_are_set_apart_before_a_join(spark):
    left = spark.range(-20_000, 20_000).selectExpr("id AS key", "string(id) AS word").unionByName(spark.createDataFrame([(None, "none")], "key long, word string"))
    right = spark.range(-3, 40_000, 997).selectExpr("id AS key", "id * 2 AS twice")
    likely, alone = split_by_keys(left, right, ["key"])
    assert likely.join(right, "key").count() == left.join(right, "key").count() == 21
    assert likely.count() < 60 and likely.count() + alone.count() == left.count()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_tables_join_like_small_ones(spark, monkeypatch, how):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")], "key long, word string")
    right = spark.createDataFrame([(1, [7]), (5, [8]), (6, [9]), (None, [10])], "key long, drop array<int>")
    small = sorted(map(str, join_small(left, right, "key", how).collect()))
    monkeypatch.setattr(shared, "SMALL_ROWS", 0)
    assert sorted(map(str, join_small(left, right, "key", how).collect())) == small
