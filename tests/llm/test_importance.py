"""Importance resampling against a plain computation of the same weights and draw."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from policybook.llm import importance
from policybook.llm.importance import draw_like_target

SCHEMA = "doc_id long, text string, n int, bucket string, weight string"


def features(text, longest):
    lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn_by_hand(docs, target, percent, least, longest, buckets, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for x in texts for f in features(x, longest)[1]) for texts in ([d[1] for d in docs], target))
    n, m = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n + buckets) / ((s[b] + 1) * (m + buckets))))
    rows = []
    for i, text, *_ in docs:
        words, own = features(text, longest)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    enough = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0], r[2], r[3]))
    for rank, row in enumerate(enough[: percent * len(enough) // 100]):
        row[5] = rank + 1
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("longest, head", [(1, 20_000), (2, 20_000), (2, 5)])
def test_draw_matches_plain_computation(spark, monkeypatch, longest, head):
    find = importance.find_head
    monkeypatch.setattr(importance, "find_head", lambda docs, buckets, longest: find(docs, buckets, longest, words=head))
    rng = random.Random(8)
    words = ["The", "cat", "Über", "uber", "x1", "don't", "semi;colon", "naïve", " ", "ÀB", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([5, 70])]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 40)), 1, "b", "w") for i in range(200)]
    docs += [(900, None, 1, "b", "w"), (901, "", 1, "b", "w"), (None, "no id here at all", 1, "b", "w"), docs[3], docs[3], (902, "long " * 500_000, 1, "b", "w")]
    target = [text(30) for _ in range(10)] + [None, ""]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(4)
    rows = draw_like_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, 4, longest, 500, 7).collect()
    assert sorted(map(tuple, rows), key=repr) == drawn_by_hand(docs, target, 30, 4, longest, 500, 7)


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([(i, "some words here", 1, "b", "w") for i in range(10)], SCHEMA)
    none = spark.createDataFrame([], "text string")
    assert draw_like_target(docs.where("false"), none).count() == 0
    assert draw_like_target(docs, none, percent=50, least_words=1).where("rank is not null").count() == 5
