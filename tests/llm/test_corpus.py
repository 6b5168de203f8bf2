"""Quotes, source weights, toxicity, and the pipeline over the small tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from policybook.llm.mixing import mix_sources, source_weights
from policybook.llm.quotes import link_quotes
from policybook.llm.toxicity import END, INSULT, NEGATION, REPORT, TARGET, THREAT, ToxicityModel, learn_toxicity, score_events


def test_replies_find_the_messages_they_quote(spark):
    # Made-up messages for this test.
    rows = [
        (1, "Shall we meet on Monday?\nI can bring the plans."),
        (2, "Monday is fine.\n> Shall we meet\n> on monday?\n> I can bring the plans."),
        (3, "Then Tuesday.\n> Monday is fine.\n> > I can bring the plans."),
        (4, "Lost parent.\n> never sent\n>> monday is   FINE."),
        (5, "> quote of nothing"), (6, None), (7, ""), (7, ""), (None, "no id"), (8, "Monday is fine."), (9, "Yes.\n> Monday is fine."),
    ]
    found = {r.message_id: r for r in link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 2, 5: None, 6: None, 7: None, 8: None, 9: 2}
    assert {i: (r.conversation_id, r.depth) for i, r in found.items()} == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 2), 5: (5, 0), 6: (6, 0), 7: (7, 0), 8: (8, 0), 9: (1, 2)
    }
    assert found[2].text == "Monday is fine." and found[5].text == ""


def test_shared_lines_do_not_decide_whom_a_reply_answers(spark):
    # Made-up messages for this test.
    signature = ["Kind regards from all of us at the office", "Weekdays from nine to five, closed on holidays"]
    text = lambda *lines: "\n".join(lines)
    rows = [
        (1, text("The plans are ready.", *signature)),
        (2, text("Thanks.", "> The plans are ready.")),
        (50, text("Yes, Tuesday.", *signature)),
        (51, text("Good.", "> Yes, Tuesday.", *(f"> {x}" for x in signature))),
        (52, text("Noted.", "> Yes, Tuesday.", f"> {signature[0]}")),
        (53, text("Thanks.", "> Yes, Tuesday.")),
        (54, text("Welcome.", "> Thanks.", "> > Yes, Tuesday.")),
        (55, text("Which office?", f"> {signature[0]}")),
    ]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: 1, 50: None, 51: 50, 52: 50, 53: 50, 54: 53, 55: 1}


def test_long_reply_chains_are_followed_to_the_start(spark):
    rows = [(i, f"message number {i}" + (f"\n> message number {i - 1}" if i else "")) for i in range(50)]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in found} == {(i, 0, i) for i in range(50)}


def documents(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else ("small" if i % 20 else None), 5) for i in range(2000)]
    rows += [(5000, None, "big", 5), (5001, "", "none", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix_pass int").repartition(5)


def test_weights_meet_their_targets(spark):
    sources = spark.createDataFrame([("a", 10_000), ("b", 1000), ("c", 100), ("d", 0)], "source string, tokens long")
    repeats = {r.source: r for r in source_weights(sources, max_repeats=3).collect()}
    assert [round(repeats[s].passes, 4) for s in "abc"] == [1.0, round(3**0.5, 4), 3.0]
    even = [r.weight for r in source_weights(sources, entropy=0.8).collect()]
    assert sum(even) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in even) / math.log(3) == pytest.approx(0.8, abs=1e-5)


def test_mixture_meets_budgets_and_loses_nothing(spark):
    docs = documents(spark)
    rows = mix_sources(docs, max_repeats=2.5).collect()
    drawn, words = Counter(), Counter()
    for r in rows:
        drawn[r.doc_id] += 1
        words[r.source] += len((r.text or "").split())
    own = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert len(drawn) == 2002 and max(drawn.values()) == 3
    assert max(words[s] / own[s] for s in (None, "small")) == pytest.approx(2.5, abs=0.02)
    assert words["big"] == sum(1 + i % 7 for i in range(2000) if i % 10)
    assert drawn[5000] == drawn[5001] == 1
    assert len({(r.doc_id, r.mix_pass) for r in rows}) == len(rows)
    assert mix_sources(docs.where("false"), entropy=0.5).count() == 0


def test_clauses_weigh_attacks():
    aimed = score_events([TARGET, INSULT], [0, 2.0])
    assert aimed == score_events([INSULT, TARGET], [2.0, 0]) > score_events([REPORT, TARGET, INSULT], [0, 0, 2.0]) > 0
    assert aimed > score_events([TARGET, NEGATION, INSULT], [0, 0, 2.0]) > 0
    assert score_events([INSULT], [2.0]) == score_events([TARGET, END, INSULT], [0, 0, 2.0]) == 0
    assert score_events([INSULT, END, INSULT], [2.0, 0, 2.0]) > 0 < score_events([INSULT, INSULT], [2.0, 2.0])
    assert score_events([THREAT], [2.0]) == score_events([TARGET, THREAT], [0, 2.0]) == 0 < score_events([THREAT, TARGET], [2.0, 0])


def test_scores_of_single_sentences(spark, data_root):
    # Made-up sentences for this test.
    texts = {
        "That was a stupid mistake on my part.": 0, "My old phone is worthless.": 0, "They kill time.": 0, "You are not an idiot.": 0, "": 0, None: 0,
        "You are an idiot.": 1, "We will hurt you.": 1, "Pathetic, you moron!": 1, "A calm word. " * 100_000 + "You are an idiot.": 1,
    }
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = spark.createDataFrame([(t, 1, 2) for t in [*texts, "You are an idiot."]], "text string, `a.b` int, score int")
    found = learn_toxicity(docs, labels, F.lit(True)).score(rows)
    assert sorted(found.columns) == ["a.b", "score", "text"]
    assert {r.text: int(r.score >= 0.3) for r in found.collect()} == texts and found.count() == len(texts) + 1


def test_toxicity_of_unseen_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = learn_toxicity(docs, labels, ~held).score(docs, ["doc_id"]).where(held).join(labels, "doc_id")
    right = {r.toxic: r.share for r in scores.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.9 and right[0] > 0.97


def test_toxicity_without_labels_or_texts(spark):
    # Made-up insults for this test.
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "You are a stupid idiot, a pathetic idiot!", 9), (4, "A fine day.", 9)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, F.lit(True))
    assert {r.doc_id for r in model.score(docs).where("score >= 0.3").collect()} == {3}
    assert ToxicityModel({}).score(docs.where("false")).count() == 0


def test_pipeline_packs_clean_documents(spark, small):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small)
    docs = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    every = spark.read.parquet(f"{small}/documents.parquet").count()
    assert 0.7 * every < len(docs) <= every
