"""Linking messages to the ones they quote, to rebuild conversations without quotes.

Everything here is DataFrame expressions, joins and groupings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policybook.session import materialize

#: Quote marks at the start of a line, with or without blanks between them.
MARKS = r"^\s*(?:>\s?)+"


def _normal(text: Column) -> Column:
    """A passage in lower case with single blanks, so that re-wrapped quotes still match."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _lines(text: str) -> Column:
    """Each line's quote level and its text without quote marks."""
    marks = lambda line: F.regexp_extract(line, f"({MARKS})", 1)
    return F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n"),
        lambda line: F.struct(F.regexp_count(marks(line), F.lit(">")).alias("level"), F.regexp_replace(line, MARKS, "").alias("line")),
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out only once."""
    return F.transform(F.array(value), use)[0]


def _passages(lines: Column) -> Column:
    """Neighbouring lines of one level as one passage: its level, hash, length and lines.  Blank lines are left out."""

    def passage(part: Column) -> Column:
        lines = F.transform(part, lambda x: x["line"])
        return _with(F.array_join(lines, " "), lambda text: F.struct(
            part[0]["level"].alias("level"), F.xxhash64(text).alias("hash"), F.length(text).alias("size"), lines.alias("lines")
        ))

    def cut(full: Column) -> Column:
        first = F.transform(full, lambda x, i: F.when(~F.get(full, i - 1)["level"].eqNullSafe(x["level"]), i + 1))
        end = lambda at, i: F.coalesce(F.get(at, i + 1), F.size(full) + 1)
        return _with(F.filter(first, lambda i: i.isNotNull()), lambda at: F.transform(
            at, lambda a, i: _with(F.slice(full, a, end(at, i) - a), passage)
        ))

    normal = F.transform(lines, lambda x: F.struct(x["level"].alias("level"), _normal(x["line"]).alias("line")))
    return _with(F.filter(normal, lambda x: x["line"] != ""), cut)


def _keys(passages: Column) -> Column:
    """All that a passage can be found by: with the passage it answers (kind 0), alone (1), and by its lines (2)."""
    key = lambda p, kind, value, size: F.struct(p["level"].alias("level"), F.lit(kind).alias("kind"), value.alias("hash"), size.alias("size"))

    def of_one(every: Column, p: Column, i: Column) -> Column:
        after, before = F.get(every, i + 1), F.get(every, i - 1)
        answered = F.when(after["level"] > p["level"], after["hash"]).when(before["level"] > p["level"], before["hash"])
        both = F.when(answered.isNotNull(), F.xxhash64(p["hash"], answered))
        lines = F.filter(p["lines"], lambda _: F.size(p["lines"]) > 1)  # a single line is the passage itself
        return F.concat(
            F.array(key(p, 0, both, p["size"]), key(p, 1, p["hash"], p["size"])),
            F.transform(lines, lambda x: key(p, 2, F.xxhash64(x), F.length(x))),
        )

    return _with(passages, lambda every: F.flatten(F.transform(every, lambda p, i: of_one(every, p, i))))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Find each message's parent and conversation from what it quotes.

    ``messages`` holds ``message_id`` (later messages have larger ids) and ``text``.  Returns
    ``message_id``, ``conversation_id`` (its first message), ``parent_id`` (null for the
    first), ``depth`` (replies before it) and ``text`` without quotes; ordering a
    conversation by ``depth`` and ``message_id`` puts every reply after its parent.

    Each quoted passage is looked up whole, by the hash of its normalised text, among the own
    passages of earlier messages, and its single lines count only where no passage matches.
    What several earlier messages hold, such as a signature or a greeting, counts only if
    nothing that a single one holds matches; then the first counts.  A short answer that
    many gave is still told apart by the passage it answers, if that is quoted too.  The
    parent is the message with most characters quoted at the lowest level that has such a
    match, so a reply whose direct parent is missing joins the nearest earlier one.  A null or empty text quotes
    nothing.  Rows without an id are dropped, and repeated rows count once.
    """
    parsed = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    parsed = materialize(parsed.select("message_id", _lines("text").alias("lines")), "messages")
    every = parsed.select("message_id", F.explode(_keys(_passages(F.col("lines")))).alias("at")).select("message_id", "at.*").where("hash is not null")
    # Of all messages that hold a text, the first two tell whether it is one message's own at any time.
    place = F.dense_rank().over(Window.partitionBy("hash").orderBy("message_id"))
    holders = every.where("level = 0").select("hash", "message_id").withColumn("place", place).where("place <= 2")
    originals = holders.groupBy("hash").agg(F.min("message_id").alias("original"), F.max("message_id").alias("second"))
    quoted = every.where("level > 0").join(originals, "hash").where("original < message_id")
    shared = (F.col("second") > F.col("original")) & (F.col("second") < F.col("message_id"))
    amounts = quoted.groupBy("message_id", shared.alias("shared"), "level", "kind", "original").agg(F.sum("size").alias("size"))
    order = F.struct("shared", "level", (F.col("kind") == 2).alias("line"), (-F.col("size")).alias("less"), "kind", "original")
    parents = amounts.groupBy("message_id").agg(F.min(order).getField("original").alias("parent_id"))
    links = materialize(
        parsed.select("message_id").join(parents, "message_id", "left").select(
            "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").isNotNull().cast("int").alias("depth")
        ), "replies",
    )
    # Each round doubles the number of replies that a message has looked back over; those at a first message are done.
    done, going = links.where("depth = 0"), links.where("depth > 0")
    while not going.isEmpty():
        up = done.where("depth > 0").unionByName(going).select(F.col("message_id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        links = materialize(
            going.join(up, "root", "left").select(
                "message_id", "parent_id", F.coalesce("further", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNotNull().alias("moved"),
            ), "replies",
        )
        done, going = done.unionByName(links.where("not moved").drop("moved")), links.where("moved").drop("moved")
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"])
    texts = parsed.select("message_id", F.trim(F.array_join(own, "\n")).alias("text"))
    return done.withColumnRenamed("root", "conversation_id").join(texts, "message_id").select(
        "message_id", "conversation_id", "parent_id", "depth", "text"
    )
