"""Removal of lines that repeat an earlier line exactly or with few edits.

Lines within ``e`` edits agree on at least one of ``e + 1`` equal segments, at a place that
the difference in length bounds.  Segments are matched by hash, and only lines that share
one are compared, first by letter counts and then by an edit distance that stays within the
diagonals in reach.  Everything here is DataFrame expressions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.llm.shared import join_small
from policybook.session import materialize

#: Letters whose counts tell most lines apart before any edit distance is computed.
COMMON_LETTERS = "etaoinshrdlu"
#: Any character that is neither white space nor a control or formatting mark.
VISIBLE = r"[^\s\pZ\pC]"


def letter_counts(line: Column) -> Column:
    """How often a line holds each of some common letters; one edit changes two counts by one at most."""
    return F.array(*[F.length(line) - F.length(F.translate(line, letter, "")) for letter in COMMON_LETTERS])


def with_segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """One row for each of a line's ``key``s; the first ``edits + 1``, by ``number``, are its own segments.

    The others are hashes of every substring that may equal a segment of a line as long or shorter.
    The places of segments are columns of their own: one big expression would be too
    long for the JVM to compile.
    """
    parts, own, others = edits + 1, [], []
    lines = lines.withColumns({f"size_{shorter}": F.length("line") - shorter for shorter in range(edits + 1)})
    lines = lines.withColumns({f"edge_{d}_{i}": F.expr(f"int(size_{d} * {i} div {parts})") for d in range(edits + 1) for i in range(parts + 1)})
    for shorter in range(edits + 1):
        for i in range(1, parts + 1):
            start, end = F.col(f"edge_{shorter}_{i - 1}"), F.col(f"edge_{shorter}_{i}")
            first, last = max(1 - i, shorter - (parts - i)), min(i - 1, shorter + parts - i)
            for shift in range(first, last + 1):
                key = F.xxhash64(F.lit(i), f"size_{shorter}", F.substring("line", start + (shift + 1), end - start))
                (others if shorter or shift else own).append(key)
    return lines.select("hash", "place", "line", F.posexplode(F.array(*own, *others)).alias("number", "key"))


def remove_repeated_lines(docs: DataFrame, edits: int = 2, least_length: int = 20) -> DataFrame:
    """``docs`` with the same columns, its ``text`` without lines that repeat an earlier one.

    Lines are compared over the whole table in order of ``doc_id``, then place in the text.
    A line goes if an earlier line equals it, or, where both have ``least_length``
    characters or more, lies within ``edits`` edits of it.  Blank lines stay, also those that hold
    white space or the carriage return of a Windows line end; such a line end is no difference
    between lines.  A null text
    stays null, and a text whose lines all go becomes empty.  Rows without an id come last;
    rows that repeat an id and a text are treated alike.
    """
    ordered = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", F.xxhash64("text").alias("text_key"))
    lines = docs.select(ordered.alias("doc"), F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.col("line").rlike(VISIBLE))
    lines = lines.withColumn("line", F.rtrim("line", F.lit("\r"))).withColumn("hash", F.xxhash64("line")).withColumn("place", F.struct("doc", "pos"))
    repeated = lines.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    repeated = materialize(repeated, "repeated-lines")

    keyed = with_segment_keys(lines.where(F.length("line") >= least_length), edits)
    # Only keys that are some line's own segment and stand in another line, too, can bring two lines together.
    shared = keyed.groupBy("key").agg(F.min("hash").alias("one"), F.max("hash").alias("other"), F.min("number").alias("number"))
    shared = shared.where((F.col("one") != F.col("other")) & (F.col("number") <= edits)).select("key")
    shared = materialize(shared, "shared-segments")
    alike = join_small(keyed, shared, "key", "inner").groupBy("key", "hash").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    alike = materialize(alike.withColumn("letters", letter_counts(F.col("line"))), "similar-lines")
    later, earlier = alike.alias("later"), alike.alias("earlier")
    moved = [F.abs(F.col("later.letters")[i] - F.col("earlier.letters")[i]) for i in range(len(COMMON_LETTERS))]
    near = later.join(
        earlier,
        (F.col("later.key") == F.col("earlier.key")) & (F.col("later.place") > F.col("earlier.place"))
        & (F.abs(F.length("later.line") - F.length("earlier.line")) <= edits)
        & (sum(moved[1:], moved[0]) <= 2 * edits)
        & (F.levenshtein("later.line", "earlier.line", edits) >= 0),
        "left_semi",
    ).select("hash").distinct().withColumn("first", F.lit(None).cast(repeated.schema["first"].dataType))
    near = materialize(near, "near-lines")
    gone = materialize(repeated.join(near.select("hash"), "hash", "left_anti").unionByName(near), "lines-to-remove")

    drops = join_small(lines.select("hash", "place"), gone, "hash", "inner").where("first is null or place <> first")
    drops = materialize(drops.groupBy("place.doc").agg(F.collect_set("place.pos").alias("drop")), "drops")
    parts = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "drop")
    left = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = join_small(docs.select(row.alias("row"), F.xxhash64(ordered).alias("row_key")), drops.select(F.xxhash64("doc").alias("row_key"), "drop"), "row_key", "left")
    text = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(left)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
