"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become classes: insult, threat, target, negation, report, clause end.  Small
transducers each follow one thing through a clause: whether it is negated, whether it reports
what others said, whether its insults or threats are aimed at a person.  Only clauses that match
as an insult or a threat score, by the weights of their attack words.  These are a short list
plus patterns (words and word beginnings) learned from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from policybook.llm.shared import quoted, ship_package
from policybook.llm.tokens import release_memory, text_groups
from policybook.llm.windows import split_words
from policybook.session import materialize

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
#: Common words of each class in English, German, French and Spanish.
CLASS_WORDS = {
    INSULT: "idiot moron stupid scum loser pathetic worthless disgusting imbecile dumb dummkopf abschaum trottel imbécile ordure estúpido imbécil escoria",
    THREAT: "kill hurt destroy strangle töten umbringen verletzen tuer frapper matar golpear",
    TARGET: "you your yours you're he she they them du dich dir ihr euch tu toi vous te usted ustedes tú",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie pas jamais ne nunca jamás",
    REPORT: "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
LISTED_WEIGHT = 3.0
#: Lengths of the word beginnings that may be learned as patterns.
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class Transducer:
    """States from 0; ``moves`` gives the next state by (state, class) where it changes, ``factors`` an output by state."""

    factors: tuple[float, ...]
    moves: dict[tuple[int, int], int]

    def compose(self, other: "Transducer") -> "Transducer":
        """The transducer that runs both at once and multiplies their factors."""
        n = len(other.factors)
        moves = {}
        for (a, b), kind in product(product(range(len(self.factors)), range(n)), range(7)):
            after = self.moves.get((a, kind), a) * n + other.moves.get((b, kind), b)
            if after != a * n + b:
                moves[a * n + b, kind] = after
        return Transducer(tuple(x * y for x in self.factors for y in other.factors), moves)


#: An attack counts little if it is the first one after a negation,
NEGATED = Transducer((1.0, 0.2), {(0, NEGATION): 1, (1, END): 0, (1, INSULT): 0, (1, THREAT): 0})
#: and less if the clause reports what someone said.
REPORTED = Transducer((1.0, 0.3), {(0, REPORT): 1, (1, END): 0})
ATTACKS = NEGATED.compose(REPORTED)
#: A clause insults if it holds an insult and a person it is aimed at, in any order, or a second insult,
INSULTING = Transducer((0.0, 0.0, 0.0, 1.5), {(0, TARGET): 1, (0, INSULT): 2, (1, INSULT): 3, (2, TARGET): 3, (2, INSULT): 3})
#: and threatens if it names a person after a threat.
THREATENING = Transducer((0.0, 0.0, 1.5), {(0, THREAT): 1, (1, TARGET): 2})


def score_events(kinds: list[int], weights: list[float]) -> float:
    """The sum of all clause scores of one text, from its classed words in order.

    An insult in a clause that does not match counts only if an earlier clause held one, too:
    a single rude word aimed at nobody is no attack, but a text strewn with them is.
    """
    total, loose, attack, insult, threat = 0.0, False, 0, 0, 0
    insults = threats = 0.0
    for kind, weight in zip([*kinds, END], [*weights, 0.0]):
        if kind == INSULT:
            insults += weight * ATTACKS.factors[attack]
        elif kind == THREAT:
            threats += weight * ATTACKS.factors[attack]
        attack = ATTACKS.moves.get((attack, kind), attack)
        insult, threat = INSULTING.moves.get((insult, kind), insult), THREATENING.moves.get((threat, kind), threat)
        if kind == END:
            total += insults * (INSULTING.factors[insult] or loose) + threats * THREATENING.factors[threat]
            loose = loose or insults > 0
            insult, threat, insults, threats = 0, 0, 0.0, 0.0
    return total


class Lexicon:
    """Classes and weights of words, by whole words and by word beginnings."""

    def __init__(self, learned: dict[str, float]):
        self.words = {w: (kind, LISTED_WEIGHT) for kind, ws in CLASS_WORDS.items() for w in ws.split()}
        self.words |= {p: (INSULT, w) for p, w in learned.items() if not p.endswith("*")}
        self.beginnings = {p[:-1]: (INSULT, w) for p, w in learned.items() if p.endswith("*")}

    def look_up(self, word: str) -> tuple[int, float, bool]:
        """Class, weight, and whether the word ends its clause."""
        bare = word.strip("\"'()[]{}<>.,;:!?*#$%&_-»«“”„…").lower()
        kind, weight = self.words.get(bare, (OTHER, 0.0))
        if kind == OTHER:
            for n in BEGINNINGS:
                if len(bare) >= n and bare[:n] in self.beginnings:
                    kind, weight = self.beginnings[bare[:n]]
        return kind, weight, word.endswith((".", "!", "?", ";", ":"))


def _clause_totals(lexicon: Lexicon, keep: list[str]):
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(*group) for b in batches for group in text_groups(b.column("text"))):
            words, bounds = split_words(pa.chunked_array([batch.column("text")]))
            coded = words.dictionary_encode()
            found = [lexicon.look_up(w) for w in coded.dictionary.to_pylist()]
            at = coded.indices.to_numpy()
            kind = np.array([f[0] for f in found], np.int8)[at] if found else np.zeros(0, np.int8)
            weight = np.array([f[1] for f in found])[at] if found else np.zeros(0)
            ends = np.array([f[2] for f in found], bool)[at] if found else np.zeros(0, bool)
            attacks = np.concatenate([[0], np.cumsum((kind == INSULT) | (kind == THREAT))])
            total = np.zeros(batch.num_rows)
            for i in np.flatnonzero(np.diff(attacks[bounds])):  # texts without any attack word score 0
                a, b = bounds[i], bounds[i + 1]
                own = a + np.flatnonzero((kind[a:b] != OTHER) | ends[a:b])
                kinds, weights = [], []
                for k, w, e in zip(kind[own].tolist(), weight[own].tolist(), ends[own].tolist()):
                    if k != OTHER:
                        kinds.append(k)
                        weights.append(w)
                    if e:
                        kinds.append(END)
                        weights.append(0.0)
                total[i] = score_events(kinds, weights)
            del words, coded
            release_memory()
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(total)], names=[*keep, "score"])

    return totals


@dataclass(frozen=True)
class ToxicityModel:
    """Learned patterns with their weights, and the curve that turns a text's total into a score."""

    patterns: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0

    def score(self, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The columns ``keep`` of ``docs`` (all, if not given) and ``score``, from 0 to 1, for every whole text.

        Null and empty texts have no attacks, and repeated rows get equal scores.  A column of
        ``docs`` named ``score`` is replaced; all others may have any name.
        """
        ship_package(docs.sparkSession)
        docs = docs.drop("score")
        keep = docs.columns if keep is None else keep
        # Plain names for the way through Python, which takes a dot for a field of a struct.
        plain = [f"column_{i}" for i in range(len(keep))]
        schema = StructType([StructField(p, docs.schema[c].dataType) for p, c in zip(plain, keep)]).add("score", "double")
        columns = [c.alias(p) for c, p in zip(quoted(keep), plain)]
        totals = docs.select(*columns, "text").mapInArrow(_clause_totals(Lexicon(self.patterns), plain), schema).toDF(*keep, "score")
        return totals.withColumn("score", 1 / (1 + F.exp(-(F.log1p("score") * self.slope + self.offset))))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, max_documents: int = 6000, max_patterns: int = 5000, least_contexts: int = 3
) -> ToxicityModel:
    """Learn attack patterns and the score's curve from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``, and ``usable`` says which of its rows may be used;
    at most ``max_documents`` of them are, chosen by a hash.  The model keeps at most ``max_patterns``
    patterns, those with the most contexts.  A pattern is a word or word
    beginning that toxic texts use after at least ``least_contexts`` different words, so
    copies of one text count once, and clean texts hardly use.  Without usable labels only
    the listed words count.
    """
    chosen = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}']+"), lambda w: w != "")
    row = sample.select("toxic", words.alias("w")).where("size(w) > 0")
    row = row.select("toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.slice("w", 1, F.size("w") - 1)).alias("before"))).alias("at"))
    shapes = F.array("at.word", *[F.when(F.length("at.word") >= n, F.concat(F.substring("at.word", 1, n), F.lit("*"))) for n in BEGINNINGS])
    uses = row.select("toxic", F.xxhash64("at.before").alias("before"), F.explode(shapes).alias("pattern")).where("pattern is not null")
    toxic = uses.where("toxic = 1").distinct().groupBy("pattern").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= least_contexts)
    clean = uses.where("toxic = 0").groupBy("pattern").agg(F.count("*").alias("clean"))
    sizes = {r["toxic"]: r["n"] for r in row.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rate = (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)
    # Few contexts may be chance, so a pattern is weighed by the low end of what they suggest.
    sure = F.greatest(F.col("contexts") - 1.5 * F.sqrt("contexts"), F.lit(0.1))
    weight = F.ln(sure * rate / (F.coalesce("clean", F.lit(0)) + 0.5))
    found = toxic.join(clean, "pattern", "left").select("pattern", "contexts", weight.alias("weight")).where(weight > math.log(8))
    patterns = {r["pattern"]: min(r["weight"], 6.0) for r in found.orderBy(F.desc("contexts"), "pattern").limit(max_patterns).collect()}
    model = ToxicityModel(patterns, 1.0, 0.0)
    scored = model.score(sample, ["toxic"]).select(F.ln(F.col("score") / (1 - F.col("score"))), "toxic").collect()
    return ToxicityModel(patterns, *_fit_curve(np.array([r[0] for r in scored]), np.array([r[1] for r in scored], float)))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty."""
    if not 0 < y.sum() < len(y):
        return 1.0, -3.0
    design, fit = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        fit = fit + np.linalg.solve(hessian, design.T @ (y - p) - ridge * fit)
    return float(fit[0]), float(fit[1])
