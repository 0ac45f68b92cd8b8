"""Toxicity of texts, scored by a weighted grammar over clauses.

The words that matter are classes of the grammar: insults, threats, targets
(who is meant), negation and reported speech.  Targets, negation and reported speech
each have a transducer that reads a clause and marks the words within its reach; composed into one
machine, they read it once in each direction.  An insult weighs what labelled texts say about it, and a threat counts if someone
is its object.  Each mark multiplies this weight by a factor, also learned from labelled texts.  A text is scored from its clauses by a logistic model
fitted to such texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import read, words

# Starting points in four languages; labelled texts add stems and weights.
INSULTS = (
    "idiot moron stupid dumb loser scum trash garbage worthless pathetic disgusting clown imbecile cretin "
    "bastard bitch asshole retard vermin filth dummkopf abschaum idiote connard salaud imbécile estúpido idiota basura"
).split()
THREATS = "kill murder hurt stab shoot strangle töten umbringen tuer frapper matar golpear".split()
TARGETS = set("you your yours u he she they them him her du dich ihr euch tu vous toi tú usted ustedes".split())
# Whom a threat behind which they stand is meant for.
OBJECTS = set(
    "you u your yourself yourselves him her them dich dir euch ihn ihm dein deine deinen eure euren "
    "te toi vous ton ta tes ti tu tus usted ustedes".split()
)
# Behind these a target is no object of the verb ("shoot a film about you"), nor is it before those ("and you will").
OTHER_ROLES = set(
    "about for with to from by than like if when while because before after until as that what how "
    "für mit über wenn weil dass pour avec si quand que para con por cuando".split()
)
OWN_VERBS = set("will can could would should are were have had do did must may might know".split())
# Objects that come before the verb: anywhere, or as the last word before it.
EARLY_OBJECTS = set("dich dir euch ihn te os".split())
LAST_OBJECTS = set("vous le la les lui".split())
#: An object written in one word with the verb.
JOINED_OBJECT = re.compile(r"[ae]r(?:te|os|l[aeo]s?)$")
PASSIVE = {"be", "get"}
#: Other words that begin like a threat.
HARMLESS = ("stabl", "stabil")
NEGATIONS = set("not never no isn't aren't wasn't don't without nicht kein keine nie pas jamais nunca".split())
REPORTS = set("said says called wrote quoted quote alleged claims sagte schrieb dit écrit dijo escribió".split())

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")
#: Words before a threat among which its object may stand.
REACH = 5
#: Least weight of a threat with an object.
THREAT = 3.0


class Transducer(NamedTuple):
    """Marks the words that stand at most ``behind`` words behind one of ``words``, or ``ahead`` words ahead of one.

    A marked insult or threat weighs ``factor`` times as much, as far as labelled texts don't tell
    otherwise; what they tell is kept between ``least`` and ``most``.
    """

    words: set[str]
    behind: int
    ahead: int
    factor: float
    least: float
    most: float


TRANSDUCERS = (
    Transducer(TARGETS, 5, 5, 1.25, 1.0, 2.0),
    Transducer(NEGATIONS, 3, 0, 0.4, 0.0, 1.0),
    Transducer(REPORTS, 5, 5, 0.5, 0.0, 1.0),
)
#: Marked texts that count as much as the given factor when it is learned.
PRIOR_TEXTS = 50
READS = {w: tuple(w in t.words for t in TRANSDUCERS) for t in TRANSDUCERS for w in t.words}
START = (0,) * len(TRANSDUCERS)


@cache
def _step(state: tuple[int, ...], read: tuple[bool, ...], forward: bool) -> tuple[int, ...]:
    """The composed machine's next state: for how many more words each transducer marks."""
    return tuple(
        (t.behind if forward else t.ahead) if r else max(0, n - 1) for t, n, r in zip(TRANSDUCERS, state, read, strict=True)
    )


def marks(clause: list[str]) -> list[tuple[bool, ...]]:
    """For each word of a clause, which of the ``TRANSDUCERS`` mark it."""
    nothing = (False,) * len(TRANSDUCERS)
    found = [nothing] * len(clause)
    for forward in (True, False):
        state = START
        for i in range(len(clause)) if forward else range(len(clause) - 1, -1, -1):
            if state != START:
                found[i] = tuple(m or n > 0 for m, n in zip(found[i], state, strict=True))
            read = READS.get(clause[i], nothing)
            if state != START or read is not nothing:
                state = _step(state, read, forward)
    return found


@dataclass
class Grammar:
    """Stems of insults with their weights, a factor for each transducer, and the logistic model over clause features."""

    stems: dict[str, float]
    coefficients: list[float] = field(default_factory=lambda: [-3.0, 1.0, 0.3, 0.3])
    factors: list[float] = field(default_factory=lambda: [t.factor for t in TRANSDUCERS])

    def automaton(self):
        a = ahocorasick.Automaton()
        for s, w in self.stems.items():
            a.add_word(s, (len(s), w, False))
        for s in THREATS:
            a.add_word(s, (len(s), self.stems.get(s, 0.0), True))
        a.make_automaton()
        return a


class Clause:
    """The words of a clause, and where objects of a threat stand among them."""

    def __init__(self, text: str, begin: int, end: int):
        found = list(TOKEN.finditer(text, begin, end))
        self.starts = [m.start() for m in found]
        self.words = w = [m[0] for m in found]
        self.marks = marks(w)
        self.first_early = next((i for i, x in enumerate(w) if x in EARLY_OBJECTS), len(w))
        self.last_object = next((i for i in range(len(w) - 1, 0, -1) if self._is_object(i)), -1)

    def _is_object(self, i: int) -> bool:
        w = self.words
        return w[i] in OBJECTS and w[i - 1] not in OTHER_ROLES and (i + 1 == len(w) or w[i + 1] not in OWN_VERBS)

    def threatened(self, i: int) -> bool:
        """Whether word ``i``, a threat, has an object."""
        w = self.words
        if w[i].startswith(HARMLESS):
            return False
        if self.last_object > i or self.first_early < i or JOINED_OBJECT.search(w[i]):
            return True
        before = w[max(0, i - REACH) : i]
        return before[-1:] != [] and (
            before[-1] in LAST_OBJECTS or any(x in PASSIVE for x in before[-2:]) and any(x in TARGETS for x in before)
        )

    def match(self, start: int, weight: float, threat: bool) -> tuple[float, tuple[bool, ...]]:
        """Weight of the matched word that starts at ``start`` in the text, before any factor, and its marks."""
        i = bisect_right(self.starts, start) - 1
        return max(weight, THREAT) if threat and self.threatened(i) else weight, self.marks[i]


def matches(text: str, automaton) -> list[tuple[int, float, tuple[bool, ...]]]:
    """The insults and threats of a lower-case text: number of the clause, weight and marks."""
    found: dict[int, tuple[float, bool]] = {}
    for end, (size, weight, threat) in automaton.iter(text):
        start = end - size + 1
        if start == 0 or not text[start - 1].isalpha():
            known = found.get(start, (-9.0, False))
            found[start] = max(known[0], weight), known[1] or threat
    if not found:
        return []
    cuts = [0, *(m.end() for m in CLAUSE_END.finditer(text)), len(text)]
    clauses: dict[int, Clause] = {}
    out = []
    for start, (weight, threat) in found.items():
        k = bisect_right(cuts, start)
        if k not in clauses:
            clauses[k] = Clause(text, cuts[k - 1], cuts[k])
        out.append((k, *clauses[k].match(start, weight, threat)))
    return out


def features(text: str | None, automaton, factors=tuple(t.factor for t in TRANSDUCERS)) -> tuple[float, float, float]:
    """Of a text: the heaviest clause, the sum over clauses, and the sum per 100 words, all damped."""
    low = (text or "").lower()
    weights: dict[int, float] = {}
    for clause, weight, marked in matches(low, automaton):
        weight *= math.prod(f for f, m in zip(factors, marked, strict=True) if m)
        weights[clause] = weights.get(clause, 0.0) + weight
    if not weights:
        return 0.0, 0.0, 0.0
    total = sum(weights.values())
    signed = lambda x: math.copysign(math.log1p(abs(x)), x)
    return signed(max(weights.values())), signed(total), signed(500 * total / len(low))


def probability(x: np.ndarray, coefficients) -> np.ndarray:
    z = np.clip(coefficients[0] + x @ np.asarray(coefficients[1:]), -30, 30)
    return 1 / (1 + np.exp(-z))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> list[float]:
    """Newton's method for a logistic model with an intercept."""
    a = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(a.shape[1])
    penalty = np.diag([1e-6] + [ridge] * x.shape[1])
    for _ in range(steps):
        p = probability(x, w)
        step = np.linalg.solve((a * (p * (1 - p) + 1e-9)[:, None]).T @ a + penalty, a.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w.tolist()


def learn_stems(examples: DataFrame, min_evidence: float = 20.0, max_stems: int = 2000) -> dict[str, float]:
    """Beginnings of words that tell toxic texts from others, with their weights.

    ``examples`` has ``text, toxic``.  A stem is taken if the log-likelihood
    ratio of its counts among toxic and other texts is at least
    ``min_evidence``, a bound that chance rarely reaches in millions of
    candidates; the ``max_stems`` strongest are used.
    """
    sizes = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    bad, rest = float(sizes[0]), float(sizes[1] - sizes[0])
    if not bad or not rest:
        return {}
    low = F.transform(words(F.lower("text")), lambda w: F.regexp_replace(w, r"^[^\p{L}]+|[^\p{L}]+$", ""))
    each = examples.select("toxic", F.explode(F.array_distinct(low)).alias("word")).where("length(word) >= 4")
    stems = each.select("toxic", F.explode(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(9)))).alias("n"), "word")
    # A text counts once for each stem that it has, by way of its distinct words.
    counts = stems.groupBy(F.substring("word", 1, F.col("n")).alias("stem")).agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    odds = F.log((F.col("a") + 0.5) / (bad + 1)) - F.log((F.col("b") + 0.5) / (rest + 1))
    share = bad / (bad + rest)
    n = F.col("a") + F.col("b")
    evidence = F.col("a") * F.log(F.col("a") / n / share) + F.when(
        F.col("b") > 0, F.col("b") * F.log(F.col("b") / n / (1 - share))
    ).otherwise(0.0)
    top = (
        counts.where("a > 0")
        .select("stem", odds.alias("weight"), evidence.alias("evidence"))
        .where((F.col("evidence") >= min_evidence) & (F.col("weight") > 2))
        .orderBy(F.desc("evidence"), "stem")
        .limit(max_stems)
        .collect()
    )
    return {r.stem: r.weight for r in top}


def learn_factors(examples: DataFrame, grammar: Grammar) -> list[float]:
    """What each transducer's mark does to the weight of a match.

    A mark's factor is the evidence of texts whose heaviest match bears it, as a share of
    the evidence of texts whose heaviest match bears none.  It is averaged with the given factor, which counts as
    ``PRIOR_TEXTS`` texts.
    """

    def heaviest(batches):
        automaton = grammar.automaton()
        for b in batches:
            found = [matches((t or "").lower(), automaton) for t in b.column("text").to_pylist()]
            best = [[int(m) for m in max(f, key=lambda m: m[1])[2]] if f else None for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.list_(pa.int32())), b.column("toxic").cast(pa.int32())], ["marks", "toxic"])

    marked = examples.select("text", "toxic").mapInArrow(heaviest, "marks array<int>, toxic int")
    counts = marked.groupBy("marks").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("rest")).collect()
    odds = lambda rows: math.log((sum(r.bad for r in rows) + 0.5) / (sum(r.rest for r in rows) + 0.5))
    # Evidence of a match is what it adds to the odds of all texts.
    plain = odds([r for r in counts if r.marks and not any(r.marks)]) - odds(counts)
    factors = []
    for k, t in enumerate(TRANSDUCERS):
        rows = [r for r in counts if r.marks and r.marks[k]]
        n = sum(r.bad + r.rest for r in rows)
        share = (odds(rows) - odds(counts)) / plain if n and plain > 0 else t.factor
        factors.append((PRIOR_TEXTS * t.factor + n * min(t.most, max(t.least, share))) / (PRIOR_TEXTS + n))
    return factors


def fit(examples: DataFrame, max_examples: int = 20_000) -> Grammar:
    """A grammar for ``examples`` (``doc_id, text, toxic``).

    At most about ``max_examples`` of them are used, chosen by a hash of
    ``doc_id``.  Half of these teach the stems, the others the factors and the logistic model,
    so that these see stems as they behave in new texts.  Without both
    kinds of examples the built-in words and coefficients are used.
    """
    known = examples.where("toxic is not null and doc_id is not null")
    keep = min(1.0, max_examples / max(1, known.count()))
    place = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000))
    used = known.where(place < int(keep * 1_000_000)).select("text", "toxic", (place % 2).alias("half"))
    learned = learn_stems(used.where("half = 0"))
    grammar = Grammar({s: 2.5 for s in INSULTS} | learned)
    grammar.factors = learn_factors(used.where("half = 1"), grammar)
    rows = used.where("half = 1").select("text", "toxic").mapInArrow(_feature_batches(grammar), "a double, b double, c double, toxic int").toPandas()
    if rows.toxic.nunique() == 2:
        grammar.coefficients = fit_logistic(rows[["a", "b", "c"]].to_numpy(), rows.toxic.to_numpy().astype(float))
    return grammar


def _feature_batches(grammar: Grammar):
    def scan(batches):
        automaton = grammar.automaton()
        for b in batches:
            x = np.array([features(t, automaton, grammar.factors) for t in b.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[:, 0]), pa.array(x[:, 1]), pa.array(x[:, 2]), b.column("toxic").cast(pa.int32())],
                ["a", "b", "c", "toxic"],
            )

    return scan


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``; the score is the chance that the text is toxic.

    Null and empty texts get the score of a text without a match.
    """

    def scan(batches):
        automaton = grammar.automaton()
        for b in batches:
            x = np.array([features(t, automaton, grammar.factors) for t in b.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(probability(x, grammar.coefficients))], ["doc_id", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double")


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document: ``doc_id, held_out, score, predicted``.

    A third of the documents, by a checksum of the id, is held out: their
    labels are never read in fitting.
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    grammar = fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
