"""Score toxicity with a weighted grammar over clauses.

The lexicon turns words into symbols: insults with learned weights, threats,
people addressed, negations and words that report speech.  The composed
transducers of ``clause_grammar`` read a clause's symbols and give its one
match: an insult counts more when it has a target, and negated or reported
ones are kept apart, since they are often no attack.  A document's score
combines its matches by kind, their peak and their density.

The insults are learned from labelled documents as words and word stems, so
inflected forms count too.  Terms are taken one by one, each for the toxic
documents that no earlier term explains, which leaves out words that merely
occur beside an insult.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.clause_grammar import CLAUSE, KINDS
from tellerflow.llm.quality import first_by_hash, fold
from tellerflow.llm.texts import map_rows, saved

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
STEMS = range(4, 9)
OTHER, ATTACKS = ("other", 0.0), {"insult", "threat"}

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your youre du dich dir ihr euch sie tu toi te vous tú ti usted ustedes vosotros".split()
NEGATIONS = "not never isnt arent nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = ("said says wrote claimed quoted called sagte schrieb nannte dit écrit "
           "déclaré dijo escribió llamó").split()
THREATS = ("kill murder hurt stab strangle töten umbringen erschießen tuer frapper égorger "
           "matar golpear apuñalar").split()


def tokens_of(text: str) -> list[str]:
    """Lower-case words and clause ends; "aren't" and its like give a "not" of their own."""
    text = text.lower()
    if "n't" in text or "n\u2019t" in text:
        text = text.replace("n't", " not").replace("n\u2019t", " not")
    return TOKEN.findall(text)


class Grammar:
    """Word symbols for one lexicon of insults, and the features that clauses give."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.symbols: dict[str, tuple[str, float]] = {}

    def _symbol(self, word: str) -> tuple[str, float]:
        forms = [word] + [word[:n] + "*" for n in STEMS if n < len(word)]
        weight = max((self.insults.get(f, 0.0) for f in forms), default=0.0)
        if weight:
            return "insult", weight
        for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                            ("report", REPORTS), ("end", ".!?;\n")):
            if word in words:
                return kind, 4.0
        return OTHER

    def features(self, text: str) -> list[float]:
        """What the score combines: matches by kind, peak, density, length and a constant."""
        tokens = tokens_of(text)
        known = self.symbols
        if len(known) > 300_000:
            known.clear()
        for t in set(tokens).difference(known):
            known[t] = self._symbol(t)
        symbols = [known[t] for t in tokens]
        sums, peak = dict.fromkeys(KINDS, 0.0), 0.0
        attacks = [i for i, s in enumerate(symbols) if s[0] in ATTACKS]
        ends = [i for i, s in enumerate(symbols) if s[0] == "end"] if attacks else []
        at = 0  # the first attack not yet read
        while at < len(attacks):
            k = bisect_left(ends, attacks[at])
            start, end = ends[k - 1] + 1 if k else 0, ends[k] if k < len(ends) else len(symbols)
            weight, kind = CLAUSE.best(symbols[start:end])
            if kind:
                sums[kind] += weight
                peak = max(peak, weight)
            at = bisect_left(attacks, end, at)
        total = sum(sums.values())
        return [*(log1p(sums[k]) for k in KINDS), peak, log1p(100 * total / (len(tokens) + 20)),
                log1p(len(tokens)) / 10, 1.0]


# Where learning starts from, in the order of the features.
PRIOR = np.array([0.8, 1.0, 0.3, 0.3, 1.0, 0.3, 0.5, 0.0, -3.0])


def fit_weights(x: np.ndarray, y: np.ndarray, pull: float = 2.0) -> np.ndarray:
    """Logistic regression by Newton steps, pulled towards ``PRIOR``."""
    w = PRIOR.copy()
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w


def _terms(text: str) -> set[str]:
    words = {w for w in tokens_of(text) if w not in ".!?;\n"}
    return words | {w[:n] + "*" for w in words for n in STEMS if n < len(w)}


def _term_counts(part: list[tuple]) -> dict:
    counts = Counter(), Counter()
    for toxic, text in part:
        counts[toxic].update(_terms(text))
    terms = list(counts[1].keys() | counts[0].keys())
    return {"term": terms, "toxic": [counts[1][t] for t in terms],
            "clean": [counts[0][t] for t in terms]}


def learn_insults(sample: DataFrame, least: int = 3) -> dict[str, float]:
    """Terms that mark toxic documents of ``sample`` (toxic, text), with their log odds."""
    sizes = dict(sample.groupBy("toxic").count().collect())
    counts = (map_rows(sample, _term_counts, "term string, toxic long, clean long", text_at=1)
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    odds = (F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1))
            - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    # The sample is bounded, and so is what it can hold of such terms.
    strong = {r[0]: (r[1], r[2]) for r in counts.filter(F.col("toxic") >= least)
              .select("term", odds.alias("odds"), (odds - 2 * error).alias("low"))
              .filter("low > 0.5").collect()}
    sent = sample.sparkSession.sparkContext.broadcast(set(strong))
    held = map_rows(sample.filter("toxic = 1"), lambda part: {
        "terms": [sorted(_terms(r[1]) & sent.value) for r in part]}, "terms array<string>",
        text_at=1).collect()
    open_, insults = [set(r[0]) for r in held], {}
    while True:
        counts = Counter(t for terms in open_ for t in terms)
        best = max(counts, key=lambda t: (counts[t] * strong[t][1] ** 2, len(t), t), default=None)
        if best is None or counts[best] < least:
            return insults
        insults[best] = strong[best][0]
        open_ = [terms for terms in open_ if best not in terms]


def train(docs: DataFrame, labels: DataFrame, may_learn: Column,
          sample: int = 15_000) -> tuple[Grammar, np.ndarray]:
    """Learn insults and weights from at most ``sample`` labelled documents.

    ``labels`` holds (doc_id, toxic); rows where ``may_learn`` fails are not
    read.  Copies of a text count once, and an id with several texts gives one of
    them.  Without labels the prior weights stay.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & may_learn)
    chosen = first_by_hash(usable, sample).join(usable.select("doc_id", "toxic"), "doc_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id")  # at most ``sample`` ids
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    known = saved(texts.groupBy(F.xxhash64("text")).agg(
        F.max("toxic").alias("toxic"), F.first("text").alias("text")).select("toxic", "text"),
        "toxicity")
    grammar = Grammar(learn_insults(known))
    sent = docs.sparkSession.sparkContext.broadcast(grammar)
    rows = map_rows(known, lambda part: {
        "y": [r[0] for r in part], "x": [sent.value.features(r[1]) for r in part]},
        "y int, x array<double>", text_at=1).orderBy("y", "x").collect()
    x = np.array([r[1] for r in rows]).reshape(-1, len(PRIOR))
    return grammar, fit_weights(x, np.array([r[0] for r in rows], dtype=float))


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted): a third of the ids is held out of learning.

    NULL and empty texts are scored as texts without a match.  Every row gives one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, fold(3) != 1))

    def score(part):
        grammar, weights = sent.value
        x = np.array([grammar.features(r[1]) for r in part])
        return {"doc_id": [r[0] for r in part],
                "score": 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))}

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_rows(rows, score, "doc_id long, score double", text_at=1).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))
