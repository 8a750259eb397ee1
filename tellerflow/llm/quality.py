"""Score document quality from trusted good examples and unlabelled text.

Trusted examples exist for good text only; bad text is never listed whole.
So the classifier is learned from positive and unlabelled documents.  The
share of good text (the class prior) is estimated first, and the model then
minimises the non-negative unbiased risk: the risk of calling unlabelled text
bad, minus the part that good text adds to it, which must not fall below zero.

The inputs describe how a text is built and not what it says: shares of
character kinds and of their successions, and how words and lines repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, utf8

# Character kinds: 0 white space, 1 line break, 2 lower case, 3 upper case, 4 digit,
# 5 beyond ASCII, 6 sentence marks, 7 control; other marks have a kind each.
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"-"]
_KIND = np.array([1 if c == 10 else 0 if c in (9, 11, 12, 13, 32) else 7 if c < 32 or c == 127
                  else 5 if c > 127 else 2 if chr(c).islower() else 3 if chr(c).isupper()
                  else 4 if chr(c).isdigit() else 8 + _MARKS.index(c) if c in _MARKS else 6
                  for c in range(256)], dtype=np.uint8)
_COARSE = np.minimum(_KIND, 8)
SIZE = 8 + len(_MARKS) + 81 + 6


def features(text: bytes) -> np.ndarray:
    """``SIZE`` numbers for a text; all but the last zero when it is empty."""
    out = np.zeros(SIZE, dtype=np.float32)
    out[-1] = 1
    raw = np.frombuffer(text, dtype=np.uint8)
    words = text.split()
    if not words:
        return out
    n = 8 + len(_MARKS)
    out[:n] = np.bincount(_KIND[raw], minlength=n) / len(raw)
    kind = _COARSE[raw]
    pairs = np.bincount(kind[:-1] * np.uint8(9) + kind[1:], minlength=81)
    out[n:n + 81] = pairs / len(raw)
    out[:n + 81] = np.log1p(100 * out[:n + 81])
    lines = [x for x in text.split(b"\n") if x]
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    out[n + 81:] = (len(set(words)) / len(words), again / len(words), np.log(len(words)),
                    len(set(lines)) / len(lines), min(20, len(raw) / len(words)), 1)
    return out


class Model:
    """One hidden layer over standardised features; ``score`` gives chances in (0, 1)."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int, seed: int):
        draw = np.random.RandomState(seed)
        self.mean, self.scale = mean, scale
        self.w = [draw.normal(size=(len(mean), hidden)).astype(np.float32) / len(mean) ** 0.5,
                  np.zeros(hidden, np.float32),
                  draw.normal(size=hidden).astype(np.float32) / hidden ** 0.5,
                  np.zeros(1, np.float32)]

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5)

    def forward(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(z @ self.w[0] + self.w[1])
        return h, h @ self.w[2] + self.w[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.forward(self.inputs(x))[1])

    def gradient(self, z: np.ndarray, h: np.ndarray, by_logit: np.ndarray) -> list[np.ndarray]:
        back = by_logit[:, None] * self.w[2] * (1 - h * h)
        return [z.T @ back, back.sum(axis=0), h.T @ by_logit, by_logit.sum(keepdims=True)]


def _sigmoid(g: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(g, -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 300,
        hidden: int = 16, seed: int = 1) -> Model:
    """Minimise the non-negative risk with Adam over the whole sample at each step."""
    model = Model(mixed.mean(axis=0), mixed.std(axis=0) + 0.05, hidden, seed)
    p, u = model.inputs(good), model.inputs(mixed)
    m, v = [np.zeros_like(w) for w in model.w], [np.zeros_like(w) for w in model.w]
    for step in range(1, steps + 1):
        (hp, gp), (hu, gu) = model.forward(p), model.forward(u)
        # Logistic losses: log(1 + exp(-g)) for good, log(1 + exp(g)) for bad.
        bad_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        as_bad_p, as_bad_u = prior * _sigmoid(gp) / len(p), _sigmoid(gu) / len(u)
        if bad_risk >= 0:
            by_p, by_u = -prior * (1 - _sigmoid(gp)) / len(p) - as_bad_p, as_bad_u
        else:  # overfitted: step back until the risk is possible again
            by_p, by_u = as_bad_p, -as_bad_u
        grads = [a + b + 1e-4 * w for a, b, w in zip(
            model.gradient(p, hp, by_p), model.gradient(u, hu, by_u), model.w, strict=True)]
        for i, g in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            model.w[i] -= (0.02 * (m[i] / (1 - 0.9 ** step))
                           / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good text in ``mixed``, from scores that tell the two samples apart.

    Above any threshold the mixed sample holds at least the good text's share
    there, so the smallest ratio of the two tails bounds the prior from above.
    Three standard errors are taken off: with too high a prior no risk is left
    for bad text, and the model would call all of it good.
    """
    model = fit(good[::2], mixed[::2], 0.5, steps=150)
    p, u = np.sort(model.score(good[1::2])), np.sort(model.score(mixed[1::2]))
    cuts = np.quantile(p, np.linspace(0, 0.9, 91))
    tail_p = 1 - np.searchsorted(p, cuts) / len(p)
    tail_u = 1 - np.searchsorted(u, cuts) / len(u)
    ratio = tail_u / tail_p
    error = ratio * np.sqrt((1 - tail_p) / tail_p / len(p)
                            + (1 - tail_u) / np.maximum(tail_u, 1 / len(u)) / len(u))
    return float(np.clip((ratio - 3 * error)[np.argmin(ratio + 3 * error)], 0.05, 0.98))


def first_by_hash(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` ids, the same ones whatever the order or partitioning of the rows."""
    return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, sample: int = 15_000,
          unlabelled: int = 15_000) -> Model:
    """Learn from at most ``sample`` trusted good and ``unlabelled`` other documents.

    ``labels`` holds (doc_id, quality); only rows of quality 1 are read, and only
    where ``may_learn`` holds.  An id with several texts gives one of them.
    Without any row to learn from every text scores 0.5.
    """
    good = first_by_hash(labels.filter((F.col("quality") == 1) & may_learn), sample)
    other = first_by_hash(docs.filter(F.col("doc_id").isNotNull() & may_learn), unlabelled)
    chosen = good.withColumn("good", F.lit(True)).unionByName(other.withColumn("good", F.lit(False)))
    texts = docs.select("doc_id", utf8("text").alias("text")).join(
        F.broadcast(chosen), "doc_id")  # at most sample + unlabelled ids
    texts = texts.groupBy("doc_id", "good").agg(F.min("text").alias("text")).select("good", "text")
    rows = map_rows(texts, lambda part: {
        "good": [r[0] for r in part], "x": [features(r[1]).tobytes() for r in part]},
        "good boolean, x binary", text_at=1).orderBy("x").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float32).reshape(-1, SIZE)
    good, mixed = x[rows["good"].to_numpy(bool)], x[~rows["good"].to_numpy(bool)]
    if len(good) < 2 or len(mixed) < 2:
        empty = Model(np.zeros(SIZE, np.float32), np.ones(SIZE, np.float32), 1, 0)
        empty.w = [w * 0 for w in empty.w]
        return empty
    order = np.random.RandomState(0)
    good, mixed = good[order.permutation(len(good))], mixed[order.permutation(len(mixed))]
    return fit(good, mixed, class_prior(good, mixed))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row; NULL and empty texts are scored as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs.select(F.col("doc_id").cast("long"), utf8("text")), lambda part: {
        "doc_id": [r[0] for r in part],
        "score": sent.value.score(np.stack([features(r[1]) for r in part])).astype(float)},
        "doc_id long, score double", text_at=1)


def fold(parts: int) -> Column:
    """The part of a fixed split that a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted): a fifth of the ids is held out of learning."""
    model = train(docs, labels, fold(5) != 0)
    return score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with their columns unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, fold(5) != 0))
    row = F.struct(*[F.col(f"`{n}`") for n in docs.columns])

    def good(part):
        scores = sent.value.score(np.stack([features(r[1]) for r in part]))
        return {"_row": [r[0] for r, s in zip(part, scores, strict=True) if s >= least]}

    kept = map_rows(docs.select(row.alias("_row"), utf8("text")), good,
                    f"_row {docs.schema.simpleString()}", text_at=1)
    return kept.select(*[F.col(f"_row.`{n}`").alias(n) for n in docs.columns])
