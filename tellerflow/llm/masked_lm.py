"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it; a
document's score is the sum of the log-probabilities of its words.  Fluent
text of a kind that the corpus holds scores high, scrambled text low.

The vocabulary comes from counts over all documents.  Rare words share hashed
entries; within its entry a rare word has the probability that a model of
letter pairs, counted over all rare words, gives its spelling.  Strings of
random letters are therefore far less likely than rare words that look like words.

The network finds an entry by twelve yes-or-no decisions down a binary tree, so a
word costs 12 outputs instead of 4,096.

Training covers every word of every document.  In each round all tasks start
from the same weights, learn from their own documents, and the weights are
averaged by the number of words behind them.  Each batch is scored before the network
learns from it, which tells without further work when likelihood stops rising.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, saved, utf8

DEPTH = 12
WORDS = 1 << DEPTH
TAIL = 128  # entries shared by rare words
AROUND = (-2, -1, 1, 2)
WIDTH = 16
EDGE = WORDS  # stands for positions before and after the text
BLOCK, BATCH = 16_384, 4096


def _letter_pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of neighbouring bytes, edges of words included, and how many each word has."""
    letters = np.frombuffer(b"\0" + b"".join([w + b"\0" for w in words]), dtype=np.uint8)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    return letters[:-1].astype(np.uint16) << 8 | letters[1:], sizes


class Vocabulary:
    """Word numbers by falling frequency; rare words are hashed to the last ``TAIL``."""

    def __init__(self, frequent: list[bytes], pairs: np.ndarray):
        self.known = {w: i for i, w in enumerate(frequent)}
        table = pairs.reshape(256, 256) + 0.05
        self.pairs = np.log(table / table.sum(axis=1, keepdims=True)).ravel()

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word and log P(word | its entry), which is 0 for frequent words."""
        ids = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        spelling, rare = np.zeros(len(words)), ids < 0
        if rare.any():
            others = list(compress(words, rare.tolist()))
            hashes = np.fromiter(map(crc32, others), dtype=np.int64, count=len(others))
            ids[rare] = WORDS - TAIL + hashes % TAIL
            pairs, sizes = _letter_pairs(others)
            chance = np.add.reduceat(self.pairs[pairs], np.cumsum(sizes) - sizes)
            # Hashing gives each entry about the same share of all spellings.
            spelling[rare] = np.minimum(chance + np.log(TAIL), 0)
        return ids, spelling


def _count_pairs(part: list[tuple]) -> dict:
    pairs, sizes = _letter_pairs([w for w, _ in part])
    sums = np.bincount(pairs, np.repeat([n for _, n in part], sizes), 65_536)
    found = np.flatnonzero(sums)
    return {"pair": found, "n": sums[found].astype(np.int64)}


def build_vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """The ``WORDS - TAIL`` most frequent words of all documents, and how the others are spelt."""
    def count(part):
        found = Counter()
        for (raw,) in part:
            found.update(raw.lower().split())
        return {"word": list(found), "n": list(found.values())}

    counts = saved(map_rows(docs.select(utf8(text)), count, "word binary, n long", text_at=0)
                   .groupBy("word").agg(F.sum("n").alias("n")), "fluency")
    top = [bytes(r[0]) for r in counts.orderBy(F.desc("n"), "word").limit(WORDS - TAIL).collect()]
    frequent = docs.sparkSession.sparkContext.broadcast(frozenset(top))

    def rare(part):
        return _count_pairs([(w, n) for w, n in part if w not in frequent.value])

    pairs = np.zeros(65_536)
    for pair, n in (map_rows(counts, rare, "pair int, n long", text_at=0)
                    .groupBy("pair").agg(F.sum("n")).collect()):  # at most 65,536 pairs of bytes
        pairs[pair] = n
    return Vocabulary(top, pairs)


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, spelling): the word numbers of each text, two bytes each, and the sum for its rare words."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(part):
        texts = [raw.lower().split() for _, raw in part]
        ids, spelling = sent.value.encode(list(chain.from_iterable(texts)))
        ends = np.cumsum([len(t) for t in texts])
        total = np.append(0.0, np.cumsum(spelling))
        return {"doc_id": [r[0] for r in part],
                "ids": [x.tobytes() for x in np.split(ids.astype(np.uint16), ends[:-1])],
                "spelling": total[ends] - total[ends - [len(t) for t in texts]]}

    return saved(map_rows(docs.select(F.col("doc_id").cast("long"), utf8("text")), encode,
                          "doc_id long, ids binary, spelling double", text_at=1), "fluency")


# The tree is a top of ``HALF`` leaves with a tree of as many leaves below each.  For an entry,
# ``PATH`` has the six nodes passed in the top and the six below, and ``SIDE`` the way taken.
HALF = 1 << DEPTH // 2
_LEVELS = np.arange(DEPTH // 2)
_NODES = np.arange(HALF)[:, None] + HALF >> DEPTH // 2 - _LEVELS
_SIDES = 1 - 2 * (np.arange(HALF)[:, None] >> DEPTH // 2 - 1 - _LEVELS & 1).astype(np.float32)
_HIGH, _LOW = np.divmod(np.arange(WORDS), HALF)
PATH = np.hstack([_NODES[_HIGH], _NODES[_LOW]])
SIDE = np.hstack([_SIDES[_HIGH], _SIDES[_LOW]])
# The nodes of each lower tree, by their number in it; number 0 is not a node.
BELOW = np.zeros((HALF, HALF), dtype=np.int64)
BELOW[_HIGH[:, None], PATH[:, DEPTH // 2:]] = np.arange(WORDS)[:, None] + WORDS >> DEPTH // 2 - _LEVELS


class Network:
    """Context embeddings, one hidden layer, and a logistic decision at each node of the tree."""

    SHAPES = {"near": (len(AROUND), WORDS + 1, WIDTH), "nodes": (WORDS, WIDTH + 1)}

    def __init__(self, flat: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES.values()]
        if flat is None:
            flat = np.random.RandomState(5).normal(size=sum(sizes)) * 0.1
        self.flat, self.room = np.array(flat, dtype=np.float32), np.empty(0, np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])  # views: updates reach ``flat``
        self.near, self.nodes = (p.reshape(s) for p, s in zip(parts, self.SHAPES.values(), strict=True))

    def _forward(self, ids: np.ndarray, context: np.ndarray):
        """What the decisions for words in the order of their numbers come from.

        All nodes of the top, and of the tree below it that holds the word, are multiplied at
        once: that is faster than to fetch the twelve on the word's path.
        """
        total = self.near[0].take(context[0], axis=0)
        for k in range(1, len(AROUND)):
            total += self.near[k].take(context[k], axis=0)
        h = np.ones((len(ids), WIDTH + 1), dtype=np.float32)
        np.tanh(total, out=h[:, :WIDTH])
        size = HALF * len(ids)
        if len(self.room) < 2 * size:
            self.room = np.empty(2 * size, dtype=np.float32)
        room, below = self.room[:2 * size].reshape(2, len(ids), HALF), self.nodes[BELOW]
        ends = np.searchsorted(ids, np.arange(0, WORDS + 1, HALF))
        trees = [(below[n], slice(*ends[n:n + 2]), n) for n in np.flatnonzero(np.diff(ends))]
        np.matmul(h, self.nodes[:HALF].T, out=room[0])
        for nodes, part, _ in trees:
            np.matmul(h[part], nodes.T, out=room[1, part])
        at = PATH.take(ids, axis=0)
        at += np.arange(0, size, HALF)[:, None]
        at[:, DEPTH // 2:] += size
        side = SIDE.take(ids, axis=0)
        return h, room, trees, at, side, room.ravel().take(at) * side

    def log_chances(self, ids: np.ndarray, context: np.ndarray) -> np.ndarray:
        """log P(entry | both sides) for every word."""
        order, out = np.argsort(ids.astype(np.uint16), kind="stable"), np.empty(len(ids), dtype=np.float32)
        for part in (order[at:at + BATCH] for at in range(0, len(ids), BATCH)):
            margin = self._forward(ids[part], context[:, part])[-1]
            out[part] = (np.minimum(margin, 0) - np.log(1 + np.exp(-np.abs(margin)))).sum(axis=1)
        return out

    def learn(self, ids: np.ndarray, context: np.ndarray, rate: float) -> float:
        """One gradient step on a batch of words; returns their log-likelihood before it."""
        order = np.argsort(ids.astype(np.uint16), kind="stable")
        ids, context = ids[order], context[:, order]
        h, room, trees, at, side, margin = self._forward(ids, context)
        right = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        room[:] = 0
        room.ravel()[at] = side * (1 - right)
        back, sums = np.empty_like(h), np.zeros_like(self.nodes)
        lower = np.zeros((HALF, HALF, WIDTH + 1), dtype=np.float32)
        for nodes, part, n in trees:
            push = room[1, part]
            np.matmul(push, nodes, out=back[part])
            np.matmul(push.T, h[part], out=lower[n])
        back += room[0] @ self.nodes[:HALF]
        sums[BELOW] = lower
        sums[:HALF] = room[0].T @ h
        seen = [np.bincount(ids, minlength=WORDS)]
        while len(seen[0]) > 1:  # words below each node, level by level
            seen.insert(0, seen[0][::2] + seen[0][1::2])
        seen = np.concatenate([[0], *seen[:-1]])
        self.nodes += sums * (rate / np.maximum(16, seen)).astype(np.float32)[:, None]
        back = (back[:, :WIDTH] * (1 - h[:, :WIDTH] ** 2)).ravel()
        for near, around in zip(self.near, context, strict=True):
            sums = np.zeros(near.size, dtype=np.float32)
            np.add.at(sums, (around[:, None] * WIDTH + np.arange(WIDTH)).ravel(), back)
            seen = np.bincount(around, minlength=WORDS + 1)
            near += sums.reshape(near.shape) * (rate / np.maximum(8, seen)).astype(np.float32)[:, None]
        return float(np.log(right).sum())


def in_context(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words of some texts, and the words around each; texts don't see each other."""
    pad = np.full(2, EDGE, dtype=np.int32)
    joined = np.concatenate([x for t in texts for x in (pad, t)] + [pad])
    at = np.flatnonzero(joined != EDGE)
    return joined[at], np.stack([joined[at + k] for k in AROUND])


def train_round(texts: DataFrame, network: Network, rate: float = 0.5, trainers: int = 4096,
                ) -> tuple[Network, float, float]:
    """Weights averaged over tasks that each learn from all words of their ``encoded`` texts.

    Also returns the likelihood per word, before learning from it, in the first and
    in the second half of the tasks' batches.

    At most ``trainers`` tasks learn at a time, each from as many input splits
    as it takes.  Their weights meet in blocks, so no task holds more than a
    block's running sum.
    """
    sent = texts.sparkSession.sparkContext.broadcast(network.flat)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, steps, held, size = Network(sent.value), [], [], 0

        def step():
            nonlocal held, size
            ids, context = in_context(held)
            for at in range(0, len(ids), BATCH):
                part = ids[at:at + BATCH]
                steps.append((len(part), own.learn(part, context[:, at:at + BATCH], rate)))
            held, size = [], 0

        for batch in batches:
            for raw in batch.column(0):
                text = np.frombuffer(raw.as_py(), dtype=np.uint16)
                if len(text):
                    held.append(text)
                    size += len(text)
                    if size >= 5 * BATCH:
                        step()
        if size:
            step()
        if steps:
            blocks = range(0, len(own.flat), BLOCK)
            half = len(steps) // 2
            halves = [float(x) for part in (steps[:half], steps[half:])
                      for x in (sum(n for n, _ in part), sum(v for _, v in part))]
            yield pa.RecordBatch.from_arrays([
                pa.array([-1] + [at // BLOCK for at in blocks], pa.int32()),
                pa.array([sum(n for n, _ in steps)] * (len(blocks) + 1), pa.int64()),
                pa.array([np.array(halves).tobytes()]
                         + [own.flat[at:at + BLOCK].tobytes() for at in blocks])], LEARNED)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, n, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = sums.setdefault(block, [0, 0.0])
                held[0] += n
                if block < 0:  # likelihoods are summed, weights averaged
                    held[1] = held[1] + np.frombuffer(raw)
                else:
                    held[1] = held[1] + n * np.frombuffer(raw, dtype=np.float32).astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(sums), pa.int32()), pa.array([n for n, _ in sums.values()]),
                pa.array([x.tobytes() if block < 0 else (x / n).astype(np.float32).tobytes()
                          for block, (n, x) in sums.items()])], LEARNED)

    schema = "block int, n long, weights binary"
    learned = texts.select("ids").coalesce(trainers).mapInArrow(learn, schema)
    merged = (learned.repartition("block").sortWithinPartitions("block", "n", "weights")
              .mapInArrow(average, schema))
    blocks = {r[0]: bytes(r[2]) for r in merged.collect()}  # the size of one network
    if not blocks:
        return network, 0.0, 0.0
    n1, early, n2, late = np.frombuffer(blocks.pop(-1))
    flat = np.frombuffer(b"".join(blocks[k] for k in sorted(blocks)), dtype=np.float32)
    return Network(flat), early / n1 if n1 else -np.inf, late / n2


LEARNED = ["block", "n", "weights"]


def train(texts: DataFrame, least_gain: float = 0.05, rounds: int = 20) -> Network:
    """Rounds over all words until likelihood per word rises by less than ``least_gain``.

    The first round compares its two halves, later ones their second half with that of the
    round before.  ``rounds`` bounds them.
    """
    network, before = Network(), None
    for _ in range(rounds):
        network, early, late = train_round(texts, network)
        if late - (early if before is None else before) < least_gain:
            break
        before = late
    return network


def score_fluency(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of every row, after training on all rows.

    A text without words has likelihood 0 and no value per word.  An empty table gives no rows.
    """
    texts = encoded(docs, build_vocabulary(docs))
    sent = docs.sparkSession.sparkContext.broadcast(train(texts).flat)

    def score(part):
        words = [np.frombuffer(r[1], dtype=np.uint16) for r in part]
        chances = Network(sent.value).log_chances(*in_context(words)).astype(np.float64)
        n = np.array([len(w) for w in words])
        total, ends = np.append(0.0, np.cumsum(chances)), np.cumsum(n)
        sums = (total[ends] - total[ends - n] + [r[2] for r in part]).tolist()
        return {"doc_id": [r[0] for r in part], "n_words": n, "log_likelihood": sums,
                "per_word": [s / k if k else None for s, k in zip(sums, n.tolist(), strict=True)]}

    return map_rows(texts, score, "doc_id long, n_words long, log_likelihood double, per_word double",
                    text_at=1)
