"""Rank documents for many query texts by their words, one group of words after the other.

The words of the queries are split among owners, rarest words first.  An owner holds
its words' postings: in which documents they occur, and how often.  The queries pass
through the owners in turn.  On the way, a bundle carries the scores that the documents
of one block have so far; each owner adds its words' contributions and hands the bundle on.

Scores only grow, so the k-th best score of a bundle is one that the final k-th best will
reach.  A document whose score cannot get there with all that later owners could add leaves
the bundle.  The ranking is exact all the same, and bundles stay small although frequent
words occur in nearly all documents.

Blocks hold a bounded number of documents, so the postings of the most frequent word
are spread over all blocks.
"""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, saved, utf8

# Bytes that belong to words: letters, digits and all of UTF-8 beyond ASCII.  A-Z become a-z.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
BLOCK = 20_000
BUNDLE = "block long, item int, row long, doc_id long, score long"


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text: runs of ASCII letters, digits and other characters."""
    return text.translate(WORD_BYTES).split()


class Postings:
    """Finds the queries' words in documents; every task numbers its documents."""

    def __init__(self, words):
        self.words = words
        self.row = None

    def __call__(self, part: list[tuple]) -> dict:
        if self.row is None:
            self.row = TaskContext.get().partitionId() << 40
        known = self.words.value
        out = {"row": [], "doc_id": [], "n": [], "words": [], "times": []}
        for doc_id, text in part:
            words = split_words(text)
            found = Counter(filter(known.__contains__, words))
            values = (self.row, doc_id, len(words), [known[w] for w in found], list(found.values()))
            for column, value in zip(out.values(), values):
                column.append(value)
            self.row += 1
        return out


def word_weight(n_docs: int, holding: int) -> int:
    """A word's weight: the rarer, the higher."""
    return int(1000 * log((2 * n_docs + 2) / (2 * holding + 1)))


def word_share(times: np.ndarray, n: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What occurring ``times`` times in a document of ``n`` words counts, below a million."""
    size = 10 + 90 * n * n_docs // n_words
    return 1_000_000_000 * times // (1000 * times + 8 * size)


def owned_postings(docs: DataFrame, owned: np.ndarray) -> DataFrame:
    """The postings of the words marked in ``owned``; documents without any are left out."""
    names = docs.columns

    def choose(batches):
        for batch in batches:
            words, times = batch["words"], batch["times"]
            mine = owned[words.flatten().to_numpy()]
            ends = np.append(0, np.cumsum(mine))[words.offsets.to_numpy() - words.offsets[0].as_py()]
            chosen = {n: pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), batch[n].flatten().filter(pa.array(mine)))
                for n in ("words", "times")}
            yield pa.RecordBatch.from_arrays([chosen.get(n, batch[n]) for n in names], names=names) \
                .filter(pa.array(np.diff(ends) > 0))

    return docs.mapInArrow(choose, docs.schema)


class Owner:
    """Adds the contributions of one owner's words to the scores that a bundle carries.

    ``items`` holds this owner's words of every query, and ``later`` the most that the
    owners to come can add to each.
    """

    def __init__(self, items: list[np.ndarray], later: np.ndarray, weights: np.ndarray,
                 n_docs: int, n_words: int, k: int):
        self.items, self.later, self.weights = items, later, weights
        self.n_docs, self.n_words, self.k = n_docs, n_words, k

    def _contributions(self, postings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, contribution) by word, and where each word's begin."""
        words = postings["words"].combine_chunks()
        at = np.repeat(np.arange(len(postings)), np.diff(words.offsets.to_numpy()))
        word = words.flatten().to_numpy()
        times = postings["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        added = self.weights[word] * word_share(
            times, postings["n"].to_numpy()[at], self.n_docs, self.n_words)
        order = np.argsort(word, kind="stable")
        return at[order], added[order], np.searchsorted(
            word[order], np.arange(len(self.weights) + 1))

    def step(self):
        """``add`` as a function of a cogroup."""
        return lambda key, bundle, postings: self.add(key[0].as_py(), bundle, postings)

    def add(self, block: int, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """The bundle of a block after this owner, without the documents that cannot win."""
        at, added, starts = self._contributions(postings)
        rows, first, place = np.unique(
            np.concatenate([postings["row"].to_numpy(), bundle["row"].to_numpy()]),
            return_index=True, return_inverse=True)
        ids = pa.concat_tables([postings.select(["doc_id"]), bundle.select(["doc_id"])])["doc_id"] \
            .take(pa.array(first)).combine_chunks()
        tie = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        at, carried = place[at], place[len(postings):]
        order = np.argsort(bundle["item"].to_numpy(), kind="stable")
        ends = np.searchsorted(bundle["item"].to_numpy()[order], np.arange(len(self.items) + 1))
        found = []
        for item, words in enumerate(self.items):
            mine = order[ends[item]:ends[item + 1]]
            score = np.zeros(len(rows), dtype=np.int64)
            score[carried[mine]] = bundle["score"].to_numpy()[mine]
            for w in words:
                score[at[starts[w]:starts[w + 1]]] += added[starts[w]:starts[w + 1]]
            kept = np.flatnonzero(score)
            if len(kept) > self.k:
                least = np.partition(score[kept], -self.k)[-self.k]
                kept = kept[score[kept] + self.later[item] >= least]
                if not self.later[item]:  # scores are final, and only ties are left to settle
                    kept = kept[np.lexsort((rows[kept], tie[kept], -score[kept]))[:self.k]]
            found.append((np.full(len(kept), item, dtype=np.int32), kept, score[kept]))
        item, kept, score = map(np.concatenate, zip(*found))
        return pa.table({"block": np.full(len(kept), block, dtype=np.int64), "item": item,
                         "row": rows[kept], "doc_id": ids.take(pa.array(kept)), "score": score})


def _search(docs: DataFrame, items: list[list[bytes]], k: int, owners: int) -> DataFrame:
    """``BUNDLE`` rows that hold the k best documents of each item, given by its words."""
    spark = docs.sparkSession
    names = {w: i for i, w in enumerate(sorted({w for words in items for w in words}))}
    words = [np.array([names[w] for w in item], dtype=np.int64) for item in items]
    finder = Postings(spark.sparkContext.broadcast(names))
    found = saved(map_rows(docs, finder, "row long, doc_id long, n long, words array<int>, "
                                         "times array<int>", text_at=1), "search")
    n_docs, n_words = found.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    blocks, n_words = max(1, -(-n_docs // BLOCK)), n_words or 1
    # Per query word: in how many documents it occurs, and the most that it counts in any.
    size = F.expr(f"10 + (90 * n * {n_docs}L) div {n_words}L")
    per_word = (found.select(size.alias("size"), F.explode(F.arrays_zip("words", "times")).alias("p"))
                .groupBy("p.words").agg(F.count(F.lit(1)), F.expr(
                    "max((1000000000L * p.times) div (1000L * p.times + 8 * size))")).collect())
    weights, most = np.zeros((2, len(names)), dtype=np.int64)
    for word, holding, share in per_word:
        weights[word] = word_weight(n_docs, holding)
        most[word] = weights[word] * share
    owner = np.empty(len(names), dtype=np.int64)
    owner[np.argsort(-weights, kind="stable")] = np.arange(len(names)) * owners // len(names)

    keyed = found.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    bundles = spark.createDataFrame([], BUNDLE)
    for stage in range(owners):
        work = Owner([w[owner[w] == stage] for w in words],
                     np.array([most[w[owner[w] > stage]].sum() for w in words]),
                     weights, n_docs, n_words, k)
        mine = owned_postings(keyed, owner == stage)
        bundles = saved(bundles.groupBy("block").cogroup(mine.groupBy("block"))
                        .applyInArrow(work.step(), BUNDLE), "search")
    return bundles


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, owners: int = 4,
                   doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   query: str = "text", words_at_once: int = 1_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every query text.

    Only documents that share a word with the query have a score.  Equal scores rank by
    doc_id, NULL last.  NULL texts have no words.  Rows are ranked each on their own, also
    when they repeat an id.  Queries with more than ``words_at_once`` words in
    all are searched in several passes over the documents.
    """
    texts = docs.select(F.col(doc_id).cast("long"), utf8(text))
    items = saved(queries.select(F.col(item_id).alias("item_id"), utf8(query).alias("text")), "search")
    volume = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + volume // (8 * words_at_once)
    parts = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    order = Window.partitionBy("number").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    ranked = None
    for n in range(passes):
        chosen = parts.filter(F.col("pass") == n).select("item_id", "text").collect()
        if not chosen:
            continue
        numbers = queries.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(chosen)],
            f"number int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = (_search(texts, [sorted(set(split_words(r["text"]))) for r in chosen], k, owners)
                .withColumnRenamed("item", "number").withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= k).join(numbers, "number")
                .select("item_id", "rank", "doc_id", "score"))
        ranked = best if ranked is None else ranked.unionByName(best)
    if ranked is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score"))
    return ranked
