"""Ranked search against scores computed document by document."""

import random
import re
from collections import Counter
from math import log

from tellerflow.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    total = [sum(c.values()) for _, c in counts]
    n_docs, n_words = sum(map(bool, total)), sum(total)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, query in queries:
        scores = []
        for (doc_id, found), n in zip(counts, total):
            m = 10 + 90 * n * n_docs // n_words
            score = sum(int(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * found[w] // (1000 * found[w] + 8 * m))
                        for w in set(terms(query)) if w in found)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 100)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7)) % 500}" for _ in range(20_000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 1, 5, 40, 300])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1].upper() + "-ÄÖ") for i in range(30)]  # equal scores
    docs += [(2000, None), (2001, "w1 " * 100_000), (2002, "ÄÖ äö")]
    queries = [(f"q{i}", " ".join(draw.choices(words, k=12))) for i in range(25)]
    queries += [("copy", docs[7][1]), ("umlaut", "ÄÖ"), ("none", None), ("unknown", "zzz")]
    got = search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(queries, "item_id string, text string"), k=10).collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, queries, 10)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (3, "one two", 2), (3, "one two", 2)],
                                 "doc_id long, text string, score int")
    queries = spark.createDataFrame([(1, "two three", 5), (None, "one", 5)],
                                    "item_id int, text string, rank int")
    got = search.rank_documents(docs, queries, words_at_once=1).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in got) == [
        (0, 1, 3), (0, 2, 3), (0, 3, None), (1, 1, 3), (1, 2, 3), (1, 3, None)]
    assert search.rank_documents(docs.limit(0), queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).count() == 0
