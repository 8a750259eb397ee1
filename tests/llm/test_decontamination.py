"""Benchmark passages against a comparison of every window."""

import random
import re

from tellerflow.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def by_brute_force(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_report_equals_brute_force_in_one_block_and_in_many(spark):
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice(["ein", "Zwei", "été", "4", "x"]) + draw.choice([" ", ", ", "\n"])
                             for _ in range(n))
    items = [(i, text(draw.choice([2, 4, 5, 9]))) for i in range(12)] + [(12, None), (13, "--")]
    docs = [(i, text(draw.randint(0, 60))) for i in range(60)] + [(60, None), (61, items[3][1])]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (40, 200_000):
        found = d.find_benchmark_text(docs_df, bench, size=4, block_words=block).collect()
        got = {r.doc_id: (r.n_words, sum(e - s for s, e in r.hits), r["items"]) for r in found}
        assert got == {i: by_brute_force(t, items, 4) for i, t in docs}


def test_cut_removes_passages_and_keeps_clean_documents(spark):
    passage = " ".join(f"frage{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(1, "clean text here", 15, "a"), (2, f"before it, {passage}! " + "after " * 20, 9, None),
         (3, passage, 1, "b"), (4, None, None, "c"), (4, None, None, "c")],
        "doc_id long, text string, n_chars long, _row string")
    bench = spark.createDataFrame([(1, passage.upper()), (None, "x y")], "item_id long, text string")
    rows = d.cut_benchmark_text(docs, bench)
    assert rows.columns == docs.columns
    got = {r.doc_id: r for r in rows.collect()}
    assert set(got) == {1, 2, 4} and got[1].text == "clean text here" and got[1].n_chars == 15
    assert got[2].text == "before it, ! " + "after " * 20 and got[2].n_chars == len(got[2].text)
    assert rows.count() == 4
    assert d.cut_benchmark_text(docs, bench.limit(0)).count() == 5
    assert d.cut_benchmark_text(docs.limit(0), bench).count() == 0
