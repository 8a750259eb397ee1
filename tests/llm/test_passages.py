"""Repeated passages against plain enumerations.  All texts are made up."""

import random

import numpy as np

from tellerflow.llm import passages


def fresh(draw, n):
    return [f"w{draw.getrandbits(40)}" for _ in range(n)]


def test_every_subsequence_lies_in_the_window_of_its_smallest_value():
    draw = random.Random(1)
    for size, kinds in ((0, 9), (5, 9), (60, 4), (60, 1), (90, 1000), (400, 1)):
        values = np.array([draw.randrange(kinds) << 40 for _ in range(size)], dtype=np.uint64)
        low, high = np.array([0, size // 3]), np.array([size // 3, size])
        windows = list(zip(*passages.compact_windows(values, low, high, 6)))
        for a, b in zip(low, high):
            for x in range(a, b):
                for y in range(x + 6, min(b, x + 90) + 1):
                    centre = x + int(values[x:y].argmin())
                    assert [c for s, c, e in windows if s <= x <= c < y <= e] == [centre]


def test_exact_passage_is_found_among_many_quotes_of_its_parts(spark):
    draw = random.Random(2)
    docs, found = [], set()
    for trial in range(6):
        shared, first = fresh(draw, 60), 100 * trial
        docs += [(first + i, fresh(draw, 30) + shared + fresh(draw, 30)) for i in (90, 91)]
        found |= {first + 90, first + 91}
        for i in range(40):  # too short to be passages themselves
            at = draw.randrange(19)
            docs.append((first + i, fresh(draw, 40) + shared[at:at + 42] + fresh(draw, 40)))
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in docs], "doc_id long, text string")
    rows = passages.repeated_passages(df).collect()
    pairs = {r.doc_id: r.group_id for r in rows}
    assert found <= set(pairs) and all(pairs[i] <= i // 100 * 100 + 90 for i in found)
    assert all([tuple(p) for p in r.passages] == [(30, 90)] for r in rows if r.doc_id in found)


def test_recall_of_edited_passages(spark):
    draw, docs = random.Random(3), []
    for i in range(300):  # two to four changed words in 100 to 160
        shared = fresh(draw, draw.randint(100, 160))
        edited = list(shared)
        for at in draw.sample(range(len(shared)), draw.randint(2, 4)):
            edited[at] = fresh(draw, 1)[0]
        docs += [fresh(draw, 20) + shared, edited + fresh(draw, 25)]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)],
                               "doc_id long, text string")
    one_by_one = set()
    for i in range(0, len(docs), 2):
        a, b = (passages.shingles(" ".join(d).encode()) for d in docs[i:i + 2])
        shared = np.flatnonzero(np.isin(a, b)).tolist()
        if shared and passages.alike_passages(a, b, shared, 46, 0.8):
            one_by_one |= {i, i + 1}
    got = {r.doc_id for r in passages.repeated_passages(df).collect()}
    assert got <= one_by_one and len(got) >= 0.95 * len(one_by_one) > 500


def test_edited_copies_are_found_behind_texts_that_quote_parts(spark):
    draw, docs = random.Random(4), []
    for trial in range(30):
        shared = fresh(draw, 60)
        docs += [fresh(draw, 20) + shared, shared[:30] + fresh(draw, 1) + shared[31:] + fresh(draw, 20)]
    for i in range(0, 60, 2):
        for at in range(34):  # too short to be passages themselves
            docs.append(fresh(draw, 30) + docs[i][20 + at % 17:64 + at % 17] + fresh(draw, 30))
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in passages.repeated_passages(df).collect()}
    assert set(groups) <= set(range(60))
    assert sum(groups.get(i + 1) == i for i in range(0, 60, 2)) >= 28


def test_marks_keep_every_marked_value_and_few_others(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) - (1 << 63) for _ in range(2000)] + [0, -1]
    df = spark.createDataFrame([(v,) for v in values[::2] * 2], "value long")
    held = passages.marked(passages.marks(df, "value"), np.array(values))
    assert held[::2].all() and held[1::2].sum() < 5
    assert not passages.marked(passages.marks(df.limit(0), "value"), np.array(values)).any()


def test_long_text_of_one_repeated_word_ends(spark):
    docs = [(1, "so " * 30_000), (2, "so " * 200 + "it ends"), (3, "a short one"), (None, None)]
    rows = passages.repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} <= {1, 2}
