"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random

from tellerflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(counts, times=10):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    counts = {}
    for _ in range(25):  # made-up words, each with a chain of edits
        word = "".join(draw.choice("aeinrstöé") for _ in range(draw.randint(7, 10)))
        n = 10 ** draw.randint(1, 5)
        for _ in range(20):
            counts.setdefault(word, n)
            at, other = draw.randrange(len(word)), draw.choice("aeinrstzöéÀ")
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + other + word[at + 1:],
                                word[:at] + other + word[at:]])
            n = max(2, n // draw.choice([1, 10, 11])) if len(word) > 3 else 2
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.spelling_variants(words).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(counts)
    assert set(map(tuple, got)) == by_all_pairs(counts)
    assert any(r.form and r.root != r.form for r in got)  # some chains have several steps


def test_vocabulary_counts_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Example example eXample-examples, short", "x"), (2, "ÀEXAMPLE àexample ÀexamplE", "y"),
         (3, None, None), (None, "examples × " + "q" * 50_000, "z"), (4, "", "z"),
         (4, "q" * 50_000 + "1", "z")], "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.vocabulary(docs).collect()}
    assert got == {"example": 3, "examples": 2, "Àexample": 2, "q" * 50_000: 2}
    assert spelling.spelling_variants(spelling.vocabulary(docs.limit(0))).count() == 0
