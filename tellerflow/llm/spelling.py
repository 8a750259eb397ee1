"""Group spelling variants: words that differ by one character from a far more frequent one.

Comparing all words with each other is out of reach.  So the letters are first
mapped to a few symbols.  Two words that differ by one edit then have reduced
words that are equal or differ by one edit as well.  Every reduced word generates
its neighbourhood of single edits, the edits are joined with the reduced words that
exist, and only the words behind such a match are compared letter by letter.

A neighbourhood is symmetric: b is one edit from a exactly when a is one from b.
Each reduced word therefore generates its deletions, and the replacements by a
higher symbol; the others come from its neighbours.  Edits travel as 64-bit
hashes, and equal hashes of different words fail the comparison of the letters.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log2, log10

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, saved, utf8

SYMBOLS = 8
# An odd base, so that powers have inverses modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(part: list[tuple], least: int) -> dict:
    """Counts of the letter runs in rows of one UTF-8 text each."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{least},}}")
    counts = Counter()
    for text, in part:
        counts.update(runs.findall(text.lower().decode()))  # bytes: A-Z only
    return {"word": list(counts), "n": list(counts.values())}


def vocabulary(docs: DataFrame, least_length: int = 7, least_count: int = 2,
               text: str = "text") -> DataFrame:
    """(word, n) of all words in ``docs``: runs of Latin letters, A-Z lower-cased.

    Words shorter than ``least_length`` or rarer than ``least_count`` are left
    out, and a NULL text has none.
    """
    found = map_rows(docs.select(utf8(text)), lambda part: count_words(part, least_length),
                     "word string, n long", text_at=0)
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def reduce_word(word: str) -> np.ndarray:
    """A word's symbols, from 1 to ``SYMBOLS``."""
    return np.frombuffer(word.encode("utf-32-le"), dtype="<u4") % SYMBOLS + np.uint64(1)


def _hash(symbols: np.ndarray) -> np.ndarray:
    """The terms of a reduced word's hash; their sum is the hash."""
    powers = np.full(len(symbols), _BASE, dtype=np.uint64)
    powers[:1] = 1
    return symbols * np.multiply.accumulate(powers)


def edits(symbols: np.ndarray) -> np.ndarray:
    """Hashes of the word itself, its deletions, and its replacements by a higher symbol."""
    terms = _hash(symbols)
    powers = _hash(np.ones_like(symbols))
    whole = terms.sum(dtype=np.uint64)
    before = np.cumsum(terms, dtype=np.uint64) - terms
    deleted = before + (whole - before - terms) * _INVERSE
    first = np.append(True, symbols[1:] != symbols[:-1])  # of equal neighbours, any one may go
    steps = np.arange(1, SYMBOLS, dtype=np.uint64)[:, None]
    raised = (whole + steps * powers)[symbols + steps <= SYMBOLS]
    return np.concatenate([[whole], deleted[first], raised]).view(np.int64)


def _reduced(part: list[tuple]) -> dict:
    symbols = [reduce_word(r[0]) for r in part]
    return {"word": [r[0] for r in part], "n": [r[1] for r in part],
            "reduced": [s.astype(np.uint8).tobytes() for s in symbols],
            "code": [int(_hash(s).sum(dtype=np.uint64).view(np.int64)) for s in symbols]}


def _neighbourhoods(part: list[tuple]) -> dict:
    found = [edits(np.frombuffer(r[1], dtype=np.uint8).astype(np.uint64)) for r in part]
    return {"code": np.repeat([r[0] for r in part], [len(f) for f in found]),
            "edit": np.concatenate(found)}


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all words that differ by exactly one character.

    ``words`` holds (word, n), each word once.  A pair appears in both directions.
    """
    coded = saved(map_rows(words.select("word", "n"), _reduced,
                           "word string, n long, reduced binary, code long"), "spelling")
    edited = map_rows(coded.select("code", "reduced").distinct(), _neighbourhoods,
                      "code long, edit long")
    alike = edited.join(coded.select(F.col("code").alias("edit")).distinct(), "edit")
    one = coded.select("code", "word", "n")
    two = coded.select(F.col("code").alias("edit"), F.col("word").alias("near"),
                       F.col("n").alias("near_n"))
    pairs = (alike.join(one, "code").join(two, "edit")
             .filter((F.col("code") != F.col("edit")) | (F.col("word") < F.col("near")))
             .filter(F.levenshtein("word", "near", 1) == 1)
             .select("word", "n", "near", "near_n").distinct())
    return pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"),
        F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): the end of every chain of forms that has at most ``steps`` steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1)))):  # each round doubles the steps taken
        roots = saved(roots, "spelling")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word.

    ``form`` is the most frequent word that differs by one character (of equally frequent ones the
    first in code-point order), if it is at least ``times`` as frequent; else
    NULL.  ``root`` follows the forms to the last and is the word itself without
    one.  ``n_near`` counts the words that differ by one character.
    """
    words = saved(words, "spelling")
    best = (near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    found = words.join(best, "word", "left")
    known = -F.col("best.less") >= times * F.col("n")
    found = saved(found.select(
        "word", F.when(known, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, -F.col("best.less")).alias("form_n")), "spelling")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.filter("form IS NOT NULL"), ceil(log10(most) / log10(times)))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
