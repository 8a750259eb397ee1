"""SimHash groups against all pairs, and guarantees of the covering masks."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tellerflow.llm import simhash


def plain_fingerprint(text, words):
    parts = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)})
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bit_by_bit_majority():
    draw = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50):
        text = " ".join(draw.choice(["Eins", "zwei", "DREI", "vïer", "\n", "\t5"]) for _ in range(n))
        got = simhash.fingerprint(text.encode(), 3) % 2 ** 64
        assert got == plain_fingerprint(text, 3)


@pytest.mark.parametrize("fixed", [0, 0x00FF00FF0F0F3333])
def test_some_mask_misses_any_three_free_bits(fixed):
    masks = simhash.covering_masks(fixed, 3)
    free = [i for i in range(64) if not fixed >> i & 1]
    for bits in itertools.combinations(free, 3):
        changed = sum(1 << b for b in bits)
        assert any(not m & changed for m in masks)


def groups_by_pairs(values, radius):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(root, 2):
        if ((a ^ b) % 2 ** 64).bit_count() <= radius:
            root[find(a)] = find(b)
    return {frozenset(v for v in root if find(v) == r) for r in map(find, root)}


@pytest.mark.parametrize("bucket", [4, 1024])
def test_links_join_what_all_pairs_join(spark, bucket):
    draw = random.Random(7)
    values = {0}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(25):  # chains whose steps flip up to four bits
            values.add(value)
            for b in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << b
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_links(prints, 3, bucket=bucket).collect()
    found = {v: {v} for v in signed}
    for a, b in links:
        if found[a] is not found[b]:
            found[a] |= found[b]
            for v in found[b]:
                found[v] = found[a]
    assert {frozenset(g) for g in found.values()} == groups_by_pairs(signed, 3)


def test_odd_rows_get_a_defined_group(spark):
    docs = spark.createDataFrame(
        [(5, "same words in both texts", "x"), (3, "Same words in BOTH texts", "y"), (8, None, "z"),
         (9, "  \n", None), (9, "  \n", None), (None, "another text that stands alone", "q")],
        "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [
        (-1, -1), (3, 3), (5, 3), (8, 8), (9, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(r.doc_id or -1 for r in simhash.keep_one_per_group(docs).collect()) == [-1, 3, 8]


def test_different_texts_without_an_own_id_all_stay(spark):
    texts = ["one text that stands alone", "quite another set of plain words",
             "a third piece about something else", "nothing here is like the rest"]
    docs = spark.createDataFrame(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
         (9, texts[0])], "doc_id long, text string")
    rows = simhash.keep_one_per_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted(
        [(9, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3])])
