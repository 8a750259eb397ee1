"""Weighted fingerprints against exact similarity, and the successor's text."""

import hashlib
import random
from collections import Counter

from tellerflow.llm import fingerprints
from tellerflow.llm.weighted_minhash import fingerprint, likeness


def test_likeness_follows_generalised_jaccard():
    draw = random.Random(5)
    errors = []
    for _ in range(60):
        words = [f"w{int(draw.expovariate(0.02))}" for _ in range(300)]
        cut = draw.randint(0, 300)
        other = words[:cut] + [f"v{int(draw.expovariate(0.02))}" for _ in range(300 - cut)]
        a, b = Counter(words), Counter(other)
        exact = sum((a & b).values()) / sum((a | b).values())
        errors.append(likeness(fingerprint(" ".join(words)), fingerprint(" ".join(other))) - exact)
    assert abs(sum(errors) / 60) < 0.02
    assert max(map(abs, errors)) < 0.2
    assert likeness(fingerprint(""), fingerprint(" \n")) == 1
    assert likeness(fingerprint(""), fingerprint("a")) == 0


def expected(docs):
    rows = sorted((-2 ** 63 if i is None else i, t or "", i) for i, t in docs)
    for k, (_, text, i) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        yield (-1 if i is None else i, len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_every_document_meets_its_successor_in_any_number_of_blocks(spark):
    docs = [(i * i, f"{'é' * (i % 9)} text {i} " * (i % 5)) for i in range(70)]
    docs += [(None, "no id"), (4, None), (4, "again"), (9, "again")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for blocks in (1, 2, 7, 60):
        rows = fingerprints.compare_with_edits(df, blocks=blocks).collect()
        got = [(-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in rows]
        assert sorted(got) == sorted(expected(docs))
    one = fingerprints.compare_with_edits(df.filter("doc_id = 25"), blocks=4).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert fingerprints.compare_with_edits(df.limit(0)).count() == 0
