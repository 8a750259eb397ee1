"""Packed sequences against the tokenizer itself, and sequences without gaps."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tellerflow.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_all_tokens_and_fill_sequences(spark, tokenizer):
    draw = random.Random(2)
    parts = ["It's", "Straße,", "naïve", "ÅNGSTRÖM", "x1y22", "éa", "ΟΔΟΣ", "\x1c", " ", "\n\n",
             "<|endoftext|>", "!!", "日本語", "́", "don't"]
    texts = [" ".join(draw.choices(parts, k=draw.choice([0, 1, 3, 8, 20, 60]))) for _ in range(300)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(900, None, 7), (901, "a" * 3000, 7),
                                                       (902, texts[5], 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    got = packing.pack(docs, tokenizer, size=64).collect()
    plain = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert list(np.frombuffer(b"".join(r.ids for r in own), "<u4")) == ids
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        assert all(r.length == 64 for r in own[:-1])
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // 64) + 1
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("lengths", [
    [5] * 1000, [1] * 1000, [60, 4] * 50, [40, 10, 9, 5] * 30, [33] * 9, list(range(1, 65)) * 7])
def test_every_piece_gets_one_place(lengths):
    counts = Counter(lengths)
    plan = packing.Plan(counts, 64)
    filled = defaultdict(list)
    for length, n in counts.items():
        for rank in range(n):
            sequence, offset = plan.place(np.array([length]), np.array([rank]))
            filled[int(sequence[0])] += range(int(offset[0]), int(offset[0]) + length)
    assert len(filled) == plan.sequences
    assert all(sorted(f) == list(range(len(f))) and len(f) <= 64 for f in filled.values())
    few = -(-sum(lengths) // 64)
    assert plan.sequences <= {5: -(-1000 // 12), 33: 9}.get(lengths[0] if len(counts) == 1 else 0, few)
