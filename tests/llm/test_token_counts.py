"""Token counts against the tokenizers library, with the same pieces and scores."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tellerflow.llm import token_counts as t

PIECES = [("▁", -3.0), ("▁a", -2.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -4.0),
          ("aab", -6.0), ("bb", -3.5), ("é", -5.0), ("abab", -8.0)]


def library(pieces, bytes_known):
    vocabulary = [("<unk>", 0.0), *pieces]
    if bytes_known:
        vocabulary += [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, bytes_known))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return tokenizer


@pytest.mark.parametrize("bytes_known", [False, True])
def test_counts_with_many_ties_equal_the_library(bytes_known):
    draw, own = random.Random(2), t.Counter(PIECES, bytes_known)
    # The library takes the lowest score over all its pieces, so bytes must not lower it.
    tokenizer = library(PIECES, bytes_known)
    for _ in range(3000):
        text = "".join(draw.choice("aaabbbé zß\n") for _ in range(draw.randint(0, 14)))
        assert own.count(text) == len(tokenizer.encode(text).ids), repr(text)


def test_counts_of_a_public_vocabulary_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = library(*t.read_vocabulary(path))
    texts = ["Plain words, and some Ümläute.", " leading  and double ", "", None, "線 \U0001F600\n\nx",
             "antidisestablishmentarianism " * 40, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in t.count_tokens(docs, path).collect()}
    assert got == {i: len(tokenizer.encode(x or "").ids) for i, x in enumerate(texts)}
    assert t.count_tokens(docs.limit(0), path).count() == 0
