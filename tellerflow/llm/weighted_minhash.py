"""Document fingerprints by consistent weighted sampling.

A text is a bag of terms weighted by their counts.  Terms are words hashed
to ``TERMS`` numbers, so their random variables fit a table.  For each of the
fingerprint's samples a term has two Gamma(2, 1) variables r and c and a
uniform b.  With t = floor(ln(count) / r + b) it offers
ln c - r (t - b + 1), and the text keeps the smallest offer.  Two texts keep
the same one with probability sum(min) / sum(max) over their term counts: the
generalised Jaccard similarity.  An offer depends on the term and t alone and
hardly ever equals another, so 16 bits hashed from it stand for the sample.

Two long texts of n different words each share about n / ``TERMS`` of their
terms by chance; for 1,000 words that is under 2%, less than the sampling error.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np

SAMPLES = 128
TERMS = 1 << 16


@cache
def _variables() -> tuple[np.ndarray, ...]:
    """r, ln c, b and the offers at count 1, each (TERMS, SAMPLES); the same everywhere."""
    draw = np.random.RandomState(20_240_917)  # a stream that no NumPy version changes
    r, log_c, b = (np.empty((TERMS, SAMPLES), dtype=np.float32) for _ in range(3))
    for at in range(0, TERMS, 4096):
        r[at:at + 4096] = draw.gamma(2.0, size=(4096, SAMPLES))
        log_c[at:at + 4096] = np.log(draw.gamma(2.0, size=(4096, SAMPLES)))
        b[at:at + 4096] = draw.uniform(size=(4096, SAMPLES))
    return r, log_c, b, log_c - r * (1 - b)


def fingerprint(text: str) -> np.ndarray:
    """``SAMPLES`` numbers of 16 bits; none for a text without words."""
    words = text.lower().encode().split()
    if not words:
        return np.empty(0, dtype=np.uint16)
    hashed = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    terms, counts = np.unique(hashed % TERMS, return_counts=True)
    r, log_c, b, once = _variables()
    least = np.full(SAMPLES, np.inf, dtype=np.float32)
    single, many = terms[counts == 1], terms[counts > 1]
    for at in range(0, len(single), 4096):
        np.minimum(least, once[single[at:at + 4096]].min(axis=0), out=least)
    if len(many):
        logs = np.log(counts[counts > 1].astype(np.float32))[:, None]
        for at in range(0, len(many), 4096):
            part = many[at:at + 4096]
            r_, b_ = r[part], b[part]
            t = np.floor(logs[at:at + 4096] / r_ + b_)
            # t = 0 must give the very offer of a count of 1, so the same operations in order.
            np.minimum(least, (log_c[part] - r_ * (t + 1 - b_)).min(axis=0), out=least)
    return ((least.view(np.uint32) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: 1 for two texts without words, 0 if only one has none."""
    if len(a) != len(b):
        return 0.0
    return float((a == b).mean()) if len(a) else 1.0


def as_text(samples: np.ndarray) -> str:
    return samples.astype(">u2").tobytes().hex()
