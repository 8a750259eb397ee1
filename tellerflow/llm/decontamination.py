"""Remove benchmark passages from training text by exact word n-grams.

The benchmark's windows of consecutive words are numbered and sent to the
tasks as hash sets; each task slides over the words of its documents, looks
up a rolling hash, and confirms a hit word by word.

A set sent to the tasks holds at most ``block_words`` benchmark words.  A larger
benchmark goes out in several such blocks, one pass over the documents each,
and every pass adds its hits.  Results are the same for any size.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, saved, schema_of, utf8

# Lower-cases A-Z and blanks every other ASCII character that is no digit or letter.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20
               for b in (c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and all characters beyond ASCII."""
    return text.translate(_WORDS).split()


class Windows:
    """Benchmark windows by length, found by rolling hash and confirmed exactly."""

    def __init__(self, items: list[tuple], size: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1)
                            for w in words_of(text)], dtype=np.uint64)
            n = min(size, len(ids))
            for at in range(len(ids) - n + 1 if n else 0):
                owners[n][ids[at:at + n].tobytes()].add(item)
        self.owners = {n: dict(w) for n, w in owners.items()}
        self.hashes = {n: np.unique(np.concatenate(
            [_rolling(np.frombuffer(w, dtype=np.uint64), n) for w in found]))
            for n, found in owners.items()}

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Word count, hit word ranges (start, end) in order, and the items that occur."""
        words = words_of(text)
        get = self.numbers.get
        ids = np.fromiter((get(w, 0) for w in words), dtype=np.uint64, count=len(words))
        hits, items = [], set()
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            rolled = _rolling(ids, n)
            near = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            for at in np.flatnonzero(hashes[near] == rolled):
                owners = self.owners[n].get(ids[at:at + n].tobytes())
                if owners:
                    hits.append((int(at), int(at) + n))
                    items |= owners
        return len(words), merged(hits), items


def _rolling(ids: np.ndarray, n: int) -> np.ndarray:
    """Hash of every window of n ids, modulo 2**64."""
    out = np.zeros(len(ids) - n + 1, dtype=np.uint64)
    for j in range(n):
        out = out * _BASE + ids[j:len(ids) - n + 1 + j]
    return out


def merged(ranges) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, item: str, text: str, size: int, block_words: int):
    """The benchmark as broadcast window sets, each of at most ``block_words`` words.

    Two bytes a word and its space bound the count of words.  A single item
    longer than a block has a block of its own.
    """
    context = benchmark.sparkSession.sparkContext
    block, held = [], 0
    for r in benchmark.select(F.col(item).cast("string"), utf8(text)).toLocalIterator():
        cost = len(r[1]) // 2 + 1
        if block and held + cost > block_words:
            yield context.broadcast(Windows(block, size))
            block, held = [], 0
        block.append((r[0], bytes(r[1])))
        held += cost
    yield context.broadcast(Windows(block, size))


def _scan_blocks(rows: DataFrame, blocks: list) -> DataFrame:
    """Rows (..., text as bytes, n_words, hits, items) after all blocks, in one pass each."""
    for i, block in enumerate(blocks):
        if i:
            rows = saved(rows, "decontamination")

        def scan(part, block=block, names=tuple(rows.columns)):
            out = []
            for row in part:
                n, hits, items = block.value.scan(row[-4])
                out.append((*row[:-3], n, [list(h) for h in merged([*map(tuple, row[-2]), *hits])],
                            sorted({*row[-1], *(x for x in items if x is not None)})))
            return {name: [r[k] for r in out] for k, name in enumerate(names)}

        rows = map_rows(rows, scan, schema_of(rows), text_at=len(rows.columns) - 4)
    return rows


def _unscanned(docs: DataFrame, columns: list, text: str) -> DataFrame:
    return docs.select(
        *columns, utf8(text).alias("_raw"), F.lit(0).cast("long").alias("_n_words"),
        F.array().cast("array<array<int>>").alias("_hits"),
        F.array().cast("array<string>").alias("_items"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", item: str = "item_id", item_text: str = "text",
                        size: int = 10, block_words: int = 200_000) -> DataFrame:
    """(doc_id, n_words, hits, items) of every row of ``docs``.

    ``hits`` lists the word ranges (start, end) covered by benchmark windows
    of ``size`` words, ``items`` the items they come from, sorted as strings.
    An item with fewer words is one window; one without words never matches.
    A NULL text has no words.  An item without id marks words but is not
    listed.
    """
    rows = _unscanned(docs, [F.col(doc_id).alias("doc_id")], text)
    found = _scan_blocks(rows, list(_blocks(benchmark, item, item_text, size, block_words)))
    return found.select("doc_id", F.col("_n_words").alias("n_words"),
                        F.col("_hits").alias("hits"), F.col("_items").alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: words, words hit, items that occur with a digest, and the verdict."""
    found = find_benchmark_text(docs, benchmark, size=size)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h[1] - h[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                       most: float = 0.5, block_words: int = 200_000) -> DataFrame:
    """Documents without their benchmark passages; n_chars follows the new text.

    The passages' words go, and what stands between them.  A document of which
    more than ``most`` of the words are benchmark text goes as a whole.  Clean
    documents stay as they are.  Columns and their order do not change.
    """
    names = docs.columns
    packed = _unscanned(docs, [F.struct(*[F.col(f"`{n}`") for n in names]).alias("_row")], "text")
    found = _scan_blocks(packed, list(_blocks(benchmark, "item_id", "text", size, block_words)))
    hit = F.aggregate("_hits", F.lit(0), lambda n, h: n + h[1] - h[0])
    kept = found.filter(hit <= most * F.col("_n_words"))

    def cut(part):
        return {"_row": [r[0] for r in part],
                "_new": [without(r[1], r[2]).decode() if r[2] else None for r in part]}

    done = map_rows(kept.select("_row", "_raw", "_hits"), cut,
                    f"_row {docs.schema.simpleString()}, _new string", text_at=1)
    new = {"text": F.coalesce("_new", "_row.text"),
           "n_chars": F.coalesce(F.length("_new").cast("long"), "_row.n_chars")}
    return done.select(*[new.get(n, F.col(f"_row.`{n}`")).alias(n) for n in names])


def without(raw: bytes, hits) -> bytes:
    """The text without the bytes from each word range's first word to its last."""
    plain, ends, at = raw.translate(_WORDS), [], 0
    for word in plain.split():
        at = plain.index(word, at)
        ends.append((at, at + len(word)))
        at += len(word)
    out, last = [], 0
    for start, end in hits:
        out.append(raw[last:ends[start][0]])
        last = ends[end - 1][1]
    return b"".join([*out, raw[last:]])
