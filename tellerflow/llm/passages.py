"""Find passages of 50 words or more that repeat, exactly or nearly, across documents.

A text is a sequence of hashed word shingles.  Under a hash function, all of its
subsequences with the same smallest shingle form a compact window: they contain that
shingle, the centre, and reach no smaller one.  The Cartesian tree over the hashes gives
these windows without visiting the subsequences.  Texts are compared where they agree:

- Windows of two hash functions overlap in a subsequence that is long enough, and another
  text has such a pair with the same two centres.  An alike passage is likely to agree so.
- A stretch of 45 words around a centre is the same.  Two passages that hold it are 0.8
  alike whatever surrounds it, and every exact repeat of 50 words holds one.  So no exact
  repeat is lost, however many other texts quote a part of it.

Every text that agrees is first compared with the smallest text that does.  Where no alike
passage comes of that, it is compared with all others that agree there, so that a text which
only quotes a part never hides two alike ones from each other.  Compared texts are verified:
the passages' shingle sets must be alike by Jaccard similarity.
"""

from __future__ import annotations

from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, saved, utf8
from tellerflow.operators.graph import link_components

SHINGLE = 5
FUNCTIONS = 6
FILTER_BITS = 1 << 27
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """A 64-bit hash for every run of five lower-cased words."""
    words = text.lower().split()
    if len(words) < SHINGLE:
        return np.empty(0, dtype=np.uint64)
    x = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words)) * _MIX[0]
    x ^= x >> np.uint64(29)
    n, out = len(x) - SHINGLE + 1, np.zeros(len(x) - SHINGLE + 1, dtype=np.uint64)
    for j in range(SHINGLE):
        out = out * _MIX[1] + x[j:j + n]
    return out ^ (out >> np.uint64(32))


def compact_windows(values: np.ndarray, low: np.ndarray, high: np.ndarray,
                    least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, centre, end) of the compact windows of the ranges from ``low`` to ``high``.

    Every subsequence of at least ``least`` values lies in exactly one window and holds its
    centre, the first of its smallest values.  The Cartesian tree is built from the top, one
    level of all ranges at a time.  It is shallow unless values repeat very often, so that far
    down, all places of a range's smallest value are taken together.
    """
    bits = np.uint64(len(values).bit_length())
    tops = values >> bits
    placed = np.append((tops << bits) | np.arange(len(values), dtype=np.uint64), np.uint64(0))
    found, level = [np.empty((3, 0), dtype=np.int64)], 0
    while True:
        order = np.flatnonzero(high - low >= least)
        order = order[np.argsort(low[order], kind="stable")]
        low, high = low[order], high[order]
        if not len(low):
            return tuple(np.concatenate(found, axis=1))
        smallest = np.minimum.reduceat(placed, np.stack([low, high], axis=1).ravel())[::2]
        centre = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        owner, start = np.arange(len(low)), low
        if level > 64:
            size = high - low
            owner = np.repeat(owner, size)
            place = np.arange(len(owner)) + np.repeat(low - np.cumsum(size) + size, size)
            same = np.flatnonzero(tops[place] == tops[centre][owner])
            centre, owner = place[same], owner[same]
            start = np.where(np.diff(owner, prepend=-1) > 0, low[owner], np.roll(centre, 1) + 1)
        end, last = high[owner], np.diff(owner, append=len(low)) > 0
        found.append(np.stack([start, centre, end])[:, end - start >= least])
        low, high = np.append(start, centre[last] + 1), np.append(centre, high)
        level += 1


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * (_MIX[1] + np.uint64(2 * seed))
    return (x ^ (x >> np.uint64(29))) * _MIX[2]


class Signatures:
    """What the passages of a list of texts can agree on; ``least`` counts shingles."""

    def __init__(self, texts: list[bytes], least: int, similarity: float):
        plain = [shingles(t) for t in texts]
        self.least, self.values = least, np.concatenate([np.empty(0, dtype=np.uint64), *plain])
        self.high = np.cumsum([len(x) for x in plain], dtype=np.int64)
        self.low = self.high - [len(x) for x in plain]
        # As many equal shingles make two passages alike that differ in all others.
        self.run = ceil(2 * least * similarity / (1 + similarity) - 1e-9)
        by_function = []
        for seed in range(FUNCTIONS if len(self.values) else 0):
            hashes = _mixed(self.values, seed)
            start, centre, end = compact_windows(hashes, self.low, self.high, least)
            by_function.append((hashes[centre], np.full(len(centre), seed), start, centre, end))
        self.windows = [np.concatenate(x) for x in zip(*by_function)] or [np.empty(0, np.int64)] * 5

    def centres(self) -> tuple[np.ndarray, np.ndarray]:
        """(hash, number of the text) of all centres, each once per text."""
        text = np.searchsorted(self.high, self.windows[3], side="right")
        value = self.windows[0].view(np.int64)
        order = np.lexsort((value, text))
        value, text = value[order], text[order]
        new = (np.diff(text, prepend=-1) > 0) | (np.diff(value, prepend=np.int64(0)) != 0)
        return value[new], text[new]

    def keep(self, bits: np.ndarray) -> None:
        """Drop the windows whose centres no other text has, going by a bit per hash."""
        held = marked(bits, self.windows[0])
        self.windows = [x[held] for x in self.windows]

    def exact(self) -> tuple[np.ndarray, np.ndarray]:
        """(place, key) of the stretches around the first function's centres."""
        centre = self.windows[3][self.windows[1] == 0]
        if not len(centre):
            return centre, centre
        step = self.least - self.run + 1  # a passage holds one of as many neighbouring stretches
        start = centre[:, None] - np.arange(0, self.least, step)
        text = np.searchsorted(self.high, centre, side="right")[:, None]
        inside = (start >= self.low[text]) & (start + self.run <= self.high[text])
        place, start = np.broadcast_to(centre[:, None], start.shape)[inside], start[inside]
        base, size = int(_MIX[0]), len(self.values)
        powers, inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(
            size - 1, b, dtype=np.uint64))) for b in (base, pow(base, -1, 1 << 64)))
        totals = np.append(np.uint64(0), np.cumsum(_mixed(self.values, 0) * powers, dtype=np.uint64))
        return place, _mixed((totals[start + self.run] - totals[start]) * inverse[start], 0)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """(place, key) of windows of two functions that share a long enough subsequence."""
        order = np.argsort(self.windows[3], kind="stable")
        value, function, start, centre, end = (x[order] for x in self.windows)
        places, keys, ahead = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 1
        while True:
            one, two = slice(None, max(0, len(centre) - ahead)), slice(ahead, None)
            near = centre[two] - centre[one] < self.least
            if not near.any():
                return np.concatenate(places), np.concatenate(keys)
            low, high = np.maximum(start[one], start[two]), np.minimum(end[one], end[two])
            both = (near & (function[one] != function[two]) & (high - low >= self.least)
                    & (low <= centre[one]) & (centre[two] < high))
            places.append(centre[one][both])
            keys.append(_mixed(value[one][both] + value[two][both], 1))
            ahead += 1

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the text, place in it, key) of all that other texts may agree on.

        Keys of equal stretches are odd, those of windows even.
        """
        (at, stretch), (near, pair) = self.exact(), self.overlaps()
        place = np.concatenate([at, near])
        key = np.concatenate([stretch.astype(np.uint64) | np.uint64(1), pair & ~np.uint64(1)])
        text = np.searchsorted(self.high, place, side="right")
        order = np.lexsort((key, text))
        text, place, key = text[order], place[order], key[order]
        new = (np.diff(text, prepend=-1) > 0) | (np.diff(key, prepend=np.uint64(0)) != 0)
        return text[new], (place - self.low[text])[new] if len(text) else place, key[new]


def marks(df: DataFrame, column: str) -> np.ndarray:
    """A bit for every value of ``column``; ``FILTER_BITS`` of them, whatever the corpus."""
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
    found = (df.groupBy(F.bitmap_bucket_number(bit).alias("block"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect())
    bits = np.zeros((FILTER_BITS // 32_768, 4096), dtype=np.uint8)
    for block, held in found:
        bits[block - 1] = np.frombuffer(held, dtype=np.uint8)
    return bits.ravel()


def marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values have their bit in ``marks``: all that were marked, and a few others."""
    at = values.astype(np.uint64) % np.uint64(8 * len(bits))
    return bits[at // np.uint64(8)] >> (at % np.uint64(8)).astype(np.uint8) & 1 == 1


def shared_centres(texts: DataFrame, least: int, similarity: float) -> np.ndarray:
    """``marks`` of the centres that different texts hold.

    Copies of one text don't count as different, so they add nothing to compare.
    """
    def tell(part):
        value, text = Signatures([r[1] for r in part], least, similarity).centres()
        return {"value": value, "text": np.array([r[0] for r in part], dtype=np.int64)[text]}

    found = map_rows(texts.select("text_id", "text"), tell, "value long, text long", text_at=1)
    return marks(found.groupBy("value").agg(F.min("text").alias("one"), F.max("text").alias("two"))
                 .filter("one <> two"), "value")


def agreements(texts: DataFrame, least: int, similarity: float) -> DataFrame:
    """(text_id, place, key, other): what different texts agree on, and the smallest of these texts."""
    sent = texts.sparkSession.sparkContext.broadcast(shared_centres(texts, least, similarity))

    def sign(part):
        found = Signatures([r[1] for r in part], least, similarity)
        found.keep(sent.value)
        text, place, key = found.keys()
        return {"text_id": np.array([r[0] for r in part], dtype=np.int64)[text],
                "place": place.astype(np.int32), "key": key.view(np.int64)}

    keys = map_rows(texts.select("text_id", "text"), sign, "text_id long, place int, key long", text_at=1)
    same = Window.partitionBy("key")
    return saved(keys.withColumn("other", F.min("text_id").over(same))
                 .withColumn("last", F.max("text_id").over(same))
                 .filter("other <> last").drop("last"), "passages")


def candidate_pairs(agreed: DataFrame) -> DataFrame:
    """(text_id, other, places): texts to compare, and where ``text_id`` agrees with ``other``."""
    return (agreed.filter("text_id <> other")
            .groupBy("text_id", "other").agg(F.collect_set("place").alias("places")))


def remaining_pairs(agreed: DataFrame, unlike: DataFrame) -> DataFrame:
    """Like ``candidate_pairs``, for texts that are not alike the smallest one where they agree.

    ``unlike`` holds (text_id, other, place) of these.  They are paired with every other text
    that agrees there; each pair comes once.  There are many of these pairs, so that one window
    pair is not enough: a third function has to agree too, which makes three pairs, or a whole
    stretch.  At a similarity of 0.8 six functions miss that for fewer than two pairs in a hundred.
    """
    left = saved(agreed.join(unlike.distinct(), ["text_id", "other", "place"]).distinct(), "passages")
    sent = agreed.sparkSession.sparkContext.broadcast(marks(left, "key"))

    def needed(batches):  # most keys have no text left to pair, so their rows need not be shuffled
        for batch in batches:
            yield batch.filter(pa.array(marked(sent.value, batch.column(0).to_numpy())))

    others = agreed.select("key", F.col("text_id").alias("third"), F.col("place").alias("there"))
    others = others.mapInArrow(needed, others.schema).distinct()
    later = F.col("text_id") > F.col("third")
    return (left.join(others, "key").filter("third <> text_id AND third <> other")
            .select(F.greatest("text_id", "third").alias("text_id"),
                    F.least("text_id", "third").alias("other"),
                    F.when(later, F.col("place")).otherwise(F.col("there")).alias("place"), "key")
            .groupBy("text_id", "other")
            .agg(F.collect_set("place").alias("places"), F.count(F.lit(1)).alias("n"),
                 F.bool_or(F.col("key") % 2 != 0).alias("stretch"))
            .filter("n >= 3 OR stretch").select("text_id", "other", "places"))


def parts_to_compare(texts: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """(text_id, other, start, places, text): what has to meet to verify the pairs.

    A text is sent to its partner only around the places where they agree, with room for
    passages twice as long on either side.  ``places`` count from the part's first word,
    ``start``.  The partner itself is one row, whole and without a ``text_id``.
    """
    room = 4 * least
    asked = (pairs.groupBy("text_id").agg(F.collect_list(F.struct("other", "places")).alias("asked"))
             .join(pairs.select(F.col("other").alias("text_id"), F.lit(True).alias("whole")).distinct(),
                   "text_id", "full_outer"))

    def cut(part):
        out = []
        for text_id, text, asked, whole in part:
            if whole:
                out.append((None, text_id, 0, None, text))
            words = text.split() if asked else []
            for partner in asked or ():
                places = np.sort(partner["places"])
                for near in np.split(places, np.flatnonzero(np.diff(places) > 2 * room) + 1):
                    start = max(0, int(near[0]) - room)
                    piece = b" ".join(words[start:int(near[-1]) + room + SHINGLE])
                    out.append((text_id, partner["other"], start, near - start, piece))
        return {n: [r[i] for r in out] for i, n in enumerate(
            ("text_id", "other", "start", "places", "text"))}

    needed = asked.select("text_id")
    once = texts.join(needed, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))
    return map_rows(once.join(asked, "text_id").select("text_id", "text", "asked", "whole"), cut,
                    "text_id long, other long, start int, places array<int>, text binary", text_at=1)


def indexed(b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places in order of their shingles, the distinct shingles, where each starts, and sort keys.

    A sort key is the number of the distinct shingle and, in the lower half, the place.
    """
    order = np.argsort(b, kind="stable")
    known, first = np.unique(b[order], return_index=True)
    return order, known, first, (np.repeat(np.arange(len(known)), np.diff(first, append=len(b))) << 32) + order


def alike_passages(a: np.ndarray, b: np.ndarray, shared: list[int], least: int,
                   similarity: float, index: tuple | None = None,
                   ) -> list[tuple[int, int, int, int, float]]:
    """(start, end, start in b, end in b, similarity) of passages of ``a`` found in ``b``.

    ``shared`` are places in ``a`` of shingles that both texts hold.  Every place
    of such a shingle in ``b`` within a long enough common stretch gives an offset between
    the texts, and the shingles of ``a`` are looked up around that offset.  Edits within a
    passage of less than twice the least length move it by less than half that length.
    ``index`` is ``indexed(b)``, for callers that compare ``b`` more than once.
    """
    order, known, first, keys = index or indexed(b)
    rank = np.minimum(np.searchsorted(known, a), len(known) - 1)
    held = np.flatnonzero(known[rank] == a)
    few = int(similarity * least)  # a passage has a part under twice the least length that holds more
    if len(held) < few or (held[few - 1:] - held[:len(held) - few + 1]).min() >= 2 * least:
        return []
    size, slack = len(a) + len(b) + 2 * least, least // 2
    here = held[np.isin(a[held], a[shared])]
    ends = np.append(first[1:], len(b))
    times = ends[rank[here]] - first[rank[here]]
    if times.sum() > 4 * size:  # both texts repeat themselves: all places of one with one of the other
        times[np.setdiff1d(np.arange(len(here)), np.unique(a[here], return_index=True)[1])] = 1
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    there = order[np.repeat(first[rank[here]], times) + nth]
    here = np.repeat(here, times)
    found, in_a, in_b = [], np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    while len(here):
        offsets, seen = np.unique(there - here, return_counts=True)
        offset = offsets[seen.argmax()]
        goal = np.clip(held + offset, -least, len(b) + least)
        at = np.searchsorted(keys, (rank[held] << 32) + np.maximum(goal, 0))
        after, before = np.minimum(at, len(keys) - 1), np.maximum(at - 1, 0)
        away = [np.where(keys[x] >> 32 == rank[held], np.abs(order[x] - goal), size)
                for x in (after, before)]
        near = np.where(away[0] <= away[1], after, before)
        hit = np.minimum(*away) <= slack
        enough = np.count_nonzero(hit) >= few
        for passage in _alike_spans(a, b, held[hit], order[near[hit]], least, similarity) if enough else ():
            start, end, low, high, _ = passage
            if not (in_a[start:end].all() and in_b[low:high].all()):
                found.append(passage)
                in_a[start:end] = True
                in_b[low:high] = True
        left = (there - here != offset) & ~(in_a[here] & in_b[there])
        here, there = here[left], there[left]
    return found


def _alike_spans(a: np.ndarray, b: np.ndarray, here: np.ndarray, there: np.ndarray, least: int,
                 similarity: float) -> list[tuple[int, int, int, int, float]]:
    """The longest alike spans over places ``here`` in ``a`` that match ``there`` in ``b``.

    A span is alike when its matches outweigh the shingles that only one text has.
    Both add up along the texts, so running totals give the longest span at once.
    """
    found, todo = [], [(0, len(here))]
    while todo:
        low, high = todo.pop()
        if high - low < 2 or here[high - 1] + 1 - here[low] < least:
            continue
        i, j = here[low:high], np.maximum.accumulate(there[low:high])
        n = np.arange(len(i))
        total = (1 - similarity) * n - similarity * (i + j - 2 * n)
        best = np.maximum.accumulate(total[::-1])  # of all later places, from the last one back
        last = len(i) - 1 - np.searchsorted(best, total - (1 - similarity) - 1e-9)
        start = int((i[last] - i).argmax())
        end = int(last[start]) + 1
        if i[end - 1] + 1 - i[start] < least:
            continue
        places = there[low + start:low + end]
        span = (int(i[start]), int(i[end - 1]) + 1, int(places.min()), int(places.max()) + 1)
        one, two = np.unique(a[span[0]:span[1]]), np.unique(b[span[2]:span[3]])
        both = len(np.intersect1d(one, two, assume_unique=True))
        share = both / (len(one) + len(two) - both)
        if share >= similarity:
            found.append((*span, share))
            todo += [(low, low + start), (low + end, high)]
        else:  # repeated shingles count once in a set: go on with the parts beside the widest gap
            cut = low + start + 1 + int((np.diff(i[start:end]) + np.diff(j[start:end])).argmax())
            todo += [(low, cut), (cut, high)]
    return found


def compared(texts: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """(text_id, other, start, end, similarity) of the alike passages of ``pairs``, both ways round.

    A place where ``text_id`` agrees with ``other`` outside all of them is a row without an ``end``.
    """
    parts = saved(parts_to_compare(texts, saved(pairs, "passages"), least), "passages")
    both = (parts.filter("text_id IS NOT NULL").withColumnRenamed("text", "one")
            .join(parts.filter("text_id IS NULL").select("other", F.col("text").alias("two")), "other")
            .select("text_id", "other", "start", "places", "one", "two"))

    def verify(part):
        out, last = [], None
        for one_id, two_id, at, places, one, two in part:
            if two_id != last:  # the join hands over a partner's rows one after another
                b, last = shingles(two), two_id
                index = indexed(b)
            left = np.array(places)
            for s, e, s2, e2, share in alike_passages(shingles(one), b, places, least, similarity, index):
                out += [(one_id, two_id, at + s, at + e + SHINGLE - 1, share),
                        (two_id, one_id, s2, e2 + SHINGLE - 1, share)]
                left = left[(left < s) | (left >= e)]
            out += [(one_id, two_id, at + p, None, None) for p in left.tolist()]
        return {n: [r[i] for r in out] for i, n in enumerate(
            ("text_id", "other", "start", "end", "similarity"))}

    return saved(map_rows(both, verify, "text_id long, other long, start int, end int, "
                                        "similarity double", text_at=5), "passages")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(doc_id, group_id, passages, similarity) of documents that share a passage.

    ``passages`` lists (first word, word after the last).  ``group_id`` is the
    smallest doc_id linked through shared passages, and ``similarity`` that of the
    document's closest one.  Documents with equal texts of ``words`` words
    share all of it.  Other documents, NULL and short texts included, give no
    row.  Texts are told apart by 64-bit hashes.
    """
    least = words - SHINGLE + 1
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"),
                       F.xxhash64(text).alias("text_id"))
    agreed = agreements(rows, least, similarity)
    first = compared(rows, candidate_pairs(agreed), least, similarity)
    unlike = first.filter("end IS NULL").select("text_id", "other", F.col("start").alias("place"))
    second = compared(rows, remaining_pairs(agreed, unlike), least, similarity)
    alike = first.unionByName(second).filter("end IS NOT NULL")
    return _per_document(rows, alike, words)


def _per_document(rows: DataFrame, alike: DataFrame, words: int) -> DataFrame:
    """Passages and groups of all documents whose text has a passage or a copy."""
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    members = saved(rows.select("doc_id", "text_id", n_words.alias("n").cast("int")), "passages")
    found = alike.groupBy("text_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("passages"),
        F.max("similarity").alias("similarity"))
    roots = link_components(alike, "text_id", "other").withColumnRenamed("node", "text_id")
    texts = (members.groupBy("text_id").agg(F.min("doc_id").alias("first"),
                                            F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"))
             .join(found, "text_id", "left").join(roots, "text_id", "left")
             .withColumn("root", F.coalesce("root", "text_id")))
    copied = (F.col("copies") > 1) & (F.col("n") >= words)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("end")))
    texts = texts.filter(copied | F.col("passages").isNotNull()).select(
        "text_id", "root", "first", F.when(copied, whole).otherwise(F.col("passages")).alias("passages"),
        F.when(copied, 1.0).otherwise(F.col("similarity")).alias("similarity"))
    groups = texts.groupBy("root").agg(F.min("first").alias("group_id"))
    return (members.select("doc_id", "text_id").join(texts.join(groups, "root"), "text_id")
            .select("doc_id", "group_id", "passages", "similarity"))
