"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are cut into pieces of at most one sequence.  Only lengths matter for packing,
and there are no more of them than a sequence has places.  So the plan is made
from the number of pieces of each length, and its size does not grow with the corpus:

1. The longest piece leaves a gap.  If one, two or three available lengths sum to
   exactly that gap, they fill it, as often as their counts allow.
2. Pieces without such a complement are packed best-fit: the longest that fits goes
   in, and the gap that is left is looked up again.

Each task numbers its pieces per length.  Adding the numbers of earlier tasks gives
every piece its place in the plan, without sorting or regrouping the pieces.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tellerflow.llm.texts import map_rows, saved, utf8

RANKS = 1 << 44  # more pieces of one length than any corpus holds


# Runs of letters, and of everything else, in lower-cased Latin-1 text.
LATIN = re.compile("[a-zªµºß-öø-ÿ]+|[^a-zªµºß-öø-ÿ]+")


class Encoder(dict):
    """Token ids, as little-endian bytes, of the parts between white space.

    It is meant for tokenizers that lower-case, drop white space, and split letters from other
    characters, except for contractions such as "it's".  The ids of a text are then those of
    its parts, and those of most parts are those of their runs of letters and of other characters.
    Parts and words that were met lately are kept, so that most are encoded once.
    """

    kept = 250_000

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        self.tokenizer = None

    def __reduce__(self):
        return Encoder, (self.definition,)

    def _start(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.words = {}
        # How the tokenizer writes the bytes of each Latin-1 letter.
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                        for c in map(chr, range(256)) if c.isalpha()}

    def _run(self, run: str) -> bytes:
        ids = self.words.get(run)
        if ids is None:
            if run.isalpha():
                found = [t.id for t in self.tokenizer.model.tokenize(run.translate(self.letters))]
            else:
                found = self.tokenizer.encode(run, add_special_tokens=False).ids
            ids = self.words[run] = np.array(found, dtype="<u4").tobytes()
        return ids

    def __missing__(self, part: bytes) -> bytes:
        text = part.decode()
        if "'" in text or "<|" in text or max(text) > "ÿ":
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, dtype="<u4").tobytes()
        else:
            ids = b"".join(map(self._run, LATIN.findall(text.lower())))
        if len(part) <= 100:  # longer strings hardly come again
            self[part] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        if self.tokenizer is None:
            self._start()
        if len(self) > self.kept:
            self.clear()
        if len(self.words) > self.kept:
            self.words.clear()
        if b"<|" not in text:  # special tokens keep their case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))  # on bytes: ASCII white space only


class Cutter:
    """Cuts texts into pieces and numbers those of each length; every task has its own."""

    def __init__(self, encoder, size: int, end: int):
        self.encoder, self.size, self.end = encoder, size, end
        self.seen = Counter()

    def __call__(self, part: list[tuple]) -> dict:
        task = TaskContext.get().partitionId()
        last, wide = np.array([self.end], dtype="<u4").tobytes(), 4 * self.size
        out = {n: [] for n in ("doc_id", "piece", "start", "length", "ids", "task", "nth")}
        for doc_id, text in part:
            ids = self.encoder.value.encode(text) + last
            for piece, at in enumerate(range(0, len(ids), wide)):
                cut = ids[at:at + wide]
                n = len(cut) // 4
                row = (doc_id, piece, at // 4, n, cut, task, self.seen[n])
                self.seen[n] += 1
                for column, value in zip(out.values(), row):
                    column.append(value)
        return out


def _complement(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, as even as possible."""
    if left[gap]:
        return [gap]

    def pair(total, most):
        high = np.arange((total + 1) // 2, min(total - 1, most) + 1)
        fits = (left[high] > 0) & (left[total - high] > 0)
        if total % 2 == 0 and len(high) and left[total // 2] < 2:
            fits[0] = False
        return [int(high[fits.argmax()]), total - int(high[fits.argmax()])] if fits.any() else None

    found = pair(gap, gap)
    if found is None:
        lengths = np.flatnonzero(left[:gap])
        for high in lengths[np.searchsorted(lengths, -(-gap // 3)):]:
            left[high] -= 1
            found = pair(gap - int(high), int(high))
            left[high] += 1
            if found:
                return [int(high), *found]
    return found


class Plan:
    """Where the pieces of each length go, as runs of equal sequences."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.sequences = size, 0
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros_like(self.left)
        self.runs = []
        for length in range(size, 0, -1):  # exact complements of the longest pieces first
            while self.left[length]:
                filled = self._fill(length, exact=True)
                if filled is None:
                    break
                self._take(filled)
        for length in range(size, 0, -1):
            while self.left[length]:
                self._take(self._fill(length, exact=False))
        key, *rest = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5).T
        self.key, self.sequence, self.offset, self.repeat = key, *rest[:2], rest[2]

    def _fill(self, longest: int, exact: bool) -> list[tuple[int, int]] | None:
        """(length, times) of one sequence that starts with the piece ``longest``."""
        left, gap = self.left.copy(), self.size - longest
        left[longest] -= 1
        chosen = [(longest, 1)]
        while gap:
            found = _complement(left, gap)
            if found:
                return chosen + [(length, 1) for length in found]
            fitting = np.flatnonzero(left[:gap])
            if exact:
                return None
            if not len(fitting):
                break
            length = int(fitting[-1])
            times = int(max(1, min(left[length], gap // length - 3)))  # the last three may fit exactly
            chosen.append((length, times))
            left[length] -= times
            gap -= length * times
        return chosen

    def _take(self, chosen: list[tuple[int, int]]) -> None:
        """Build as many equal sequences as the counts allow."""
        needed = Counter()
        for length, times in chosen:
            needed[length] += times
        n = min(int(self.left[length]) // times for length, times in needed.items())
        offset = 0
        for length, times in chosen:
            self.runs.append((length * RANKS + int(self.used[length]), self.sequences, offset,
                              times, length))
            self.used[length] += n * times
            self.left[length] -= n * times
            offset += length * times
        self.sequences += n

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these lengths and numbers."""
        key = length * RANKS + rank
        run = np.searchsorted(self.key, key, side="right") - 1
        nth, repeat = key - self.key[run], self.repeat[run]
        return self.sequence[run] + nth // repeat, self.offset[run] + nth % repeat * length


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of every piece.

    A document is its token ids and the id ``end``; a NULL text counts as empty.
    Documents longer than ``size`` are cut, and only they.  The pieces of a sequence
    follow each other from offset 0 without gaps.  ``ids`` holds a piece's ids as unsigned
    little-endian 32-bit numbers.  ``tokenizer`` is the path of a JSON
    definition as ``Encoder`` needs it; it is read where the job is started.
    Repeated rows are packed as often as they occur.
    """
    with open(tokenizer, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(file.read()))
    rows = docs.select(F.col(doc_id).cast("long"), utf8(text))
    pieces = saved(map_rows(rows, Cutter(encoder, size, end),
                            "doc_id long, piece int, start long, length long, ids binary, "
                            "task int, nth long", text_at=1), "packing")
    per_task = saved(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "packing")
    plan = Plan(dict(per_task.groupBy("length").agg(F.sum("n")).collect()), size)  # size rows at most
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                            .alias("first"))
    numbered = pieces.join(first, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("first") + F.col("nth")).alias("rank"))

    def place(batches):
        for batch in batches:
            found = plan.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, found)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                      "ids binary, sequence_id long, offset long")
