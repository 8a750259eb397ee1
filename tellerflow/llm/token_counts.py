"""Count a unigram tokenizer's tokens without building them.

A unigram tokenizer cuts a text into the vocabulary pieces with the highest
total score.  An Aho-Corasick automaton lists all pieces that end at each
character; a Viterbi pass keeps the best score and its number of pieces.  On
equal scores the cut with the longer last piece wins, as in the tokenizer.

Pieces never cross a word start (a space, written as U+2581), so each word is
counted on its own, and the counts of recent words are remembered.
"""

from __future__ import annotations

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> tuple[list[tuple[str, float]], bool]:
    """(piece, score) of a SentencePiece file, and whether it has pieces for single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return pieces, any(model.is_byte(i) for i in ids)


class Counter(dict):
    """Token counts of words, computed when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]], bytes_known: bool):
        super().__init__()
        self.pieces, self.bytes_known = pieces, bytes_known
        self.singles = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __reduce__(self):
        return Counter, (self.pieces, self.bytes_known)

    def __missing__(self, word: str) -> int:
        n = self[word] = self.count_word(SPACE + word)
        return n

    def count_word(self, word: str) -> int:
        """Pieces of the best cut of one word."""
        if not self.singles.issuperset(word):
            return self._count_with_unknown(word)
        # Every character is a piece, so every position is reached.
        best, count = [0.0], [0]
        reached = 0
        for end, (size, score) in self.automaton.iter(word):
            total = best[end + 1 - size] + score
            if end == reached:
                best.append(total)
                count.append(count[end + 1 - size] + 1)
                reached += 1
            elif total > best[reached]:
                best[reached] = total
                count[reached] = count[end + 1 - size] + 1
        return count[-1]

    def _count_with_unknown(self, word: str) -> int:
        n = len(word)
        best, count, ends_unknown = [None] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        best[0], settled = 0.0, 0

        def settle(upto):
            """Offer unknown characters, which come after all pieces with the same end."""
            for at in range(settled, upto):
                if word[at] not in self.singles:
                    score = best[at] + self.unknown
                    if best[at + 1] is None or score > best[at + 1]:
                        more = (len(word[at].encode()) if self.bytes_known
                                else 0 if ends_unknown[at] else 1)
                        best[at + 1], count[at + 1] = score, count[at] + more
                        ends_unknown[at + 1] = True

        for end, (size, score) in self.automaton.iter(word) if self.pieces else ():
            if end > settled:
                settle(end)
                settled = end
            start = end + 1 - size
            total = best[start] + score
            if best[end + 1] is None or total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[start] + 1
                ends_unknown[end + 1] = False
        settle(n)
        return count[n]

    def count(self, text: str) -> int:
        """Tokens of a text; words start at spaces, and the text starts a word."""
        if not text:
            return 0
        if len(self) > 1_000_000:
            self.clear()
        words = text.replace(SPACE, " ").split(" ")
        if len(words) > 1 and not words[0]:
            del words[0]
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, n_tokens) of every row, for the SentencePiece file ``vocabulary``.

    A NULL or empty text has no tokens.  The file is read where the job is
    started; its pieces (at most some hundred thousand) are sent to the tasks.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Counter(*read_vocabulary(vocabulary)))
    rows = docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit("")))
    return map_rows(rows, lambda part: {
        "doc_id": [r[0] for r in part], "n_tokens": [sent.value.count(r[1]) for r in part]},
        "doc_id long, n_tokens long", text_at=1)
