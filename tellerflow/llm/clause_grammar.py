"""Weighted finite-state transducers that decide what an insult or threat in a clause means.

A transducer reads one symbol at a time and writes one.  Three are composed:
``REPORTED`` marks what follows a word of reporting, ``NEGATED`` marks what
stands shortly after a negation, and ``MATCHED`` picks one insult or threat
of the clause and says which kind of match it is.  A threat must have a target
in its clause; an insult counts more with one.  Where a clause can be read in
several ways, the reading of the highest weight holds.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

WORDS = ("other", "insult", "threat", "target", "negation", "report")
KINDS = ("plain", "targeted", "negated", "reported", "threat")
TARGET_GAIN, HEDGED, REACH = 1.5, 0.5, 3

Step = tuple[str, float, Hashable]  # what is written, its factor, and the next state


@dataclass
class Transducer:
    """``arcs[state][symbol]`` lists the possible steps; a reading must stop in ``ends``."""

    start: Hashable
    ends: set
    arcs: dict[Hashable, dict[str, list[Step]]]

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this transducer writes."""
        made = Transducer((self.start, other.start), set(), {})
        open_ = [made.start]
        while open_:
            state = open_.pop()
            if state in made.arcs:
                continue
            a, b = state
            if a in self.ends and b in other.ends:
                made.ends.add(state)
            made.arcs[state] = {
                symbol: [(out, f * g, (x, y)) for mid, f, x in steps
                         for out, g, y in other.arcs[b].get(mid, ())]
                for symbol, steps in self.arcs[a].items()}
            open_ += [s[2] for steps in made.arcs[state].values() for s in steps]
        return made

    def best(self, clause: Iterable[tuple[str, float]]) -> tuple[float, str]:
        """Weight and kind of the heaviest reading of (symbol, weight) pairs; (0, "") for none.

        A step that writes a kind of match weighs its factor times the
        symbol's weight, and other steps weigh nothing.
        """
        held = {self.start: (0.0, "")}
        for symbol, weight in clause:
            after: dict[Hashable, tuple[float, str]] = {}
            for state, reading in held.items():
                for out, factor, to in self.arcs[state].get(symbol, ()):
                    new = (reading[0] + factor * weight, out) if out in KINDS else reading
                    if to not in after or new > after[to]:
                        after[to] = new
            held = after
        return max((r for s, r in held.items() if s in self.ends), default=(0.0, ""))


def _copying(symbols: Sequence[str], to: Hashable, changed: dict[str, list[Step]]) -> dict:
    """Arcs that write each symbol as it is and go to ``to``, but for the changed ones."""
    return {s: [(s, 1.0, to)] for s in symbols} | changed


def _marked(mark: str, to: Hashable) -> dict[str, list[Step]]:
    return {"insult": [(mark, 1.0, to)], "threat": [(mark, 1.0, to)]}


REPORTED = Transducer("own", {"own", "reported"}, {
    "own": _copying(WORDS, "own", {"report": [("other", 1.0, "reported")]}),
    "reported": _copying(WORDS, "reported", {
        "report": [("other", 1.0, "reported")]} | _marked("was_reported", "reported"))})

# The state is the number of words that the last negation still reaches.
NEGATED = Transducer(0, set(range(REACH + 1)), {
    left: _copying((*WORDS, "was_reported"), max(0, left - 1), {
        "negation": [("other", 1.0, REACH)]} | (_marked("was_negated", left - 1) if left else {}))
    for left in range(REACH + 1)})

_READ = ("other", "insult", "threat", "target", "was_reported", "was_negated")


def _matcher() -> Transducer:
    """States: nothing matched without or with a target so far, a target owed, and matched."""
    def skip(to, **changed):
        return {s: [("", 1.0, to)] + changed.get(s, []) for s in _READ}

    hedged = {"was_reported": [("reported", HEDGED, "matched")],
              "was_negated": [("negated", HEDGED, "matched")]}
    alone = skip("alone", **hedged, threat=[("threat", 1.0, "owed")], insult=[
        ("plain", 1.0, "matched"), ("targeted", TARGET_GAIN, "owed")])
    aimed = skip("aimed", **hedged, threat=[("threat", 1.0, "matched")],
                 insult=[("targeted", TARGET_GAIN, "matched")])
    return Transducer("alone", {"alone", "aimed", "matched"}, {
        "alone": alone | {"target": [("", 1.0, "aimed")]}, "aimed": aimed,
        "owed": skip("owed") | {"target": [("", 1.0, "matched")]}, "matched": skip("matched")})


MATCHED = _matcher()
CLAUSE = REPORTED.then(NEGATED).then(MATCHED)
