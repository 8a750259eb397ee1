"""The clause grammar against its transducers run one after the other.  All sentences are made up."""

from itertools import product

import pytest

from tellerflow.llm.clause_grammar import CLAUSE, KINDS, MATCHED, NEGATED, REPORTED, WORDS
from tellerflow.llm.toxicity import Grammar, tokens_of

LEXICON = Grammar({"idiot": 3.0, "moron": 2.0})


def outputs(machine, symbols):
    """All (written symbols, factors) of one transducer, by trying every path."""
    found = [(machine.start, (), ())]
    for s in symbols:
        found = [(to, out + (o,), factors + (f,)) for state, out, factors in found
                 for o, f, to in machine.arcs[state].get(s, ())]
    return [(out, factors) for state, out, factors in found if state in machine.ends]


def test_composition_equals_one_transducer_after_the_other():
    weights = dict(zip(WORDS, (0.0, 3.0, 4.0, 0.0, 0.0, 0.0), strict=True))
    for clause in product(WORDS, repeat=5):
        readings = [(0.0, "")]
        for first, _ in outputs(REPORTED, clause):
            for second, _ in outputs(NEGATED, first):
                for kinds, factors in outputs(MATCHED, second):
                    readings += [(f * weights[s], k) for s, k, f in
                                 zip(clause, kinds, factors, strict=True) if k in KINDS]
        assert CLAUSE.best([(s, weights[s]) for s in clause]) == max(readings), clause


@pytest.mark.parametrize("sentence, kind", [
    ("this idiot will kill time", "plain"),
    ("you are an idiot", "targeted"),
    ("an idiot is what you are", "targeted"),
    ("You aren't an idiot", "negated"),
    ("you aren’t an idiot", "negated"),
    ("he said you are an idiot", "reported"),
    ("you are not an idiot but a real moron", "targeted"),
    ("i will kill you", "threat"),
    ("i will kill time", ""),
    ("", ""),
])
def test_sentences_are_read_as_meant(sentence, kind):
    assert CLAUSE.best([LEXICON._symbol(t) for t in tokens_of(sentence)])[1] == kind


def test_clauses_are_matched_one_by_one():
    found = LEXICON.features("You are here. What an idiot! Nothing; i will kill you.")
    by_kind = dict(zip(KINDS, found, strict=False))
    assert by_kind["plain"] > 0 and by_kind["threat"] > 0 and by_kind["targeted"] == 0
