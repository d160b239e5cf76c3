"""A pattern grammar of five composed transducers that scores clauses for abusive language.

A clause is a string with one symbol per word. Each path through the grammar selects one abusive word and tags it
as a *match*, which later transducers weight by context. For example, "you are an idiot" scores 3, "what an
idiot" 1, "you are not an idiot" 0.3, and "kill the process" 0. A *doubtful* word also has a harmless meaning
and is disambiguated by context: "you are trash" scores 3 and "take out the trash" 0.2.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

from closebook.llm.toxicity.transducer import Arc, Transducer

# Word and punctuation symbols, followed by the two match markers.
PLAIN, INSULT, VIOLENCE, INTENT, TARGET, NEGATOR, REPORTING = "wivftnr"
DOUBTFUL_INSULT, DOUBTFUL_VIOLENCE, ARTICLE, COPULA = "dgac"
OPEN_QUOTE, CLOSE_QUOTE, COMMA, CLAUSE_END = "(),."
_SLUR, _MENACE = _MATCHES = "SM"

# Pattern weights.
STATED_THREAT = 1.5
BARE_THREAT = 0.8
AIMED = 3.0
NEGATED = 0.1
REPORTED = 0.3
LITERAL, IDIOM = 0.2, 0.05

# Scopes in words: how far ahead each trigger word applies, and how far after a match its target may appear.
_INTENT_REACH = 3
_TARGET_REACH = 4
_NEGATOR_REACH = 3
_REPORTING_REACH = 8
_OBJECT_REACH = 2

# Symbols allowed between a target and an insult, as in "you are not such a stupid clown".
_NAME_CALLING_SYMBOLS = (ARTICLE, COPULA, NEGATOR, INSULT, DOUBTFUL_INSULT)
# After a verb, this sequence indicates an indirect object, as in "shoot you an email".
_INDIRECT_OBJECT_SEQUENCE = TARGET + ARTICLE
_QUOTATION = re.compile(r"\([^()]*\)")

_CLAUSE_CACHE_SIZE = 1 << 16
_MAX_CACHED_CLAUSE_WORDS = 64


def score_clauses(symbols: str) -> list[float]:
    """Return the weight of each clause containing an abusive word. A closed quotation may span multiple clauses."""
    symbols = _QUOTATION.sub(
        lambda match: match[0].replace(CLAUSE_END, CLAUSE_END + OPEN_QUOTE), symbols
    )
    return [
        (
            _cached_clause_weight(clause)
            if len(clause) <= _MAX_CACHED_CLAUSE_WORDS
            else GRAMMAR.weight(clause)
        )
        for clause in symbols.split(CLAUSE_END)
        if INSULT in clause
        or VIOLENCE in clause
        or DOUBTFUL_INSULT in clause
        or DOUBTFUL_VIOLENCE in clause
    ]


def _build_insult_transducer() -> Transducer:
    """Build a transducer that matches at most one insult. Ambiguous insults get full weight only in name-calling."""

    def arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        has_match, is_name_calling = state
        yield symbol, 1.0, (
            has_match,
            not has_match
            and (
                symbol == TARGET or is_name_calling and symbol in _NAME_CALLING_SYMBOLS
            ),
        )
        if symbol in (INSULT, DOUBTFUL_INSULT) and not has_match:
            yield _SLUR, 1.0 if symbol == INSULT or is_name_calling else LITERAL, (
                True,
                False,
            )

    return Transducer((False, False), arcs)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that matches one violent word if no insult matched. Stated intent increases the weight.

    The state is the remaining intent scope before the match, and the symbols needed to complete an idiom after it.
    """

    def arcs(state: int | str, symbol: str) -> Iterator[Arc]:
        if isinstance(state, str):
            if symbol != _SLUR:
                yield symbol, IDIOM if state == symbol else 1.0, (
                    state[1:] if state.startswith(symbol) else ""
                )
            return
        yield symbol, 1.0, (
            ""
            if symbol == _SLUR
            else _update_scope(state, symbol == INTENT, _INTENT_REACH)
        )
        if symbol in (VIOLENCE, DOUBTFUL_VIOLENCE):
            yield _MENACE, STATED_THREAT if state else BARE_THREAT, (
                "" if symbol == VIOLENCE else _INDIRECT_OBJECT_SEQUENCE
            )

    return Transducer(0, arcs, lambda state: float(isinstance(state, str)))


def _build_target_transducer() -> Transducer:
    """Build a transducer that upweights targeted matches. A violent word counts only if its object is a person."""

    def arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        pending_match, scope = state
        if symbol == _SLUR and scope or pending_match and symbol == TARGET:
            yield symbol, AIMED, ("", 0)
        elif symbol in _MATCHES:
            yield symbol, 1.0, (symbol, _OBJECT_REACH)
        elif pending_match and scope > 1:
            yield symbol, 1.0, (pending_match, scope - 1)
        elif pending_match != _MENACE:
            yield symbol, 1.0, (
                "",
                _update_scope(scope, symbol == TARGET, _TARGET_REACH),
            )

    return Transducer(("", 0), arcs, lambda state: float(state[0] != _MENACE))


def _build_negation_transducer() -> Transducer:
    """Build a transducer that downweights matches within a negator's scope. A comma ends the scope."""

    def arcs(scope: int, symbol: str) -> Iterator[Arc]:
        weight = NEGATED if scope and symbol in _MATCHES else 1.0
        yield symbol, weight, (
            0
            if symbol == COMMA
            else _update_scope(scope, symbol == NEGATOR, _NEGATOR_REACH)
        )

    return Transducer(0, arcs)


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights matches inside quotes or after a reporting verb."""

    def arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
        in_quote, scope = state
        weight = REPORTED if (in_quote or scope) and symbol in _MATCHES else 1.0
        in_quote = symbol == OPEN_QUOTE or in_quote and symbol != CLOSE_QUOTE
        yield symbol, weight, (
            in_quote,
            _update_scope(scope, symbol == REPORTING, _REPORTING_REACH),
        )

    return Transducer((False, 0), arcs)


def _update_scope(remaining: int, reset: bool, max_scope: int) -> int:
    return max_scope if reset else max(remaining - 1, 0)


CASCADE = (
    _build_insult_transducer(),
    _build_threat_transducer(),
    _build_target_transducer(),
    _build_negation_transducer(),
    _build_reported_speech_transducer(),
)
GRAMMAR = reduce(Transducer.compose, CASCADE)

_cached_clause_weight = lru_cache(_CLAUSE_CACHE_SIZE)(GRAMMAR.weight)
