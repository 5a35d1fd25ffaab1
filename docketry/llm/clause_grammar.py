"""A weighted finite-state grammar for detecting abusive clauses.

A cascade of five small transducers processes a text's token classes, each consuming the previous
one's output. *Insult* and *threat* detect attacks. *Negation* and *reported speech* down-weight attacks
in their scope. *Target* weights the whole clause by who it refers to. The transducers are composed
into one transition table, so text is scanned in a single pass. A clause's score is the sum of its
attack weights multiplied by the weight of its closing arc.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Input token classes, followed by the symbols that only transducers emit."""

    (
        WORD,
        INSULT,
        INTENSIFIER,
        HARM,
        INTENT,
        TARGET,
        SELF,
        NEGATION,
        REPORT,
        QUOTE,
        STOP,
        LINE,
    ) = range(12)
    SPEAKER, AUXILIARY, DENIAL, PAUSE = range(12, 16)
    ATTACK, THREAT = range(16, 18)


# English words and punctuation by token class. Contractions are split at the apostrophe, hence "ll" and "t".
GRAMMAR_WORDS = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Symbol.HARM: "beat burn destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "gonna going ll shall should wanna want will",
    Symbol.TARGET: "he her him she them they u you your yours yourself yourselves",
    Symbol.SELF: "me my myself",
    Symbol.SPEAKER: "i we",
    Symbol.AUXILIARY: "already also always d had have just often only ve",
    Symbol.NEGATION: "hardly neither never nobody nor not t",
    Symbol.DENIAL: "no",
    Symbol.REPORT: "alleged called claimed quoted replied said says shouted testified told tweeted wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", :",
    Symbol.STOP: ". ! ? ;",
    Symbol.LINE: "\n",
}

_ATTACKS = (Symbol.ATTACK, Symbol.THREAT)
_CLAUSE_ENDS = (Symbol.STOP, Symbol.LINE)
_NEGATION_SCOPE = 4
_MAX_THREAT_GAP = 2


class Transducer(NamedTuple):
    """A ``start`` state and a transition function ``arc``: ``(state, symbol) -> (next_state, output, weight)``."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


class Clause(NamedTuple):
    """A matched clause, with its token span ``[start, stop)`` and its weight."""

    start: int
    stop: int
    weight: float


def _insult_transition(stressed: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    if symbol == Symbol.INSULT:
        return False, Symbol.ATTACK, 1.25 if stressed else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(
    state: tuple[bool, bool, int], symbol: Symbol
) -> tuple[tuple[bool, bool, int], Symbol, float]:
    """Match a harm verb followed by a target, allowing short gaps. A preceding intent word raises the weight."""
    has_intent, has_harm_verb, remaining_gap = state
    if symbol == Symbol.INTENT:
        return (True, False, _MAX_THREAT_GAP), symbol, 1.0
    if symbol == Symbol.HARM:
        return (has_intent, True, _MAX_THREAT_GAP), symbol, 1.0
    if symbol == Symbol.TARGET and has_harm_verb:
        return (False, False, 0), Symbol.THREAT, 2.0 if has_intent else 0.5
    within_gap = remaining_gap > 0 and symbol not in _CLAUSE_ENDS
    return (
        (
            (has_intent, has_harm_verb and symbol != Symbol.PAUSE, remaining_gap - 1)
            if within_gap
            else (False, False, 0)
        ),
        symbol,
        1.0,
    )


def _negation_transition(
    state: tuple[int, bool], symbol: Symbol
) -> tuple[tuple[int, bool], Symbol, float]:
    """Down-weight attacks within a few tokens after a negation, stopping at a comma, colon or clause end.

    "No" directly before a target or speaker pronoun is treated as an answer rather than a negation.
    """
    remaining_scope, after_no = state
    if symbol in (Symbol.NEGATION, Symbol.DENIAL):
        return (_NEGATION_SCOPE, symbol == Symbol.DENIAL), symbol, 1.0
    ends_scope = symbol in (*_CLAUSE_ENDS, Symbol.PAUSE) or (
        after_no and symbol in (Symbol.TARGET, Symbol.SPEAKER)
    )
    return (
        (0 if ends_scope else max(remaining_scope - 1, 0), False),
        symbol,
        0.1 if remaining_scope and symbol in _ATTACKS else 1.0,
    )


def _reported_speech_transition(
    state: tuple[bool, Symbol, bool], symbol: Symbol
) -> tuple[tuple, Symbol, float]:
    """Down-weight attacks in reported or quoted speech, unless the speaker is reporting their own words.

    A reporting verb's scope is the rest of its clause. A quotation ends at its closing quote or line break.
    """
    after_speaker, attribution, in_quote = state
    is_reported_speech = attribution == Symbol.REPORT or (
        in_quote and attribution != Symbol.SPEAKER
    )
    if symbol == Symbol.REPORT:
        attribution = (
            Symbol.SPEAKER
            if after_speaker and not is_reported_speech
            else Symbol.REPORT
        )
    elif symbol in _CLAUSE_ENDS:
        attribution = Symbol.WORD
    after_speaker = symbol == Symbol.SPEAKER or (
        after_speaker and symbol == Symbol.AUXILIARY
    )
    in_quote = in_quote != (symbol == Symbol.QUOTE) and symbol != Symbol.LINE
    return (
        (after_speaker, attribution, in_quote),
        symbol,
        0.25 if is_reported_speech and symbol in _ATTACKS else 1.0,
    )


def _target_transition(about: Symbol, symbol: Symbol) -> tuple[Symbol, Symbol, float]:
    if symbol in _CLAUSE_ENDS:
        return (
            Symbol.WORD,
            symbol,
            {Symbol.TARGET: 2.0, Symbol.SELF: 0.5}.get(about, 1.0),
        )
    if symbol in (Symbol.TARGET, Symbol.THREAT):
        return Symbol.TARGET, symbol, 1.0
    return (
        (
            Symbol.SELF
            if symbol in (Symbol.SELF, Symbol.SPEAKER) and about == Symbol.WORD
            else about
        ),
        symbol,
        1.0,
    )


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer((False, False, 0), _threat_transition),
    Transducer((0, False), _negation_transition),
    Transducer((False, Symbol.WORD, False), _reported_speech_transition),
    Transducer(Symbol.WORD, _target_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def transition(state: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
        first_state, intermediate_symbol, first_weight = first.arc(state[0], symbol)
        second_state, output_symbol, second_weight = second.arc(
            state[1], intermediate_symbol
        )
        return (first_state, second_state), output_symbol, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


class Grammar:
    """The composition of ``transducers``, compiled into a transition table over its reachable states."""

    def __init__(self, transducers: Sequence[Transducer] = CASCADE):
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self.arcs = []
        for state in states:
            transitions = []
            for symbol in Symbol:
                next_state, output_symbol, weight = composed.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                transitions.append(
                    (
                        state_ids[next_state],
                        output_symbol in _ATTACKS,
                        output_symbol in _CLAUSE_ENDS,
                        weight,
                    )
                )
            self.arcs.append(transitions)

    def clauses(self, tokens: Iterable[tuple[int, float]]) -> Iterator[Clause]:
        """Yield clauses containing an attack, given ``(class, weight)`` tokens. The last token must end a clause."""
        state, start, attack_score = 0, 0, 0.0
        for position, (symbol, token_weight) in enumerate(tokens):
            state, is_attack, is_clause_end, weight = self.arcs[state][symbol]
            if is_attack:
                attack_score += weight * token_weight
            elif is_clause_end:
                if attack_score:
                    yield Clause(start, position, attack_score * weight)
                start, attack_score = position + 1, 0.0
