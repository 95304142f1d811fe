"""A weighted finite-state grammar for detecting abusive clauses.

Tokens are mapped to symbols. Five small transducers each apply one rule to rewrite and weight the symbol sequence,
and their composition is compiled into one deterministic transition table. Weights are multiplied across the cascade
and summed within a clause. A sixth runs first, in reverse, to mark quotations that precede their attribution.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    """Token classes used by the grammar. Members after ``LINE`` are only emitted by the transducers."""

    WORD = 0
    FILLER = auto()
    INTENSIFIER = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    VOW = auto()
    URGE = auto()
    SPEAKER = auto()
    TARGET = auto()
    OBJECT = auto()
    REFLEXIVE = auto()
    POSSESSIVE = auto()
    VICTIM = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    CITATION = auto()
    PAUSE = auto()
    STOP = auto()
    LINE = auto()
    MENACE = auto()
    COMMAND = auto()
    ABUSE = auto()
    THREAT = auto()


CLAUSE_ENDS = frozenset({Symbol.PAUSE, Symbol.STOP, Symbol.LINE})
MATCH_KINDS = {Symbol.ABUSE: "insult", Symbol.THREAT: "threat"}

# (state, input symbol) pairs that complete a threat.
_THREATS = frozenset(
    {
        ("menace", Symbol.TARGET),
        ("menace", Symbol.OBJECT),
        ("object", Symbol.MENACE),
        ("menaced owner", Symbol.VICTIM),
        ("command", Symbol.REFLEXIVE),
    }
)

# Closed word classes in English, German, French and Spanish, plus punctuation. VOW expresses intent without a
# separate first-person pronoun, and OBJECT is a target that may precede its verb.
WORD_CLASSES = {
    Symbol.FILLER: (
        "a all am an and are be been down have is or the think to was were bist ein eine ist sind es est un une eres"
    ),
    Symbol.INTENSIFIER: (
        "absolute complete fucking just really so such total utter very echt sehr tellement très muy tan"
    ),
    Symbol.HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    Symbol.INTENT: "going gonna shall wanna want will",
    Symbol.VOW: "i'll we'll werde werden allons vais vamos voy",
    Symbol.URGE: "go please should",
    Symbol.SPEAKER: "i i'm i've im we we're ich wir je nous yo",
    Symbol.TARGET: "u ya you you're youre dir du toi tu tú usted",
    Symbol.OBJECT: "dich euch te vous",
    Symbol.REFLEXIVE: "yourself yourselves",
    Symbol.POSSESSIVE: "your",
    Symbol.VICTIM: "children daughter dog face family father home house husband kids life mother son wife",
    Symbol.NEGATION: (
        "ain't aren't can't cannot didn't don't dont isn't never no not wasn't weren't won't wouldn't "
        "kein keine nicht jamais pas nunca"
    ),
    Symbol.REPORT: "called claimed quoted reported said says shouted told wrote yelled nannte sagte dit dijo llamó",
    Symbol.QUOTE: '" « » “ ” „',
    Symbol.PAUSE: ", : but aber mais pero",
    Symbol.STOP: "! . ; ?",
}

INTENSIFIED = 1.5
TARGETED = 3.0
THREATENED = 10.0
NEGATED = 0.02
REPORTED = 0.03

# Maximum number of tokens between a quotation and its reporting verb.
_ATTRIBUTION_REACH = 4

State = Hashable


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``step(state, symbol)`` returns the next state, an output and a weight."""

    start: State
    step: Callable[[State, Symbol], tuple[State, Symbol, float]]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this transducer's output into ``other``."""

        def step(state: State, symbol: Symbol) -> tuple[State, Symbol, float]:
            first_state, intermediate, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(state[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def tabulate(self) -> list[list[tuple[int, str | None, float]]]:
        """Build the transition table for all reachable states, with the start state at index 0.

        ``table[state][symbol]`` holds the next state, the match kind (or None) and the weight.
        """
        states, table = [self.start], []
        for state in states:
            arcs = [
                self.step(state, symbol) for symbol in Symbol if symbol <= Symbol.LINE
            ]
            states.extend(
                dict.fromkeys(
                    next_state for next_state, _, _ in arcs if next_state not in states
                )
            )
            table.append(
                [
                    (states.index(next_state), MATCH_KINDS.get(output), weight)
                    for next_state, output, weight in arcs
                ]
            )
        return table


def _insult_transition(
    intensified: bool, symbol: Symbol
) -> tuple[State, Symbol, float]:
    """Rewrite ``INSULT`` as ``ABUSE``, with a higher weight after an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, INTENSIFIED if intensified else 1.0
    return (
        symbol == Symbol.INTENSIFIER or intensified and symbol == Symbol.FILLER,
        symbol,
        1.0,
    )


def _threat_transition(mood: str, symbol: Symbol) -> tuple[State, Symbol, float]:
    """Rewrite a violent verb as ``MENACE`` after stated intent, or as ``COMMAND`` if it is urged or starts a clause.

    Intent carries across another verb directed at the target, as in "I will find you and hurt you".
    """
    if symbol == Symbol.HARM:
        output_by_mood = {
            "announced": Symbol.MENACE,
            "denied": Symbol.MENACE,
            "opening": Symbol.COMMAND,
        }
        return "plain", output_by_mood.get(mood, Symbol.WORD), 1.0
    match mood, symbol:
        case (
            _,
            Symbol.PAUSE | Symbol.STOP | Symbol.LINE | Symbol.QUOTE | Symbol.CITATION,
        ):
            mood = "opening"
        case ("opening" | "addressed", Symbol.URGE) | ("opening", Symbol.INTENSIFIER):
            mood = "opening"
        case (
            (_, Symbol.VOW)
            | ("speaker", Symbol.INTENT | Symbol.URGE)
            | ("acting", Symbol.TARGET)
        ):
            mood = "announced"
        case "speaker" | "announced", Symbol.NEGATION:
            mood = "denied"
        case "announced", Symbol.WORD:
            mood = "acting"
        case "announced" | "denied", _:
            mood = "plain" if symbol in (Symbol.WORD, Symbol.VICTIM) else mood
        case "speaker" | "addressed", Symbol.FILLER | Symbol.INTENSIFIER:
            pass
        case _:
            mood = {Symbol.SPEAKER: "speaker", Symbol.TARGET: "addressed"}.get(
                symbol, "plain"
            )
    return mood, symbol, 1.0


def _target_transition(seen: str, symbol: Symbol) -> tuple[State, Symbol, float]:
    """Up-weight targeted abuse, and emit ``THREAT`` only when a violent verb has a target as its object."""
    if (seen, symbol) in _THREATS:
        return "target", Symbol.THREAT, THREATENED
    match symbol:
        case Symbol.ABUSE if seen in ("target", "object", "menaced owner"):
            return seen, symbol, TARGETED
        case Symbol.WORD | Symbol.VICTIM:
            return "nothing", Symbol.WORD, 1.0
        case Symbol.PAUSE | Symbol.STOP | Symbol.LINE:
            seen = "nothing"
        case Symbol.POSSESSIVE if seen == "menace":
            seen = "menaced owner"
        case Symbol.TARGET | Symbol.REFLEXIVE | Symbol.POSSESSIVE:
            seen = "target"
        case Symbol.OBJECT | Symbol.MENACE | Symbol.COMMAND:
            seen = symbol.name.lower()
    return seen, symbol, 1.0


def _negation_transition(negated: bool, symbol: Symbol) -> tuple[State, Symbol, float]:
    """Down-weight matches after a negation, until the next ordinary word or the end of the clause."""
    if symbol == Symbol.WORD or symbol in CLAUSE_ENDS:
        return False, symbol, 1.0
    return (
        negated or symbol == Symbol.NEGATION,
        symbol,
        NEGATED if negated and symbol in MATCH_KINDS else 1.0,
    )


def _reported_speech_transition(
    voice: str, symbol: Symbol
) -> tuple[State, Symbol, float]:
    """Down-weight reported speech until the end of the sentence or quotation. Self-quotations keep full weight."""
    weight = (
        REPORTED if voice in ("reported", "quoted") and symbol in MATCH_KINDS else 1.0
    )
    match voice, symbol:
        case (_, Symbol.LINE) | ("quoted", Symbol.QUOTE) | ("reported", Symbol.STOP):
            voice = "own"
        case ("reported", Symbol.QUOTE) | (_, Symbol.CITATION):
            voice = "quoted"
        case "own", Symbol.REPORT:
            voice = "reported"
        case "speaker", Symbol.FILLER | Symbol.INTENSIFIER:
            pass
        case "own" | "speaker", _:
            voice = "speaker" if symbol == Symbol.SPEAKER else "own"
    return voice, symbol, weight


def _attribution_transition(
    lookahead: int | None, symbol: Symbol
) -> tuple[State, Symbol, float]:
    """Scan in reverse for a quotation within ``lookahead`` tokens of a reporting verb. The state is None inside it."""
    if lookahead is None:
        return (
            (0, Symbol.CITATION, 1.0) if symbol == Symbol.QUOTE else (None, symbol, 1.0)
        )
    if symbol == Symbol.REPORT:
        return _ATTRIBUTION_REACH + 1, symbol, 1.0
    if lookahead and symbol == Symbol.QUOTE:
        return None, symbol, 1.0
    return (
        0 if symbol in (Symbol.SPEAKER, Symbol.STOP) else max(lookahead - 1, 0),
        symbol,
        1.0,
    )


def mark_citations(symbols: Sequence[Symbol]) -> Sequence[Symbol]:
    """Replace the opening quote with ``CITATION`` for each quotation in a line that is followed by its attribution."""
    if Symbol.QUOTE not in symbols:
        return symbols
    state, marked = 0, []
    for symbol in reversed(symbols):
        state, output, _ = _attribution_transition(state, symbol)
        marked.append(output)
    return marked[::-1]


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer("opening", _threat_transition),
    Transducer("nothing", _target_transition),
    Transducer(False, _negation_transition),
    Transducer("own", _reported_speech_transition),
)


def build_transition_table() -> list[list[tuple[int, str | None, float]]]:
    """Compose the five transducers and compile them into a transition table."""
    return reduce(Transducer.compose, CASCADE).tabulate()
