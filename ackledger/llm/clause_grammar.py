"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each annotate a sentence's tokens with marks, and are composed into one deterministic transducer.
A match's weight is the product of its marks' weights, so "you are an idiot" scores much higher than
"you are not an idiot", "she said he is an idiot" or the word alone.
"""

import re
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import reduce

Marks = frozenset[str]

# Default score multiplier for each mark, before any training.
MARK_WEIGHTS = {
    "aimed": 1.6,
    "stacked": 1.2,
    "negated": 0.25,
    "reported": 0.35,
    "without intent": 0.3,
    "without victim": 0.1,
}

# Built-in lexicons of abusive words (no training needed) and closed word classes in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum stupid trash worthless
    abschaum arschloch dummkopf trottel versager
    abruti connard connasse crétin imbécile ordure
    estúpida estúpido gilipollas idiota imbécil
""".split()
VIOLENT_VERBS = """
    destroy hurt kill murder punch shoot stab strangle
    erschießen töten umbringen
    frapper tuer
    golpear matar
""".split()
_WORD_CLASSES = {
    "person": "you your yours yourself u he she him her they them du dich dir ihr euch tu te toi vous tú eres usted",
    "intent": "will ll gonna going shall should hope wanna werde werden vais allons voy vamos",
    "negation": "not no never nobody isn aren ain wasn weren don doesn wouldn nicht kein keine nie pas jamais nunca",
    "report": "said says called calls wrote writes quoted claimed told sagte nannte dit traité dijo llamó",
    "quote": '" “ ” „ « »',
    "pause": ", ; : but aber mais pero",
}
_CLASS_OF = {
    word: word_class
    for word_class, words in _WORD_CLASSES.items()
    for word in words.split()
}
_CLASS_OF |= dict.fromkeys(".!?\n", "stop") | dict.fromkeys(VIOLENT_VERBS, "violence")

GRAMMAR_WORDS = frozenset(_CLASS_OF)

_TOKEN = re.compile(r'\w+|[.!?\n,;:"“”„«»]')
_CLAUSE_DELIMITERS = frozenset({"stop", "pause", "quote"})
_NEGATION_SCOPE_WORDS = 4


@dataclass(frozen=True)
class Transducer:
    """A deterministic finite-state transducer. ``step`` maps (state, input marks) to (next state, output marks)."""

    start: Hashable
    step: Callable[[Hashable, Marks], tuple[Hashable, Marks]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output to ``other``."""

        def step(states: tuple, marks: Marks) -> tuple[tuple, Marks]:
            first_state, intermediate_marks = self.step(states[0], marks)
            second_state, output_marks = other.step(states[1], intermediate_marks)
            return (first_state, second_state), output_marks

        return Transducer((self.start, other.start), step)

    def table(self, alphabet: set[str]) -> list[dict[str, tuple[int, Marks]]]:
        """Build the transition table for all reachable states. State 0 is the start state."""
        states, transitions = [self.start], []
        for state in states:
            transitions.append({})
            for symbol in sorted(alphabet):
                next_state, output_marks = self.step(state, frozenset({symbol}))
                if next_state not in states:
                    states.append(next_state)
                transitions[-1][symbol] = states.index(next_state), output_marks
        return transitions


def _add_marks(marks: Marks, conditions: dict[str, bool]) -> Marks:
    return marks | {mark for mark, applies in conditions.items() if applies}


def _insult_transition(after_insult: bool, marks: Marks) -> tuple[bool, Marks]:
    """Mark an abusive word as a match, and as "stacked" if it directly follows another."""
    is_insult = "abuse" in marks
    return is_insult, _add_marks(
        marks, {"match": is_insult, "stacked": is_insult and after_insult}
    )


def _threat_transition(intends: bool, marks: Marks) -> tuple[bool, Marks]:
    """Mark a violent verb as a match, down-weighted unless an intent word precedes it in the clause."""
    is_violent = "violence" in marks
    output_marks = _add_marks(
        marks, {"match": is_violent, "without intent": is_violent and not intends}
    )
    return (
        "intent" in marks or (intends and not marks & _CLAUSE_DELIMITERS),
        output_marks,
    )


def _target_transition(has_person: bool, marks: Marks) -> tuple[bool, Marks]:
    """Mark whether a clause targets a person. Emits at the clause end, as the target may precede or follow a match."""
    if marks & _CLAUSE_DELIMITERS:
        return False, _add_marks(marks, {"clause end": True, "aimed": has_person})
    return has_person or "person" in marks, marks


def _negation_transition(reach: int, marks: Marks) -> tuple[int, Marks]:
    """Mark matches as negated within `_NEGATION_SCOPE_WORDS` words after a negation in the same clause."""
    remaining = (
        _NEGATION_SCOPE_WORDS
        if "negation" in marks
        else 0 if marks & _CLAUSE_DELIMITERS else max(0, reach - 1)
    )
    return remaining, _add_marks(marks, {"negated": reach > 0 and "match" in marks})


def _reported_speech_transition(
    state: tuple[bool, bool], marks: Marks
) -> tuple[tuple[bool, bool], Marks]:
    """Mark matches inside quotes or after a reporting verb as reported. The state resets at the end of a sentence."""
    in_quote, in_report = state
    next_state = (
        (False, False)
        if "stop" in marks
        else (in_quote != ("quote" in marks), in_report or "report" in marks)
    )
    return next_state, _add_marks(
        marks, {"reported": (in_quote or in_report) and "match" in marks}
    )


_GRAMMAR = reduce(
    Transducer.then,
    [
        Transducer(False, _insult_transition),
        Transducer(False, _threat_transition),
        Transducer(False, _target_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    ],
).table({"word", "abuse", *_CLASS_OF.values()})


def find_clause_matches(
    text: str, is_abusive: Callable[[str], object]
) -> Iterator[tuple[str, Marks]]:
    """Yield the word and the applicable `MARK_WEIGHTS` keys for each insult or threat in lowercase text."""
    state, pending_matches = 0, []
    for token in _TOKEN.findall(text + "."):
        state, marks = _GRAMMAR[state][
            _CLASS_OF.get(token) or ("abuse" if is_abusive(token) else "word")
        ]
        if "match" in marks:
            pending_matches.append((token, marks))
        elif pending_matches and "clause end" in marks:
            for word, word_marks in pending_matches:
                all_marks = _add_marks(
                    word_marks | marks,
                    {
                        "without victim": "violence" in word_marks
                        and "aimed" not in marks
                    },
                )
                yield word, all_marks.intersection(MARK_WEIGHTS)
            pending_matches = []
