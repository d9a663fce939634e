"""Grammar for detecting abusive clauses: word classes and five weighted transducers over them.

The insult and threat transducers each select one input word and rewrite it as the focus symbol. The target,
negation and reported-speech transducers then weight the focus by its context. Each path through the composed
transducer is therefore one interpretation of one abusive word in its clause.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from tabselect.llm.transducers import Arc, Transducer

INSULT = "I"
VIOLENCE = "V"
INTENT = "W"
TARGET = "T"
NEGATION = "N"
REPORT = "R"
QUOTE = '"'
PAUSE = ","
STOP = "."
PLAIN = "_"
FOCUS = "*"
ALPHABET = (
    INSULT
    + VIOLENCE
    + INTENT
    + TARGET
    + NEGATION
    + REPORT
    + QUOTE
    + PAUSE
    + STOP
    + PLAIN
    + FOCUS
)

# Number of following words that an intent, target or negation cue applies to.
CONTEXT_WINDOW = 4

# Lexicon for each word class, in English, German, French and Spanish.
WORD_CLASSES = {
    INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb filth fool freak garbage idiot idiots
        imbecile jerk liar loser losers moron morons pathetic pig scum stupid trash ugly useless vermin worthless
        abschaum arschloch dumm dummkopf trottel versager
        abruti connard crétin imbécile minable ordure salaud
        basura estúpido gilipollas idiota imbécil inútil pendejo""",
    VIOLENCE: """
        beat burn destroy hang hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        buter frapper tuer
        golpear matar""",
    INTENT: "going gonna i'll shall should wanna want we'll will  werde werden  allons vais  vamos voy",
    TARGET: """
        her him she them they u you you're your yourself
        dich dir du euch ihr
        te toi tu vous
        eres tú usted""",
    NEGATION: """
        ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie niemals
        jamais pas
        jamás nunca""",
    REPORT: """
        accused alleged called claimed quoted reported said says shouted told tweeted wrote
        nannte sagte schrieb
        dit écrit traité
        dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; but aber sondern mais pero sino",
    STOP: ". ! ?",
}

_DONE = "done"


@dataclass(frozen=True)
class RuleWeights:
    """Context-dependent multipliers applied to the weight of an abusive word."""

    aimed: float = 3.0
    negated: float = 0.1
    reported: float = 0.15
    without_intent: float = 0.1


def _update_cue_window(
    remaining: int, symbol: str, cue: str, reset_symbols: str
) -> int:
    """Return the number of words remaining in the latest cue's window after consuming ``symbol``."""
    if symbol == cue:
        return CONTEXT_WINDOW
    return 0 if symbol in reset_symbols else max(remaining - 1, 0)


def build_insult_transducer() -> Transducer:
    """Build a transducer that marks one insult as the focus."""

    def transition(has_focus: bool, symbol: str) -> Iterator[Arc]:
        yield Arc(symbol, has_focus)
        if symbol == INSULT and not has_focus:
            yield Arc(FOCUS, True)

    return Transducer.of(ALPHABET, [False], transition, bool)


def build_threat_transducer(no_intent_weight: float) -> Transducer:
    """Build a transducer that marks one violent verb, at full weight only shortly after an intent cue like "will"."""

    def transition(state: int | str, symbol: str) -> Iterator[Arc]:
        if state == _DONE:
            yield Arc(symbol, _DONE)
            return
        yield Arc(symbol, _update_cue_window(state, symbol, INTENT, PAUSE + STOP))
        if symbol == VIOLENCE:
            yield Arc(FOCUS, _DONE, 1.0 if state else no_intent_weight)

    return Transducer.of(ALPHABET, [0], transition, lambda state: state == _DONE)


def build_target_transducer(target_weight: float) -> Transducer:
    """Build a transducer that upweights a focus with a target pronoun shortly before it or in the next two words."""

    def transition(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
        has_focus, remaining = state
        if (symbol == FOCUS or (has_focus and symbol == TARGET)) and remaining:
            yield Arc(symbol, (True, 0), target_weight)
        elif symbol == FOCUS:
            yield Arc(symbol, (True, 2))
        elif has_focus:
            yield Arc(symbol, (True, 0 if symbol == STOP else max(remaining - 1, 0)))
        else:
            yield Arc(
                symbol, (False, _update_cue_window(remaining, symbol, TARGET, STOP))
            )

    return Transducer.of(ALPHABET, [(False, 0)], transition)


def build_negation_transducer(negation_weight: float) -> Transducer:
    """Build a transducer that downweights a focus shortly after a negation, unless a comma or "but" separates them."""

    def transition(remaining: int, symbol: str) -> Iterator[Arc]:
        weight = negation_weight if symbol == FOCUS and remaining else 1.0
        yield Arc(
            symbol,
            _update_cue_window(remaining, symbol, NEGATION, PAUSE + STOP),
            weight,
        )

    return Transducer.of(ALPHABET, [0], transition)


def build_reported_speech_transducer(reported_weight: float) -> Transducer:
    """Build a transducer that downweights a focus inside quotes or after a reporting verb in the same sentence."""

    def transition(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        in_quotes, in_reported_speech = state
        next_state = (
            in_quotes != (symbol == QUOTE),
            symbol == REPORT or (in_reported_speech and symbol != STOP),
        )
        yield Arc(
            symbol,
            next_state,
            reported_weight if symbol == FOCUS and any(state) else 1.0,
        )

    return Transducer.of(ALPHABET, [(False, False)], transition)


def build_abuse_grammar(weights: RuleWeights = RuleWeights()) -> Transducer:
    """Compose the union of the insult and threat transducers with the target, negation and reported-speech rules."""
    context_rules = [
        build_target_transducer(weights.aimed),
        build_negation_transducer(weights.negated),
        build_reported_speech_transducer(weights.reported),
    ]
    return reduce(
        Transducer.compose,
        context_rules,
        build_insult_transducer().union(
            build_threat_transducer(weights.without_intent)
        ),
    )
