"""Weighted finite-state transducers that emit one output symbol per input symbol.

The weight of a path is the product of its arc weights, and the weights of alternative paths are summed.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    output: str
    target: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer state ids. ``arcs[state][symbol]`` holds a state's outgoing arcs for an input symbol."""

    alphabet: str
    starts: tuple[int, ...]
    arcs: tuple[dict[str, tuple[Arc, ...]], ...]
    finals: frozenset[int]

    @classmethod
    def of(
        cls,
        alphabet: str,
        start_states: Iterable[Hashable],
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer by enumerating the states reachable from ``start_states`` through ``transition``."""
        states = list(start_states)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        start_ids = tuple(state_ids.values())

        def assign_target_id(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        arcs = []
        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: tuple(map(assign_target_id, transition(state, symbol)))
                    for symbol in alphabet
                }
            )
        return cls(
            alphabet,
            start_ids,
            tuple(arcs),
            frozenset(state_ids[state] for state in states if is_final(state)),
        )

    def union(self, other: "Transducer") -> "Transducer":
        """Return a transducer containing the paths of both operands."""
        operands = (self, other)

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            index, inner_state = state
            return (
                arc._replace(target=(index, arc.target))
                for arc in operands[index].arcs[inner_state][symbol]
            )

        start_states = [
            (index, start) for index in (0, 1) for start in operands[index].starts
        ]
        return Transducer.of(
            self.alphabet,
            start_states,
            transition,
            lambda state: state[1] in operands[state[0]].finals,
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other`` and multiplies their weights."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for left_arc in self.arcs[state[0]][symbol]:
                for right_arc in other.arcs[state[1]][left_arc.output]:
                    yield Arc(
                        right_arc.output,
                        (left_arc.target, right_arc.target),
                        left_arc.weight * right_arc.weight,
                    )

        def is_final(state: tuple[int, int]) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return Transducer.of(
            self.alphabet,
            [(a, b) for a in self.starts for b in other.starts],
            transition,
            is_final,
        )

    def weights_writing(self, output_symbol: str, input_symbols: str) -> list[float]:
        """Return the total weight of the accepting paths that emit ``output_symbol`` at each position.

        Uses the forward-backward algorithm, so runtime is linear in the input length regardless of the number of paths.
        """
        forward = [dict.fromkeys(self.starts, 1.0)]
        for symbol in input_symbols:
            next_forward = defaultdict(float)
            for state, weight in forward[-1].items():
                for arc in self.arcs[state][symbol]:
                    next_forward[arc.target] += weight * arc.weight
            forward.append(next_forward)

        output_weights = [0.0] * len(input_symbols)
        backward = {state: float(state in self.finals) for state in forward.pop()}
        for position in reversed(range(len(input_symbols))):
            current_backward = defaultdict(float)
            for state, weight in forward.pop().items():
                for arc in self.arcs[state][input_symbols[position]]:
                    suffix_weight = arc.weight * backward[arc.target]
                    current_backward[state] += suffix_weight
                    if arc.output == output_symbol:
                        output_weights[position] += weight * suffix_weight
            backward = current_backward
        return output_weights
