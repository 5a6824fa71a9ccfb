"""Composition and table-driven evaluation of weighted sequential transducers."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """A state machine that emits one symbol per input symbol and sums the weights along its path.

    ``arc(state, symbol)`` returns the next state, the output symbol and the weight.
    """

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]

    def then(self, second: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``second``."""

        def composed_arc(state: tuple, symbol: int) -> tuple[tuple, int, float]:
            first_state, first_output, first_weight = self.arc(state[0], symbol)
            second_state, second_output, second_weight = second.arc(
                state[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight + second_weight,
            )

        return Transducer((self.start, second.start), composed_arc)

    def tabulate(self, n_symbols: int) -> "WeightTable":
        """Build the transition table over the set of reachable states, which must be finite."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        while len(rows) < len(states):
            arcs = [self.arc(states[len(rows)], symbol) for symbol in range(n_symbols)]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            rows.append(
                [(state_ids[next_state], weight) for next_state, _, weight in arcs]
            )
        return WeightTable(rows)


@dataclass(frozen=True)
class WeightTable:
    """A transition table of (next state, weight) by state and symbol. The initial state is 0."""

    arcs: list[list[tuple[int, float]]]

    def weight(self, symbols: Iterable[int]) -> float:
        """Return the total path weight for the input ``symbols``."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, weight = self.arcs[state][symbol]
            total += weight
        return total
