"""Weighted transducers that rewrite one symbol at a time. Weights multiply along a path and sum across paths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache

State = Hashable
Arc = tuple[str, float, State]


class Transducer:
    """A weighted transducer where ``arcs(state, symbol)`` yields (output symbol, weight, next state) transitions.

    Arcs are computed lazily, so a composition materializes only the states that its inputs reach.
    """

    def __init__(
        self,
        start: State,
        arcs: Callable[[State, str], Iterable[Arc]],
        final: Callable[[State], float] = lambda state: 1.0,
    ) -> None:
        self.start = start
        self.arcs = cache(lambda state, symbol: tuple(arcs(state, symbol)))
        self.final = cache(final)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this transducer's output into ``other``."""

        def arcs(state: tuple[State, State], symbol: str) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs(state[0], symbol):
                for output, other_weight, other_next_state in other.arcs(
                    state[1], intermediate
                ):
                    yield output, weight * other_weight, (next_state, other_next_state)

        return Transducer(
            (self.start, other.start),
            arcs,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )

    def weight(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that consume ``symbols``, using the forward algorithm."""
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            next_weights: dict[State, float] = defaultdict(float)
            for state, state_weight in state_weights.items():
                for _, arc_weight, next_state in self.arcs(state, symbol):
                    next_weights[next_state] += state_weight * arc_weight
            state_weights = next_weights
        return sum(
            state_weight * self.final(state)
            for state, state_weight in state_weights.items()
        )
