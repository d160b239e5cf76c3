"""Plan the bin packing of pieces into sequences using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces, split them into groups of equal cardinality, and round each up to its group's maximum length.
2. Find the optimal configurations of those few sizes by linear programming.
3. Substitute actual pieces for the rounded ones.
4. Pack the small pieces by best fit, along with the few large ones left over from rounding the LP solution down.

All four steps operate on the length histogram and on runs of identically packed sequences, so the size of the plan
depends on the capacity rather than on the number of pieces in the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

from closebook.llm.sequences.configurations import solve_configuration_lp


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold ``capacity`` tokens. Pieces over ``small_share * capacity`` are rounded to ``groups`` sizes."""

    capacity: int = 2048
    groups: int = 64
    small_share: float = 0.2

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.groups < 1 or not 0 <= self.small_share < 1:
            raise ValueError(f"{self} cannot be planned")


@dataclass(frozen=True)
class Pattern:
    """A run of identically packed ``sequences``, each holding ``pieces[length]`` pieces of each length."""

    sequences: int
    pieces: Counter[int]

    @property
    def tokens(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * count for length, count in self.pieces.items())


def plan_packing(histogram: np.ndarray, config: PackingConfig) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each length from 1 to the capacity."""
    remaining = histogram.copy()
    patterns = _substitute_large_pieces(
        [config.capacity],
        int(remaining[config.capacity]),
        remaining,
        config.capacity,
        config.capacity,
    )
    min_large_length = int(config.small_share * config.capacity) + 1
    sizes, demands = round_up_in_groups(remaining, min_large_length, config.groups)
    configurations, usage_counts = solve_configuration_lp(
        sizes, demands, config.capacity
    )
    slot_layouts = [
        np.repeat(sizes, configuration)[::-1].tolist()
        for configuration in configurations
    ]
    for slot_sizes, n_sequences in sorted(
        zip(slot_layouts, np.round(usage_counts, 3).astype(int).tolist(), strict=True),
        reverse=True,
    ):
        patterns += _substitute_large_pieces(
            slot_sizes, n_sequences, remaining, min_large_length, config.capacity
        )
    return best_fit(patterns, remaining, config.capacity)


def round_up_in_groups(
    histogram: np.ndarray, shortest: int, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round up lengths of at least ``shortest`` by group, and return the ascending sizes and their piece counts."""
    cumulative_counts = np.cumsum(histogram[shortest:])
    group_bounds = np.array(
        [int(cumulative_counts[-1]) * group // groups for group in range(groups + 1)]
    )
    demands = np.zeros_like(histogram)
    np.add.at(
        demands,
        shortest + np.searchsorted(cumulative_counts, group_bounds[1:]),
        np.diff(group_bounds),
    )
    return np.flatnonzero(demands), demands[demands > 0]


def best_fit(
    patterns: list[Pattern], histogram: np.ndarray, capacity: int
) -> list[Pattern]:
    """Pack by best-fit decreasing: add each piece to the fullest sequence that can hold it, or open a new one."""

    def get_free_space(pattern: Pattern) -> int:
        return capacity - pattern.tokens

    patterns = sorted(
        [*patterns, Pattern(int(histogram.sum()), Counter())], key=get_free_space
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_pattern = patterns.pop(
                bisect_left(patterns, length, key=get_free_space)
            )
            # A sequence that receives a piece remains the best fit for this length until it runs out of space.
            per_sequence = min(get_free_space(best_pattern) // length, remaining)
            n_filled = min(best_pattern.sequences, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            insort(
                patterns,
                Pattern(
                    n_filled, best_pattern.pieces + Counter({length: per_sequence})
                ),
                key=get_free_space,
            )
            if n_filled < best_pattern.sequences:
                insort(
                    patterns,
                    Pattern(best_pattern.sequences - n_filled, best_pattern.pieces),
                    key=get_free_space,
                )
    return [pattern for pattern in patterns if pattern.pieces]


def _substitute_large_pieces(
    slot_sizes: list[int],
    n_sequences: int,
    remaining: np.ndarray,
    shortest: int,
    capacity: int,
) -> list[Pattern]:
    """Fill up to ``n_sequences`` of one configuration with large pieces, decrementing ``remaining`` in place.

    Each pattern is repeated for as long as enough pieces of its lengths remain.
    """
    patterns = []
    while n_sequences and (
        pieces := _fill_configuration(slot_sizes, remaining, shortest, capacity)
    ):
        repeats = min(
            n_sequences - 1,
            *(int(remaining[length]) // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            remaining[length] -= repeats * count
        patterns.append(Pattern(repeats + 1, pieces))
        n_sequences -= repeats + 1
    return patterns


def _fill_configuration(
    slot_sizes: list[int], remaining: np.ndarray, shortest: int, capacity: int
) -> Counter[int]:
    """Fill each slot with the longest piece that fits, carrying over unused space from earlier slots.

    The chosen piece is never shorter than the one the slot was sized for, so the other pieces still fit their slots.
    Any space left at the end is used for additional pieces, so rounding wastes very little capacity.
    """
    pieces = Counter()
    open_slots = slot_sizes[::-1]
    free_space = capacity - sum(slot_sizes)
    while open_slots or remaining[shortest : free_space + 1].any():
        free_space += open_slots.pop() if open_slots else 0
        if len(candidates := np.flatnonzero(remaining[shortest : free_space + 1])):
            length = shortest + int(candidates[-1])
            pieces[length] += 1
            remaining[length] -= 1
            free_space -= length
    return pieces
