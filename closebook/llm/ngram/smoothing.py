"""Modified Kneser-Ney smoothing statistics that are computed over the whole corpus rather than per shard.

A *count histogram* holds the sum of the counts, followed by the number of counts equal to 1, 2, 3, 4, and 5 or more.
Histograms of disjoint partitions can be summed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

COUNT_HISTOGRAM_SIZE = 6

# Bounds on the discounted fraction of a count, which keep estimates reasonable on small samples.
_LEAST_DISCOUNT, _GREATEST_DISCOUNT = 0.1, 0.98

Unigram = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Per-level count histograms, plus each salted word's bigram total and back-off weight, indexed by word ID.

    The two rows of ``of_pairs`` hold the trigram total and back-off weight of each salted pair.
    """

    levels: np.ndarray
    totals: np.ndarray
    back_off: np.ndarray
    of_pairs: np.ndarray

    @classmethod
    def of(
        cls,
        level_histograms: np.ndarray,
        pair_histograms: np.ndarray,
        word_histograms: np.ndarray,
    ) -> Smoothing:
        """Build from the count histograms of each level (excluding salted words' bigrams), salted pair and word."""
        level_histograms = np.vstack(
            [level_histograms[0] + word_histograms.sum(axis=0), level_histograms[1:]]
        )
        return cls(
            level_histograms,
            *_total_and_back_off(word_histograms, level_histograms[0]),
            _total_and_back_off(pair_histograms, level_histograms[-1]),
        )

    def probabilities(
        self, bigrams: np.ndarray, counts: np.ndarray, unigram: Unigram
    ) -> np.ndarray:
        """Compute interpolated probabilities for salted words' bigrams from their counts across all shards."""
        words, contexts = bigrams
        discounted_counts = counts - estimate_discounts(counts, self.levels[0])
        return discounted_counts / self.totals[contexts] + self.back_off[
            contexts
        ] * unigram(words)


def count_histogram(counts: np.ndarray) -> np.ndarray:
    """Build the count histogram of an array of positive counts."""
    histogram = np.bincount(
        np.minimum(counts, COUNT_HISTOGRAM_SIZE - 1), minlength=COUNT_HISTOGRAM_SIZE
    )
    histogram[0] = counts.sum()
    return histogram


def estimate_discounts(counts: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Estimate the discount for each count from its level's counts-of-counts for 1, 2, 3 and 4."""
    classes = np.arange(1, 4)
    smoothed = histogram + 1
    ratio = smoothed[1] / (smoothed[1] + 2 * smoothed[2])
    discounts = (
        classes - (classes + 1) * ratio * smoothed[classes + 1] / smoothed[classes]
    )
    return np.clip(discounts, _LEAST_DISCOUNT * classes, _GREATEST_DISCOUNT * classes)[
        np.minimum(counts, 3) - 1
    ]


def _total_and_back_off(
    context_histograms: np.ndarray, level_histogram: np.ndarray
) -> np.ndarray:
    discount_mass = context_histograms[:, 1:] @ estimate_discounts(
        np.arange(1, COUNT_HISTOGRAM_SIZE), level_histogram
    )
    return np.stack(
        [context_histograms[:, 0], discount_mass / context_histograms[:, 0]]
    )
