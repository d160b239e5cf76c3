"""One shard of the model: a trie of contexts and their successors, with quantized Kneser-Ney probabilities.

N-grams are passed as a matrix of word IDs, one per column: row 0 is the predicted word and row d is the d-th word
before it. Each depth has two levels. *Context* nodes store back-off weights, and their parent is the same context
without its oldest word. *Successor* nodes store interpolated probabilities, and their parent is the context they
follow. All values are base-10 logarithms.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

from closebook.llm import files
from closebook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, run_offsets
from closebook.llm.ngram.elias_fano import EliasFano
from closebook.llm.ngram.smoothing import Unigram, count_histogram, estimate_discounts

_CODES = 256

# Small enough for the working arrays of a search batch to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


@dataclass
class Level:
    """Trie nodes sorted by parent and word. The children of parent ``p`` are ``pointers[p]:pointers[p + 1]``.

    ``words`` is made monotonic by offsetting each parent's words by the last value before them, so finding a child
    takes one successor search relative to its context. A node's value is ``codebook[codes[node]]``.
    """

    pointers: EliasFano
    words: EliasFano
    codes: np.ndarray
    codebook: np.ndarray

    @classmethod
    def build(
        cls,
        parents: np.ndarray,
        words: np.ndarray,
        values: np.ndarray,
        parent_count: int,
    ) -> Level:
        """Encode sorted nodes, quantizing values into 256 equal-width bins, each represented by its mean."""
        pointers = sizes_to_offsets(np.bincount(parents, minlength=parent_count))
        gaps = np.diff(words, prepend=0)
        first_children = run_offsets(parents)[:-1]
        gaps[first_children] = words[first_children] + 1
        min_value = values.min(initial=0)
        max_value = values.max(initial=0)
        codes = (
            ((values - min_value) * ((_CODES - 1) / max(max_value - min_value, 1e-9)))
            .round()
            .astype(np.uint8)
        )
        codebook = np.bincount(codes, values, _CODES) / np.maximum(
            np.bincount(codes, minlength=_CODES), 1
        )
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(sizes_to_offsets(gaps)),
            codes,
            codebook,
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each (parent, word) pair, or -1 if not found."""
        parents, words, inverse = _unique_pairs(parents, words)
        nodes = np.empty(len(words), np.int64)
        for start in range(0, len(words), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            nodes[batch] = self._search(parents[batch], words[batch])
        return nodes[inverse]

    def values(self, nodes: np.ndarray) -> np.ndarray:
        """Return the quantized value of each node."""
        return self.codebook[self.codes[nodes]]

    def _search(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        offsets = run_offsets(parents)
        unique_parents = parents[offsets[:-1]]
        sizes = np.diff(offsets)
        bases = np.repeat(self.words[self.pointers[unique_parents]], sizes)
        positions, is_match = self.words.successor(bases + words + 1)
        return np.where(
            is_match
            & (positions <= np.repeat(self.pointers[unique_parents + 1], sizes)),
            positions - 1,
            -1,
        )


@dataclass
class Trie:
    """An n-gram trie with one context level and one successor level per depth, starting at depth 1."""

    contexts: list[Level]
    successors: list[Level]

    @classmethod
    def estimate(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        unigram: Unigram,
        histograms: np.ndarray | None = None,
        bigram_overrides: tuple[np.ndarray, np.ndarray] | None = None,
        salted_contexts: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> Trie:
        """Estimate an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) that backs off to ``unigram``.

        For one shard of a corpus, the optional arguments supply statistics that cannot be computed locally.
        ``histograms`` holds the corpus-wide count histogram of each level. ``bigram_overrides`` holds the
        probabilities of the leading bigrams and the back-off weights of their contexts. ``salted_contexts`` holds the
        indices of n-grams whose context spans several shards, and that context's total and back-off weight.
        """
        levels, suffix_links, adjusted_counts = _build_levels(ngrams, counts)
        if histograms is None:
            histograms = np.stack(
                [count_histogram(node_counts) for node_counts in adjusted_counts]
            )

        trie = cls([], [])
        parent_count = 1
        lower_order_probs = unigram(levels[0][2])
        for depth, ((context_nodes, parents, words, _), node_counts) in enumerate(
            zip(levels, adjusted_counts, strict=True)
        ):
            discounts = estimate_discounts(node_counts, histograms[depth])
            totals = np.bincount(parents, node_counts)
            back_off = np.bincount(parents, discounts) / totals
            if salted_contexts and depth == len(suffix_links):
                contexts = parents[levels[-1][-1][salted_contexts[0]]]
                totals[contexts], back_off[contexts] = salted_contexts[1]
            probabilities = (node_counts - discounts) / totals[parents] + back_off[
                parents
            ] * lower_order_probs
            if depth == 0 and bigram_overrides:
                (
                    probabilities[: len(bigram_overrides[0])],
                    back_off[: len(bigram_overrides[1])],
                ) = bigram_overrides
            trie.contexts.append(
                Level.build(*context_nodes, np.log10(back_off), parent_count)
            )
            trie.successors.append(
                Level.build(parents, words, np.log10(probabilities), len(totals))
            )
            if depth < len(suffix_links):
                parent_count = len(totals)
                lower_order_probs = probabilities[suffix_links[depth]]
        return trie

    def log_probabilities(self, ngrams: np.ndarray, unigram: Unigram) -> np.ndarray:
        """Score each n-gram as the value of its longest stored suffix plus the back-off weights of longer contexts."""
        scores = np.zeros(ngrams.shape[1])
        is_unseen = np.ones(ngrams.shape[1], bool)
        pending = np.arange(ngrams.shape[1])
        nodes = np.zeros(len(pending), np.int64)
        for context_words, contexts, successors in zip(
            ngrams[1:], self.contexts, self.successors, strict=True
        ):
            nodes = contexts.find(nodes, context_words[pending])
            pending = pending[nodes >= 0]
            nodes = nodes[nodes >= 0]
            scores[pending] += contexts.values(nodes)
            successor_nodes = successors.find(nodes, ngrams[0][pending])
            matched = pending[successor_nodes >= 0]
            scores[matched], is_unseen[matched] = (
                successors.values(successor_nodes[successor_nodes >= 0]),
                False,
            )
        scores[is_unseen] += np.log10(unigram(ngrams[0][is_unseen]))
        return scores

    def of_bigrams(self) -> Trie:
        """Return this trie truncated to bigrams."""
        return Trie(self.contexts[:1], self.successors[:1])

    def save(self, location: str) -> None:
        """Write an Arrow file with one row for each level."""
        table = pa.Table.from_pylist(
            [asdict(level) for level in [*self.contexts, *self.successors]]
        )
        with files.create(location) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write(table)

    @classmethod
    def open(cls, location: str) -> Trie:
        """Memory-map a saved trie. Its levels are searched in place."""
        rows = (
            pa.ipc.open_file(files.read_buffer(location)).get_batch(0).to_struct_array()
        )
        levels = [_level_from_row(row) for row in rows]
        return cls(levels[: len(levels) // 2], levels[len(levels) // 2 :])


def level_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct bigrams sorted by context and word, and the Kneser-Ney counts per level from bigrams up."""
    levels, _, adjusted_counts = _build_levels(ngrams, counts)
    (_, contexts), parents, words, _ = levels[0]
    return np.stack([words, contexts[parents]]), adjusted_counts


def merge_bigrams(
    bigrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bigrams sorted by context and word, their summed counts, and the inverse indices."""
    contexts, words, inverse = _unique_pairs(bigrams[1], bigrams[0])
    return (
        np.stack([words, contexts]),
        np.bincount(inverse, counts).astype(np.int64),
        inverse,
    )


def _build_levels(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[list[tuple], list[np.ndarray], list[np.ndarray]]:
    """Build each depth's context and successor nodes, suffix links from the next depth, and successor counts."""
    levels = []
    context_ids = np.zeros(len(counts), np.int64)
    for context_words in ngrams[1:]:
        *context_nodes, context_ids = _unique_pairs(context_ids, context_words)
        levels.append((context_nodes, *_unique_pairs(context_ids, ngrams[0])))

    # A suffix link points to the n-gram without its oldest word. All but the highest order use continuation counts.
    suffix_links = []
    for (*_, lower_order_ids), (_, _, words, higher_order_ids) in zip(
        levels, levels[1:], strict=False
    ):
        suffix_links.append(np.zeros(len(words), np.int64))
        suffix_links[-1][higher_order_ids] = lower_order_ids
    return (
        levels,
        suffix_links,
        [
            *map(np.bincount, suffix_links),
            np.bincount(levels[-1][-1], counts).astype(np.int64),
        ],
    )


def _unique_pairs(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (parent, word) pairs in ascending order, and the inverse indices."""
    word_bits = int(words.max(initial=0)).bit_length()
    index_bits = len(words).bit_length()
    keys = parents << word_bits | words
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        keys, inverse = np.unique(keys, return_inverse=True)
    else:
        # Equivalent to np.unique, but sorting keys packed with their index is several times faster than an argsort.
        sorted_keys = np.sort(keys << index_bits | np.arange(len(keys)))
        offsets = run_offsets(sorted_keys >> index_bits)
        inverse = np.empty_like(keys)
        inverse[sorted_keys & (1 << index_bits) - 1] = offsets_to_segment_ids(offsets)
        keys = sorted_keys[offsets[:-1]] >> index_bits
    return keys >> word_bits, keys & (1 << word_bits) - 1, inverse


def _level_from_row(row: pa.StructScalar) -> Level:
    """Build a level whose arrays are zero-copy views of the row's buffers."""
    sequences = (
        EliasFano(
            encoded["width"].as_py(),
            encoded["lows"].values.to_numpy(),
            encoded["highs"].values.to_numpy(),
        )
        for encoded in (row["pointers"], row["words"])
    )
    return Level(
        *sequences, row["codes"].values.to_numpy(), row["codebook"].values.to_numpy()
    )
