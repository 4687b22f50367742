"""Exact Jaccard similarity join of two bounded groups of sets, using a dual traversal of their signature trees."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from candlemill.llm.batches import lengths_to_row_indices

FANOUT = 4
WORDS_PER_STEP = 1 << 19


class Nodes(NamedTuple):
    """One level of a signature tree. A leaf represents one set, and an internal node aggregates ``FANOUT`` children."""

    tokens: np.ndarray
    """Bitmaps of the union of tokens in each subtree."""
    smallest: np.ndarray
    """Minimum set size in each subtree."""
    largest: np.ndarray
    """Maximum set size in each subtree, excluding tokens that occur in only one set."""
    exclusions: np.ndarray
    """Bitmaps of the exclusion keys common to all sets in each subtree. Sets that share a key are not compared."""

    def take(self, places: np.ndarray) -> "Nodes":
        """Return the nodes at the given indices."""
        return Nodes(*(field[places] for field in self))

    def parents(self) -> "Nodes":
        """Aggregate these nodes into their parent level."""
        starts = np.arange(0, len(self.tokens), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.bitwise_and
        return Nodes(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


def build_leaves(
    tokens: np.ndarray,
    set_sizes: np.ndarray,
    exclusion_keys: np.ndarray,
    exclusion_counts: np.ndarray,
) -> Nodes:
    """Build leaves from ragged token and exclusion key arrays. One bit per shared token keeps overlap counts exact."""
    bitmaps = _build_shared_bitmaps(tokens, set_sizes)
    return Nodes(
        bitmaps,
        set_sizes,
        _popcounts(bitmaps),
        _build_shared_bitmaps(exclusion_keys, exclusion_counts),
    )


def find_similar_pairs(
    leaves: Nodes, left: np.ndarray, right: np.ndarray | None, percent: int
) -> np.ndarray:
    """Find pairs of ``left`` and ``right`` leaves with a Jaccard similarity of at least ``percent`` / 100.

    If ``right`` is None, self-join ``left`` and emit each pair once. Returns one row of leaf indices per join side.
    """
    is_self_join = right is None
    left = _order_by_similarity(leaves, left)
    right = left if is_self_join else _order_by_similarity(leaves, right)
    levels = [(leaves.take(left), leaves.take(right))]
    while max(len(side.tokens) for side in levels[-1]) > 1:
        levels.append(tuple(side.parents() for side in levels[-1]))

    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    pairs = np.zeros((2, 1), np.int64)
    for left_nodes, right_nodes in reversed(levels):
        pairs = (FANOUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
        in_bounds = (pairs[0] < len(left_nodes.tokens)) & (
            pairs[1] < len(right_nodes.tokens)
        )
        pairs = pairs[
            :, in_bounds & (pairs[0] <= pairs[1]) if is_self_join else in_bounds
        ]
        pairs = np.hstack(
            [pairs[:, :0], *_within_reach(left_nodes, right_nodes, pairs, percent)]
        )
    pairs = np.stack([left[pairs[0]], right[pairs[1]]])
    return pairs[:, pairs[0] != pairs[1]]


def _within_reach(
    ones: Nodes, others: Nodes, pairs: np.ndarray, percent: int
) -> Iterator[np.ndarray]:
    """Yield batches of node pairs whose overlap upper bound meets the threshold for their two smallest sets."""
    batch_size = max(
        WORDS_PER_STEP // (ones.tokens.shape[1] + ones.exclusions.shape[1]), 1
    )
    for start in range(0, pairs.shape[1], batch_size):
        left_indices, right_indices = batch = pairs[:, start : start + batch_size]
        min_overlap = -(
            -percent
            * (ones.smallest[left_indices] + others.smallest[right_indices])
            // (100 + percent)
        )
        is_candidate = (
            np.minimum(ones.largest[left_indices], others.largest[right_indices])
            >= min_overlap
        )
        is_candidate &= ~(
            ones.exclusions[left_indices] & others.exclusions[right_indices]
        ).any(axis=1)
        left_indices, right_indices = batch = batch[:, is_candidate]
        yield batch[
            :,
            _popcounts(ones.tokens[left_indices] & others.tokens[right_indices])
            >= min_overlap[is_candidate],
        ]


def _order_by_similarity(leaves: Nodes, places: np.ndarray) -> np.ndarray:
    """Sort leaf indices by lowest token, which similar sets tend to share, and then by set size."""
    first_word_indices = (leaves.tokens[places] != 0).argmax(axis=1)
    first_words = leaves.tokens[places, first_word_indices]
    return places[
        np.lexsort(
            (leaves.smallest[places], first_words & -first_words, first_word_indices)
        )
    ]


def _build_shared_bitmaps(values: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
    """Build one bitmap per row of a ragged array, with a bit for each value that occurs in at least two rows."""
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[value_ids]
    bit_indices = (np.cumsum(frequencies > 1) - 1)[value_ids[is_shared]]
    bitmaps = np.zeros(
        (len(row_lengths), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    word_indices = lengths_to_row_indices(row_lengths)[is_shared] * bitmaps.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps


def _popcounts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
