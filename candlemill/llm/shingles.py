"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from candlemill.llm.batches import (
    is_run_start,
    hash_combine,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields
    one shingle, or none if it has no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(word_lists.flatten(), "")
    word_counts = np.bincount(
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    words = word_lists.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad after each text so that short texts still form one full shingle.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()],
        np.repeat(np.cumsum(word_counts), shingle_size - 1),
        0,
    )
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = hash_combine(
            window_hashes, padded[shift : shift + len(window_hashes)]
        )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = window_hashes[
        concat_ranges(
            lengths_to_offsets(word_counts + shingle_size - 1)[:-1], shingle_counts
        )
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = is_run_start(lengths_to_row_indices(shingle_counts), shingles)
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
