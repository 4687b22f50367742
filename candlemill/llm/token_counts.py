"""Byte-level BPE token counting, vectorized over all pre-tokens of a batch.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the
lowest-ranked pair of every pre-token in a few array operations. A pre-token with no mergeable pair is removed
from the array, and its remaining symbols are its tokens. The job is a single scan with no shuffle.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.errors import InvalidInputError
from candlemill.llm.batches import (
    BATCH_BYTES,
    to_byte_buffer,
    is_run_start,
    lengths_to_offsets,
    slice_text_batches,
    select_texts,
)
from candlemill.llm.encoding import (
    split_into_words,
    is_standard_byte_level,
    supports_per_word_encoding,
)

TOKEN_COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
NO_MERGE = np.iinfo(np.int32).max
SINGLE_PRE_TOKEN_PATTERN = r"^ ?(\pL+|[.,!]+)$"
# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points from U+0100 up.
PRINTABLE_BYTES = (
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each row.

    Counts match the ``tokenizers`` library when it adds no special tokens; a special token in the text counts as one.
    Null or empty text has 0 bytes and 0 tokens. IDs are passed through, so they may be null or duplicated.
    """
    merge_table = MergeTable(
        json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            words = split_into_words(batch["text"])
            token_offsets = lengths_to_offsets(
                merge_table.count_in_words(words.distinct)[words.numbers]
            )[words.offsets]
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": np.diff(token_offsets),
                }
            )

    return (
        select_texts(documents)
        .mapInArrow(count_batches, TOKEN_COUNT_SCHEMA)
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


class MergeTable:
    """BPE merge rules. Symbols 0 to 255 are raw bytes, and the merge of rank ``r`` produces symbol ``256 + r``."""

    def __init__(self, tokenizer_config: dict):
        model = tokenizer_config["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not (
            is_plain_bpe
            and is_standard_byte_level(tokenizer_config["pre_tokenizer"])
            and supports_per_word_encoding(tokenizer_config)
        ):
            raise InvalidInputError("counting needs a plain byte-level BPE vocabulary")
        special_tokens = sorted(
            (token["content"] for token in tokenizer_config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        pairs = _resolve_merge_pairs(model["merges"])
        self.width = 256 + len(pairs)
        self.pair_keys, ranks = np.unique(
            [left * self.width + right for left, right in pairs], return_index=True
        )
        self.pair_keys = np.append(self.pair_keys, self.width**2)
        self.pair_ranks = np.append(ranks, NO_MERGE)
        self.byte_ranks = self._ranks(*np.divmod(np.arange(1 << 16), 256))
        self.can_join = np.zeros(1 << 16, bool)
        first_bytes = list(range(256))
        last_bytes = list(range(256))
        for left, right in pairs:
            self.can_join[last_bytes[left] << 8 | first_bytes[right]] = True
            first_bytes.append(first_bytes[left])
            last_bytes.append(last_bytes[right])

    def count_in_words(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each word. Most words are a single pre-token; ``ByteLevel`` splits the rest."""
        is_single_pre_token = pc.match_substring_regex(
            words, SINGLE_PRE_TOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(words), np.int64)
        indices_to_split = np.flatnonzero(~is_single_pre_token)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pieces = []
        word_indices = []
        for word_idx, word in zip(
            indices_to_split.tolist(), words.take(indices_to_split).to_pylist()
        ):
            parts = self.specials.split(word)
            counts[word_idx] = len(parts) - 1
            word_pieces = [
                part[start:end]
                for part in parts
                for _, (start, end) in pre_tokenize(part)
            ]
            pieces += word_pieces
            word_indices += [word_idx] * len(word_pieces)
        pre_tokens = pa.concat_arrays(
            [words.filter(is_single_pre_token), pa.array(pieces, pa.string())]
        )
        word_indices = np.concatenate(
            [np.flatnonzero(is_single_pre_token), np.array(word_indices, np.int64)]
        )
        np.add.at(counts, word_indices, self.count_in_pre_tokens(pre_tokens))
        return counts

    def count_in_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the symbols remaining in each pre-token after applying all merges."""
        data, offsets = to_byte_buffer(pre_tokens)
        symbols = data.astype(np.int32)
        byte_pairs = symbols << 8 | np.roll(symbols, -1)
        # Also split sequences between bytes that no merge can join, which keeps very long pre-tokens cheap.
        is_boundary = np.append(True, ~self.can_join[byte_pairs])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ranks = np.where(is_boundary[1:], NO_MERGE, self.byte_ranks[byte_pairs])
        merged_lengths = self._merge_in_step(symbols, ranks, np.diff(boundaries))
        return np.diff(
            lengths_to_offsets(merged_lengths)[np.searchsorted(boundaries, offsets)]
        )

    def _merge_in_step(
        self, symbols: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge all sequences in lockstep and return their final lengths.

        ``ranks[i]`` is the merge rank of symbols ``i`` and ``i + 1``, or ``NO_MERGE`` at the end of a sequence.
        """
        merged_lengths = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_positions] = 256 + ranks[merge_positions]
            keep_mask[merge_positions + 1] = False
            # Only the pairs adjacent to a merged symbol need a new rank lookup, so mark them as stale.
            ranks[merge_positions] = ranks[merge_positions - 1] = -1

            has_merge = min_ranks != NO_MERGE
            active = active[has_merge]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[has_merge]
            merged_lengths[active] = lengths
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            ranks[np.cumsum(lengths) - 1] = NO_MERGE
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
        return merged_lengths

    def _ranks(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        pairs = pa.array(
            left_symbols.astype(np.int64) * self.width + right_symbols
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[positions] == keys, self.pair_ranks[positions], NO_MERGE
        )
        return ranks.astype(np.int32)[pairs.indices.to_numpy()]


def _resolve_merge_pairs(merges: list) -> list[tuple[int, int]]:
    """Resolve each merge rule to a pair of symbol IDs.

    Merging all occurrences of a pair at once is only correct if every rule builds on lower-ranked ones.
    """
    non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    symbol_ids = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    pairs = []
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in symbol_ids
            or right not in symbol_ids
            or left + right in symbol_ids
        ):
            raise InvalidInputError(
                "counting needs merges that each make a new token from two earlier ones"
            )
        symbol_ids[left + right] = 256 + len(pairs)
        pairs.append((symbol_ids[left], symbol_ids[right]))
    return pairs


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every second pair in a run of overlapping pairs, as in ``aaaa``, starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(is_run_start(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
