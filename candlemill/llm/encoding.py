"""Encode text with the ``tokenizers`` library, caching token ids so each worker tokenizes a distinct word once."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlemill.errors import InvalidInputError
from candlemill.llm.batches import pack_binary_array, to_byte_buffer, lengths_to_offsets
from candlemill.llm.work import broadcast_per_worker

WORD_CACHE_SIZE = 800_000
WORDS_PER_CALL = 500
# Normalizers, and the split pattern of word-level vocabularies, that never operate across word boundaries.
WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``TOKENIZER_DIR``). Only the driver needs it."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class WordBatch(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``numbers[offsets[i] : offsets[i + 1]]``, indexing into ``distinct``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def joined(self) -> pa.Array:
        """Join the words of each text with spaces."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self.offsets, self.distinct.take(self.numbers)),
            " ",
        )


def split_into_words(texts: pa.Array) -> WordBatch:
    """Split texts losslessly at boundaries shared by all tokenizers that pass :func:`supports_per_word_encoding`.

    Boundaries fall before a space that precedes a word, before a newline that follows one, and between an ASCII
    letter and a period, comma or exclamation mark.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    spaces = np.flatnonzero(prev_bytes == ord(" "))
    is_boundary[spaces] = np.isin(
        np.arange(256), list(WHITESPACE_LEAD_BYTES), invert=True
    )[next_bytes[spaces]]
    newlines = np.flatnonzero(next_bytes == ord("\n"))
    is_boundary[newlines + 1] = (prev_bytes[newlines] >= ord("!")) & (
        prev_bytes[newlines] <= ord("~")
    )
    punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(",")) | (next_bytes == ord("!"))
    )
    lowercased = prev_bytes[punctuation] | 32
    is_boundary[punctuation + 1] = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pack_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    return WordBatch(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def is_standard_byte_level(pre_tokenizer: dict | None) -> bool:
    """Check whether a pre-tokenizer is ``ByteLevel`` with its built-in regex and no prefix space."""
    return (
        bool(pre_tokenizer)
        and pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def supports_per_word_encoding(definition: dict) -> bool:
    """Check whether encoding word by word is guaranteed to give the same token ids as encoding the whole text."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if definition["model"].get("dropout") or not all(
        map(_is_within_word_token, definition["added_tokens"])
    ):
        return False
    match pre_tokenizer.get("pretokenizers"):
        case [split, {"type": "ByteLevel"}] if split == WORD_PRE_TOKENIZER:
            steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
            return all(step in WORD_NORMALIZERS for step in steps)
    return not normalizer and is_standard_byte_level(pre_tokenizer)


def _is_within_word_token(token: dict) -> bool:
    return not (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,!")
    )


class Encoder:
    """Caching encoder whose ids match ``tokenizers`` exactly, with no added special tokens, truncation or padding."""

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self.definition = definition
        self.by_word = supports_per_word_encoding(json.loads(definition))
        self.remembered_words = remembered_words
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily in the process that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        if self.by_word:
            words = split_into_words(texts)
            id_lists = self._ids_of_words(words.distinct).take(words.numbers)
            list_offsets = words.offsets
        else:
            ids_per_text = (
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            id_lists = pa.array(ids_per_text, self.known_ids.type)
            list_offsets = np.arange(len(texts) + 1)
        offsets = id_lists.offsets.to_numpy()[list_offsets]
        return np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self.known_words) > self.remembered_words:
            # Frequent words are cached early, so keep the older half and evict the rest.
            num_retained = self.remembered_words // 2
            self.known_words, self.known_ids = (
                self.known_words[:num_retained],
                self.known_ids[:num_retained],
            )
        matches = pc.index_in(self.known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        new_ids = map(
            self._ask_library,
            batched(new_words.to_numpy(zero_copy_only=False), WORDS_PER_CALL),
        )
        self.known_words, self.known_ids = (
            pa.concat_arrays([self.known_words, new_words]),
            pa.concat_arrays([self.known_ids, *new_ids]),
        )
        # Release the old cache buffers, which are too small for the memory pool to reuse.
        pa.default_memory_pool().release_unused()
        return self.known_ids.take(cache_indices)

    def _ask_library(self, words: tuple[str, ...]) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.uint32)
        )


def make_shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast one :class:`Encoder` per worker, whose word cache persists across tasks.

    The broadcast size is determined by the vocabulary.
    """
    return broadcast_per_worker(spark, Encoder(Path(path).read_text(encoding="utf-8")))
