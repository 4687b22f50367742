"""Tokenization, candidate segment generation and span-level feature extraction for the semi-Markov CRF."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from candlemill.llm.batches import (
    to_code_points,
    is_run_start,
    hash_combine,
    lengths_to_offsets,
    concat_ranges,
)

MAX_SEGMENT_TOKENS = 8
CONTEXT_TOKENS = 3
MAX_SHAPE_RUNS = 6
# These characters do not split a token when they sit between letters or digits, as in 555-0142 or O'Neil.
JOINER_CHARS = ".-_@/'"
# OPENERS may start a segment. After one of the ASSIGNERS, even a lowercase word may be a segment.
OPENERS, ASSIGNERS = "+(", '=:"'
LOWER, UPPER, DIGIT, SPACE, BREAK = map(ord, "aA9 \n")


class Tokens(NamedTuple):
    """Word, punctuation and line break tokens with their code point offsets. Words and shapes are hashed."""

    starts: np.ndarray
    stops: np.ndarray
    words: np.ndarray
    prefixes: np.ndarray
    shapes: np.ndarray
    """Word shape: the character classes of the leading same-class runs, such as ``Aa`` or ``9-9``."""
    patterns: np.ndarray
    """The character classes of all runs, plus the length of each digit run."""
    digits: np.ndarray
    may_open: np.ndarray
    may_close: np.ndarray
    is_break: np.ndarray


def tokenize(texts: Sequence[str]) -> tuple[Tokens, np.ndarray]:
    """Return one flat token sequence and each text's start offset. Newline padding isolates the texts' contexts."""
    padding = "\n" * CONTEXT_TOKENS
    code_points = to_code_points(padding.join(["", *texts, ""]))
    text_starts = CONTEXT_TOKENS + lengths_to_offsets(
        np.array([len(text) + CONTEXT_TOKENS for text in texts], np.int64)
    )
    char_classes = _classify_chars(code_points)
    in_word = _is_in_char_classes(char_classes, "aA9")
    in_word[1:-1] |= (
        _is_in_char_classes(char_classes[1:-1], JOINER_CHARS)
        & in_word[:-2]
        & in_word[2:]
    )
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero((char_classes != SPACE) & ~continues_word)
    stops = np.flatnonzero((char_classes != SPACE) & ~np.roll(continues_word, -1)) + 1

    run_starts = np.flatnonzero(is_run_start(char_classes) | ~continues_word)
    run_lengths = np.diff(run_starts, append=len(char_classes))
    run_classes = char_classes[run_starts]
    first_runs = np.flatnonzero((run_classes != SPACE) & ~continues_word[run_starts])
    run_classes, run_digits = run_classes * (run_classes != SPACE), run_lengths * (
        run_classes == DIGIT
    )
    is_entity_like = np.logical_or.reduceat(
        _is_in_char_classes(run_classes, "A9"), first_runs
    )
    is_entity_like |= in_word[starts] & np.roll(
        _is_in_char_classes(char_classes[starts], ASSIGNERS), 1
    )
    return (
        Tokens(
            starts,
            stops,
            words=_hash_prefixes((code_points | 32) * (char_classes != SPACE), starts),
            prefixes=sum(
                code_points[np.minimum(starts + offset, stops - 1)] << 7 * offset
                for offset in range(4)
            ),
            shapes=_hash_prefixes(run_classes, first_runs, MAX_SHAPE_RUNS),
            patterns=_hash_prefixes(run_classes + 256 * run_digits, first_runs),
            digits=np.add.reduceat(run_digits, first_runs),
            may_open=is_entity_like
            | _is_in_char_classes(char_classes[starts], OPENERS),
            may_close=is_entity_like,
            is_break=char_classes[starts] == BREAK,
        ),
        text_starts,
    )


def find_candidate_segments(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token indices of each single-line span whose end tokens could delimit an entity."""
    first_tokens = np.flatnonzero(tokens.may_open)
    starts_by_length = []
    for offset in range(MAX_SEGMENT_TOKENS):
        first_tokens = first_tokens[~tokens.is_break[first_tokens + offset]]
        starts_by_length.append(first_tokens[tokens.may_close[first_tokens + offset]])
    return np.concatenate(starts_by_length), np.concatenate(
        [starts + offset for offset, starts in enumerate(starts_by_length)]
    )


def extract_segment_features(
    tokens: Tokens, first_tokens: np.ndarray, last_tokens: np.ndarray
) -> np.ndarray:
    """Return a matrix of feature hashes with one row per feature template and one column per segment."""
    words = tokens.words
    shapes = tokens.shapes
    n_tokens = last_tokens - first_tokens + 1
    shape = shapes[first_tokens]
    pattern = tokens.patterns[first_tokens]
    active = np.arange(len(first_tokens))
    for offset in range(1, MAX_SEGMENT_TOKENS):
        active = active[n_tokens[active] > offset]
        shape[active] = hash_combine(
            shape[active] + np.uint64(1), shapes[first_tokens[active] + offset]
        )
        pattern[active] = hash_combine(
            pattern[active] + np.uint64(1),
            tokens.patterns[first_tokens[active] + offset],
        )
    digit_offsets = lengths_to_offsets(tokens.digits)
    n_digits = np.minimum(
        digit_offsets[last_tokens + 1] - digit_offsets[first_tokens], 24
    )
    length_bucket = np.minimum(
        (tokens.stops[last_tokens] - tokens.starts[first_tokens]) // 4, 12
    )
    features = [
        (n_tokens,),
        (shape,),
        (pattern,),
        (n_digits, length_bucket),
        (n_tokens, length_bucket, n_digits > 0),
        (words[first_tokens], n_tokens),
        (tokens.prefixes[first_tokens] * (n_tokens == 1) * (length_bucket >= 5),),
        (words[last_tokens], shapes[first_tokens]),
        (words[first_tokens + (n_tokens > 1)], shapes[first_tokens], n_tokens > 1),
        (words[last_tokens] == words[last_tokens - 1],),
        (words[first_tokens - 1],),
        (words[first_tokens - 2],),
        (words[first_tokens - 3],),
        (words[first_tokens - 2], words[first_tokens - 1]),
        (shapes[first_tokens - 1], shapes[first_tokens]),
        (shapes[last_tokens], shapes[last_tokens + 1]),
        (shapes[last_tokens], shapes[last_tokens + 1], shapes[last_tokens + 2]),
    ]
    hashes = np.empty((len(features), len(first_tokens)), np.uint64)
    for i, (feature_hash, components) in enumerate(
        zip(_hash_multipliers(len(features)), features)
    ):
        for component in components:
            feature_hash = hash_combine(feature_hash, component)
        hashes[i] = feature_hash
    return hashes


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Map each character to the ASCII code of its class: ``a``, ``A``, ``9``, a space, or else the symbol itself."""
    all_code_points = np.arange(code_points.max() + 1, dtype="<i4")
    characters = all_code_points.view("<U1")
    predicates = (
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    )
    class_lookup = np.select(
        [predicate(characters) for predicate in predicates],
        [UPPER, LOWER, DIGIT, SPACE],
        np.minimum(all_code_points, 127),
    )
    class_lookup[BREAK] = BREAK
    return class_lookup.astype(np.uint8)[code_points]


def _is_in_char_classes(char_classes: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [char_classes == ord(character) for character in characters]
    )


def _hash_multipliers(count: int) -> np.ndarray:
    return hash_combine(
        hash_combine(np.uint64(0), np.arange(1, count + 1)), np.zeros(count)
    ) | np.uint64(1)


def _hash_prefixes(
    values: np.ndarray, starts: np.ndarray, max_length: int = 32
) -> np.ndarray:
    """Hash the first ``max_length`` values of each slice delimited by ``starts``. Trailing zeros are ignored."""
    lengths = np.diff(starts, append=len(values))
    multipliers = np.append(_hash_multipliers(max_length), np.uint64(0)).take(
        concat_ranges(np.zeros_like(starts), lengths), mode="clip"
    )
    return np.add.reduceat(values.astype(np.uint64) * multipliers, starts)
