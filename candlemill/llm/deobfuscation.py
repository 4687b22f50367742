"""Restore words obfuscated by leetspeak, spacing or repeated letters, using a noisy channel model.

Each input character has a few candidate readings, each with a cost: the character itself, a similar-looking
letter, or a deletion. Viterbi decoding finds the path through this lattice that minimizes the sum of these costs
and those of a character language model fitted on the corpus. Decoding is vectorized over the distinct words of a
batch. Costs are in nats.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    to_code_points,
    is_run_start,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    chunk_by_size,
    slice_text_batches,
    select_texts,
)
from candlemill.llm.encoding import WordBatch
from candlemill.llm.work import broadcast_per_worker

# Model alphabet: 0 is the word boundary, 1 to 26 are a to z, and all other letters share the remaining symbols.
SYMBOLS, ORDER = 40, 4
NUM_STATES = SYMBOLS ** (ORDER - 1)
GAP, NOTHING = ord(" "), 0
# Maps digits, symbols and Cyrillic or Greek letters to the Latin letters they may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
    "α": "a",
    "ο": "o",
}
MASK, MASKED_LETTERS = "*", "aeiou"
LOOKALIKE_COST, MASK_COST = 2.0, 2.5
SPACING_COST = 1.0
DOUBLE_COST = 5.0
STRETCH_COST = 0.5
MAX_COST = 16.0
SINGLE_CHARACTER_PATTERN = r"^([^\pL\pN]*[\pL\pN][^\pL\pN]*|[@$!])$"
PLAIN_WORD_PATTERN = r"^[^\pL\pN@$]*\pL+[^\pL\pN]*$"
MIN_SPACED_RUN_LENGTH = 3
LONGEST_PATH, CHARACTERS_PER_PASS = 64, 30_000


class Lattice(NamedTuple):
    """Candidate readings per character: ``offsets[i]:offsets[i + 1]`` for character ``i``, literal reading first."""

    offsets: np.ndarray
    readings: np.ndarray
    costs: np.ndarray


class CharacterModel(NamedTuple):
    """Character n-gram model: the cost of each symbol given the state (the last three symbols of the current word)."""

    costs: np.ndarray

    def restore(self, texts: pa.Array) -> WordBatch:
        """Decode each text into its most likely words, lowercased and containing only letters."""
        raw_words = _split_words(texts)
        code_points, lengths = _words_to_code_points(raw_words.distinct)
        readings = self._best_readings(_build_lattice(code_points, lengths), lengths)
        readings[np.cumsum(lengths) - 1] = ord("\n")
        lines = (
            readings[readings != NOTHING].tobytes().decode("utf-32-le").split("\n")[:-1]
        )
        tokens = pc.ascii_split_whitespace(pa.array(lines, pa.string()))
        is_word = pc.not_equal(tokens.flatten(), "")
        counts = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(lines),
        )
        words = tokens.flatten().filter(is_word).dictionary_encode()
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), words.indices
        ).take(raw_words.numbers)
        return WordBatch(
            words.dictionary,
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[raw_words.offsets],
        )

    def _best_readings(self, lattice: Lattice, lengths: np.ndarray) -> np.ndarray:
        """Decode the ambiguous words, splitting very long ones into segments to bound the number of Viterbi steps."""
        segment_counts = (lengths + LONGEST_PATH - 1) // LONGEST_PATH
        segment_offsets = LONGEST_PATH * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        starts = (
            np.repeat(lengths_to_offsets(lengths)[:-1], segment_counts)
            + segment_offsets
        )
        lengths = np.diff(starts, append=lengths.sum())
        is_ambiguous = (
            lattice.offsets[starts + lengths] - lattice.offsets[starts] > lengths
        )
        starts = starts[is_ambiguous]
        lengths = lengths[is_ambiguous]
        readings = lattice.readings[lattice.offsets[:-1]]
        for start, stop in chunk_by_size(lengths, CHARACTERS_PER_PASS):
            arcs = self._viterbi(lattice, starts[start:stop], lengths[start:stop])
            readings[concat_ranges(starts[start:stop], lengths[start:stop])] = (
                lattice.readings[arcs]
            )
        return readings

    def _viterbi(
        self, lattice: Lattice, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the arcs of the minimum-cost path through each segment, in order."""
        segment_ids = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        path_costs = np.zeros(len(starts))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[segment_ids] > step)
            positions = starts[segment_ids[active]] + step
            arc_counts = lattice.offsets[positions + 1] - lattice.offsets[positions]
            parents = np.repeat(active, arc_counts)
            arcs = concat_ranges(lattice.offsets[positions], arc_counts)
            symbols = _encode_symbols(lattice.readings[arcs])
            is_deletion = lattice.readings[arcs] == NOTHING
            segment_ids = segment_ids[parents]
            ngrams = states[parents] * SYMBOLS + symbols
            path_costs = (
                path_costs[parents]
                + lattice.costs[arcs]
                + np.where(is_deletion, 0, self.costs[ngrams])
            )
            is_done = lengths[segment_ids] == step + 1
            states = (
                np.where(
                    is_deletion, states[parents], ngrams % NUM_STATES * (symbols > 0)
                )
                * ~is_done
            )

            order = np.lexsort((path_costs, segment_ids * NUM_STATES + states))
            best = order[is_run_start(segment_ids[order], states[order])]
            segment_ids = segment_ids[best]
            states = states[best]
            path_costs = path_costs[best]
            backpointers.append(
                (parents[best], arcs[best], np.flatnonzero(is_done[best]))
            )
        best_arcs, paths = [], np.zeros(0, np.int64)
        for parents, arcs, finished in reversed(backpointers):
            paths = np.append(paths, finished)
            best_arcs.append(arcs[paths])
            paths = parents[paths]
        return np.sort(np.concatenate(best_arcs))


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model with Witten-Bell smoothing on the unobfuscated words of all documents.

    Counts are pre-aggregated per task, and the alphabet size bounds the data collected to the driver. An empty
    corpus yields uniform costs.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_STATES * SYMBOLS, np.int64)
        for batch in slice_text_batches(batches):
            words = _split_words(batch["text"])
            is_plain = pc.match_substring_regex(
                words.distinct, PLAIN_WORD_PATTERN
            ).to_numpy(zero_copy_only=False)
            code_points, lengths = _words_to_code_points(words.distinct)
            word_counts = np.bincount(words.numbers, minlength=len(lengths)) * is_plain
            np.add.at(
                counts,
                _encode_ngrams(_encode_symbols(code_points)),
                np.repeat(word_counts, lengths),
            )
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "uses": counts[ngrams]})

    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_ngrams, "gram bigint, uses bigint")
    )
    totals = (
        partial_counts.filter(F.col("gram") > 0)
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(NUM_STATES * SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["uses"].to_numpy()
    probabilities = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_types * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    costs = np.minimum(-np.log(probabilities.ravel()), MAX_COST).astype(np.float32)
    costs[0] = 0
    return CharacterModel(costs)


def restore_texts(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the space-separated ``restored`` words per row (empty if the text has no letters)."""
    get_model = broadcast_per_worker(documents.sparkSession, model)

    def restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = get_model().restore(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "restored": words.joined()}
            )

    return select_texts(documents).mapInArrow(
        restore_batches, "doc_id bigint, restored string"
    )


def _split_words(texts: pa.Array) -> WordBatch:
    """Split on whitespace and lowercase, merging each run of spaced-out single characters into one word."""
    tokens = pc.utf8_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    vocab = pc.utf8_lower(words.dictionary)
    word_ids = words.indices.to_numpy().copy()
    row_indices = tokens.value_parent_indices().to_numpy()
    is_single_char = pc.match_substring_regex(vocab, SINGLE_CHARACTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    single_indices = np.flatnonzero(is_single_char[word_ids])
    run_offsets = np.flatnonzero(
        is_run_start(
            single_indices - np.arange(len(single_indices)), row_indices[single_indices]
        )
    )
    sizes = np.diff(run_offsets, append=len(single_indices))
    starts = single_indices[run_offsets[sizes >= MIN_SPACED_RUN_LENGTH]]
    sizes = sizes[sizes >= MIN_SPACED_RUN_LENGTH]
    runs = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), vocab.take(word_ids[concat_ranges(starts, sizes)])
    )
    word_ids[starts] = len(vocab) + np.arange(len(starts))
    merged_indices = concat_ranges(starts + 1, sizes - 1)
    offsets = tokens.offsets.to_numpy()
    vocab = pa.concat_arrays([vocab, pc.binary_join(runs, " ")])
    return WordBatch(
        vocab,
        np.delete(word_ids, merged_indices),
        offsets - np.searchsorted(merged_indices, offsets),
    )


def _words_to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words, each newline-terminated, and the word lengths including the newline."""
    joined = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
    return to_code_points(joined), pc.utf8_length(words).to_numpy().astype(np.int64) + 1


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
    return np.where(
        is_latin, code_points - ord("a") + 1, 27 + code_points % (SYMBOLS - 27)
    ) * _is_letter(code_points)


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(code_points.view("<U1"))


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context within the same word as one integer."""
    ngrams = symbols.copy()
    previous = np.roll(symbols, 1)
    for distance in range(1, ORDER):
        ngrams += previous * SYMBOLS**distance
        previous = np.roll(symbols, distance + 1) * (previous > 0)
    return ngrams


def _build_lattice(code_points: np.ndarray, lengths: np.ndarray) -> Lattice:
    """Build each character's candidate readings. Words without letters, such as numbers, get only the literal one."""
    is_letter = _is_letter(code_points)
    offsets = lengths_to_offsets(lengths)
    word_indices = lengths_to_row_indices(lengths)
    cumulative_letters = lengths_to_offsets(is_letter)
    has_letter_before = (
        cumulative_letters[:-1] > cumulative_letters[offsets[:-1]][word_indices]
    )
    has_letter_after = (
        cumulative_letters[1:] < cumulative_letters[offsets[1:]][word_indices]
    )
    is_interior = has_letter_before & has_letter_after
    non_latin_positions = np.flatnonzero(
        (has_letter_before | has_letter_after)
        & ((code_points < ord("a")) | (code_points > ord("z")))
    )

    is_repeat = (code_points == np.roll(code_points, 1)) & (
        is_letter | has_letter_after
    )
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_separator = has_letter_after & ~np.strings.isalnum(code_points.view("<U1")) | (
        code_points == GAP
    )
    mask_positions = np.flatnonzero(is_interior & (code_points == ord(MASK)))
    non_latin_code_points = code_points[non_latin_positions]
    edits = [
        (np.flatnonzero(is_elongated), NOTHING, STRETCH_COST),
        (np.flatnonzero(is_repeat & ~is_elongated), NOTHING, DOUBLE_COST),
        (np.flatnonzero(is_separator), NOTHING, SPACING_COST),
        *((mask_positions, ord(letter), MASK_COST) for letter in MASKED_LETTERS),
        *(
            (
                non_latin_positions[non_latin_code_points == ord(glyph)],
                ord(letter),
                LOOKALIKE_COST,
            )
            for glyph, letters in HOMOGLYPHS.items()
            for letter in letters
        ),
    ]
    counts = 1 + np.bincount(
        np.concatenate([positions for positions, _, _ in edits]),
        minlength=len(code_points),
    )
    lattice = Lattice(
        lengths_to_offsets(counts),
        np.zeros(counts.sum(), "<i4"),
        np.zeros(counts.sum(), np.float32),
    )
    cursors = lattice.offsets[:-1].copy()
    lattice.readings[cursors] = np.where(is_letter, code_points, GAP)
    for positions, reading, cost in edits:
        cursors[positions] += 1
        lattice.readings[cursors[positions]], lattice.costs[cursors[positions]] = (
            reading,
            cost,
        )
    return lattice
