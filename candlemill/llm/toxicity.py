"""Score documents for toxicity after restoring obfuscated words (see ``deobfuscation``).

The score is a logistic function of the density of predictive *stems* (whole words and word prefixes) in the
deobfuscated text. The stems and their weights are learned from labels, in whichever languages the labels cover.
Weights are non-negative, so benign words can dilute abusive content but never cancel it out. A long text scores at
least as high as its most toxic passage would on its own, so padding cannot be used to evade detection.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    pack_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_text_batches,
    select_texts,
    unpack_binary_array,
    sanitized_text,
)
from candlemill.llm.deobfuscation import CharacterModel, fit_character_model
from candlemill.llm.descent import minimize
from candlemill.llm.encoding import WordBatch
from candlemill.llm.work import broadcast_per_worker, written_wide
from candlemill.operators.skew import broadcast_if_small

STEM_LENGTHS = range(3, 10)
STEMMING_SLICE_BYTES = 1 << 19
MAX_CANDIDATE_STEMS = 2000
# Smoothing term added to the word count in densities, so that one word cannot dominate a very short text's score.
PRIOR_WORDS = 100
PASSAGE_WORDS = 400
LASSO, RIDGE = 0.03, 0.03
CLEAN_LOG_ODDS = -3.0


class ToxicityModel(NamedTuple):
    """A character model for deobfuscation, plus the predictive ``stems`` and their ``weights``."""

    characters: CharacterModel
    stems: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = self.characters.restore(texts)
        stems, word_indices = _extract_stems(words.distinct)
        stem_weights = np.append(self.weights, 0)[
            pc.index_in(stems, self.stems).fill_null(-1).to_numpy()
        ]
        word_weights = np.bincount(word_indices, stem_weights, len(words.distinct))[
            words.numbers
        ]
        lengths = np.diff(words.offsets)
        densities = _per_hundred_words(
            np.bincount(lengths_to_row_indices(lengths), word_weights, len(lengths)),
            lengths,
        )
        for text_idx in np.flatnonzero(lengths > PASSAGE_WORDS):
            text_weights = word_weights[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            densities[text_idx] = max(
                densities[text_idx], _max_passage_density(text_weights)
            )
        return _sigmoid(self.bias + densities)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all documents, and the stem weights on at most ``max_examples`` labelled ones.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null ID or label are dropped. An ID with
    multiple labels is toxic if any of them is; for an ID with multiple texts, the lexicographically smallest is used.
    Identical texts are deduplicated. With no toxic examples, no stems are selected and all texts get one low score.
    """
    char_model = fit_character_model(documents)
    get_char_model = broadcast_per_worker(documents.sparkSession, char_model)

    def deobfuscate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = get_char_model().restore(batch["text"])
            yield pa.record_batch({"toxic": batch["toxic"], "text": words.joined()})

    examples = _sample_examples(documents, labels, max_examples).mapInArrow(
        deobfuscate_batches, "toxic int, text string"
    )
    examples = written_wide(examples, "toxicity-examples")
    stems, log_odds = _select_candidate_stems(examples)
    weights, bias = (
        fit_stem_weights(*_compute_stem_densities(examples, stems), log_odds)
        if len(stems)
        else (log_odds, CLEAN_LOG_ODDS)
    )
    return ToxicityModel(
        char_model, stems.filter(weights > 0), weights[weights > 0], bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. The score depends only on that row's full text.

    Null or empty text gets the model's minimum score. IDs are passed through unchanged.
    """
    return select_texts(documents).select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(_score_column(documents.sparkSession, model) < threshold)


def fit_stem_weights(
    labels: np.ndarray,
    example_indices: np.ndarray,
    stem_indices: np.ndarray,
    densities: np.ndarray,
    log_odds: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on sparse ``densities``, with regularization that favours high ``log_odds`` stems."""
    values = densities * log_odds[stem_indices]
    sample_weights = np.where(labels == 1, np.sqrt(len(labels) / labels.sum()), 1)

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        errors = sample_weights * (
            _sigmoid(
                bias
                + np.bincount(
                    example_indices, values * weights[stem_indices], len(labels)
                )
            )
            - labels
        )
        return [
            np.bincount(stem_indices, values * errors[example_indices], len(log_odds))
            + LASSO
            + RIDGE * weights,
            errors.sum(),
        ]

    initial_params = np.zeros(len(log_odds)), np.array(CLEAN_LOG_ODDS)
    weights, bias = minimize(
        compute_gradients, initial_params, steps=400, rate=0.1, floors=[0, -np.inf]
    )
    return weights * log_odds, min(float(bias), 0.0)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    limit_arrow_batch_size(spark)
    get_model = broadcast_per_worker(spark, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([get_model().score(batch["text"]) for batch in batches])
        )

    return toxicity(sanitized_text())


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct labelled texts, deterministically by ``doc_id`` hash."""
    deduplicated_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = broadcast_if_small(
        deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(limit)
    )
    texts = (
        select_texts(documents)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_candidate_stems(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the stems most strongly associated with the toxic label, and their log odds ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, STEMMING_SLICE_BYTES):
            stems, text_indices, stem_indices, _ = _count_stems(
                _split_words(batch["text"])
            )
            toxic_counts = np.bincount(
                stem_indices, batch["toxic"].to_numpy()[text_indices], len(stems)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "stem": stems,
                    "toxic": toxic_counts,
                    "texts": np.bincount(stem_indices, minlength=len(stems)),
                }
            )

    n_toxic, n_total = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    prior_odds = (n_toxic + 0.5) / (n_total - n_toxic + 0.5)
    stem_stats = (
        examples.mapInArrow(
            count_doc_frequencies, "stem string, toxic bigint, texts bigint"
        )
        .groupBy("stem")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(F.col("texts") - F.col("toxic")).alias("clean"),
        )
        .withColumn(
            "odds", F.log((F.col("toxic") / prior_odds + 2) / (F.col("clean") + 2))
        )
        .filter("toxic >= 2 AND odds > 1")
    )
    top_stems = (
        stem_stats.orderBy(F.desc(F.col("toxic") * F.pow("odds", 2)), "stem")
        .limit(MAX_CANDIDATE_STEMS)
        .toArrow()
    )
    return top_stems["stem"].combine_chunks(), top_stems["odds"].to_numpy()


def _compute_stem_densities(
    examples: DataFrame, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the labels and a sparse (COO) matrix of example indices, candidate stem indices and densities.

    The numbers of examples and candidate stems are both bounded, so the result is safe to collect on the driver.
    """
    entry_dtype = np.dtype([("stem", "<i4"), ("density", "<f4")])

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, STEMMING_SLICE_BYTES):
            words = _split_words(batch["text"])
            batch_stems, text_indices, stem_indices, counts = _count_stems(words)
            entries = np.empty(len(counts), entry_dtype)
            entries["stem"] = (
                pc.index_in(batch_stems, stems).fill_null(-1).to_numpy()[stem_indices]
            )
            entries["density"] = _per_hundred_words(
                counts, np.diff(words.offsets)[text_indices]
            )
            is_candidate = entries["stem"] >= 0
            offsets = lengths_to_offsets(
                np.bincount(text_indices[is_candidate], minlength=batch.num_rows)
            )
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "uses": pack_binary_array(entries[is_candidate], offsets),
                }
            )

    collected = examples.mapInArrow(
        featurize_batches, "toxic int, uses binary"
    ).toArrow()
    collected = collected.sort_by([("uses", "ascending"), ("toxic", "ascending")])
    entries, offsets = unpack_binary_array(collected["uses"], entry_dtype)
    return (
        collected["toxic"].to_numpy(),
        lengths_to_row_indices(np.diff(offsets)),
        entries["stem"],
        entries["density"],
    )


def _split_words(texts: pa.Array) -> WordBatch:
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten().dictionary_encode()
    return WordBatch(
        words.dictionary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def _extract_stems(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all stems of the words and each stem's word index. A trailing space marks a whole-word stem."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in STEM_LENGTHS]
    prefixes = [
        pc.utf8_slice_codeunits(words.take(indices), 0, length)
        for length, indices in zip(STEM_LENGTHS, word_indices)
    ]
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays([whole_words, *prefixes]), np.concatenate(
        [np.arange(len(words)), *word_indices]
    )


def _count_stems(
    words: WordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct stems and their sparse term frequencies as text indices, stem indices and counts."""
    stems, word_indices = _extract_stems(words.distinct)
    stems = stems.dictionary_encode()
    stems_by_word = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(word_indices)),
        stems.indices.take(np.argsort(word_indices)),
    )
    stem_occurrences = stems_by_word.take(words.numbers)
    text_indices = lengths_to_row_indices(
        np.diff(stem_occurrences.offsets.to_numpy()[words.offsets])
    )
    pair_keys, counts = np.unique(
        text_indices << 32 | stem_occurrences.flatten().to_numpy(), return_counts=True
    )
    return stems.dictionary, pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts


def _max_passage_density(weights: np.ndarray) -> float:
    """Return the maximum density over a sliding window of ``PASSAGE_WORDS`` words in one text."""
    prefix_sums = np.append(0, np.cumsum(weights))
    return _per_hundred_words(
        (prefix_sums[PASSAGE_WORDS:] - prefix_sums[:-PASSAGE_WORDS]).max(),
        PASSAGE_WORDS,
    )


def _per_hundred_words(totals: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return 100 * totals / (word_counts + PRIOR_WORDS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
