"""Tests for the PII regexes and span CRF against brute-force references. All names, numbers and keys are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm.pii import default_span_model, find_pii, mask_pii, pattern_spans
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.span_crf import SegmentLattice, find_best_segmentation
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted_rows, make_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (_é07",
    "b.c",
    "1.2.",
    "0255",
    "256",
    "4111111111111111",
    "+1 (555) ",
    "010-0199",
    "a@b.c",
]


def is_valid_match(pii_type, matched_text):
    digits = re.sub("[^0-9]", "", matched_text)
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(digits[::-1])
    )
    if pii_type == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if pii_type == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert pattern_spans(text) == [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_match(pii_type, match[0])
    ]


def all_segmentations(
    starts, ends, scores, transitions, position=0, previous_label=None
):
    """Yield (score, entities) for every possible segmentation of six tokens."""
    if position == 6:
        yield 0.0, []
        return
    yield from all_segmentations(starts, ends, scores, transitions, position + 1)
    for segment in np.flatnonzero(starts == position):
        for label in range(2):
            segment_score = scores[segment, label] + (
                0 if previous_label is None else transitions[previous_label, label]
            )
            for suffix_score, suffix in all_segmentations(
                starts, ends, scores, transitions, ends[segment] + 1, label
            ):
                yield segment_score + suffix_score, [(segment, label), *suffix]


@pytest.mark.parametrize("seed", range(15))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end) for start in range(6) for end in range(start, min(start + 3, 6))
    ]
    starts, ends = rng.permutation(spans)[:11].T
    scores = rng.normal(-0.5, 2, (11, 2))
    transitions = rng.normal(0, 1.5, (2, 2))
    segmentations = list(all_segmentations(starts, ends, scores, transitions))
    assert (
        find_best_segmentation(starts, ends, scores, transitions)
        == max(segmentations)[1]
    )

    marginals = np.zeros((11, 2))
    transition_counts = np.zeros((2, 2))
    normalizer = sum(np.exp(score) for score, _ in segmentations)
    for score, entities in segmentations:
        for i, (segment, label) in enumerate(entities):
            marginals[segment, label] += np.exp(score) / normalizer
            if i and ends[entities[i - 1][0]] + 1 == starts[segment]:
                transition_counts[entities[i - 1][1], label] += (
                    np.exp(score) / normalizer
                )
    batched_lattice = SegmentLattice(
        np.append(starts, starts + 6), np.append(ends, ends + 6), np.array([0, 6, 12])
    )
    actual = batched_lattice.expectations(np.vstack([scores, scores]), transitions)
    np.testing.assert_allclose(actual[0], np.vstack([marginals, marginals]))
    np.testing.assert_allclose(actual[1], 2 * transition_counts)


def test_span_model_exact_match_precision_and_recall_on_held_out_examples():
    held_out = generate_synthetic_examples(800, seed=1)
    predicted_spans = default_span_model().find([example.text for example in held_out])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predicted_spans, held_out)
    )
    assert true_positives > 0.98 * sum(map(len, predicted_spans))
    assert true_positives > 0.93 * sum(len(example.spans) for example in held_out)


EXPECTED_MASKED_TEXTS = {
    "😀 write to ann.lee@mail.example or 10.0.0.1.": "😀 write to [EMAIL] or [IP].",
    "paid by 4111 1111 1111 1111, phone +1 (555) 010-0199": "paid by [CARD], phone [PHONE]",
    "1.2.3.4@host.example": "[EMAIL]",
    "We met Dr. Ilse Brandvold, who lives at 12 Elm Street.": "We met Dr. [PERSON], who lives at [ADDRESS].",
    "She was born on 04/07/1981 and has SSN 000-12-3456.": "She was born on [BIRTH_DATE] and has SSN [NATIONAL_ID].",
    "log in with password=wombat77 today": "log in with password=[SECRET] today",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "It was published on 04/07/1981. The Annual Report lists order 4111111111111112 and version 1.2.3.400.",
    "7" * 50_000 + "@",
]


def test_masks_pii_and_preserves_other_text(spark):
    def make_corpus_df(texts):
        rows = [*enumerate([*texts, *NON_PII_TEXTS], 100), *EDGE_CASE_ROWS]
        return make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    masked_df = mask_pii(make_corpus_df(EXPECTED_MASKED_TEXTS), default_span_model())
    assert (masked_df.dtypes, collect_sorted_rows(masked_df)) == (
        make_corpus_df([]).dtypes,
        collect_sorted_rows(make_corpus_df(EXPECTED_MASKED_TEXTS.values())),
    )


def test_spans_use_code_point_offsets_and_keep_overlapping_matches(spark):
    spans_df = find_pii(
        make_documents_df(spark, [(0, "😀 1.2.3.4@host.example"), *EDGE_CASE_ROWS]),
        default_span_model(),
    )
    expected = [
        (0, [("email", 2, 22), ("ip", 2, 9)]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert collect_sorted_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in spans_df.collect()
    ) == collect_sorted_rows(expected)
