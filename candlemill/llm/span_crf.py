"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for labelling entity spans in text.

A text is segmented into entities of bounded length and single non-entity tokens. The score of a segmentation is
the sum of its entities' span-level feature weights, plus a transition weight for each pair of adjacent entities.
Training maximises the conditional likelihood of the labelled segmentation; decoding finds the highest-scoring one.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.descent import minimize
from candlemill.llm.span_features import (
    Tokens,
    find_candidate_segments,
    extract_segment_features,
    tokenize,
)

IMPOSSIBLE, NEGLIGIBLE = -1e9, 1e-5
MIN_FEATURE_COUNT = 3


class Span(NamedTuple):
    """An entity of type ``kind`` covering the code point range ``[start, end)`` of a text."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A training example: a short text with all of its entities labelled."""

    text: str
    spans: Sequence[Span]


class SpanModel(NamedTuple):
    """A trained CRF. ``weights`` has a column per entity type, a row per feature and a zero row for unknown ones."""

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def find(
        self, texts: Sequence[str], entity_penalty: float = 1.0
    ) -> list[list[Span]]:
        """Return each text's predicted entities in order, subtracting ``entity_penalty`` from every entity score."""
        tokens, text_starts = tokenize(texts)
        first_tokens, last_tokens = find_candidate_segments(tokens)
        scores = _score_segments(
            self.weights,
            _lookup_feature_rows(
                self.features,
                extract_segment_features(tokens, first_tokens, last_tokens),
            ),
        )
        spans = [[] for _ in texts]
        for segment, kind in find_best_segmentation(
            first_tokens, last_tokens, scores - entity_penalty, self.transitions
        ):
            start = tokens.starts[first_tokens[segment]]
            end = tokens.stops[last_tokens[segment]]
            text_idx = np.searchsorted(text_starts, start, "right") - 1
            spans[text_idx].append(
                Span(
                    self.kinds[kind],
                    int(start - text_starts[text_idx]),
                    int(end - text_starts[text_idx]),
                )
            )
        return spans


def find_best_segmentation(
    first_tokens: np.ndarray,
    last_tokens: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> list[tuple[int, int]]:
    """Return the (segment, kind) pairs of the best segmentation, using Viterbi decoding over segment end positions.

    Non-entity tokens score 0, so an entity whose score is not positive even with the best transitions on both sides
    cannot improve a segmentation. Pruning these leaves only a few candidates to visit.
    """
    segments, kinds = np.nonzero(scores + 2 * transitions.max(initial=0) > 0)
    entities = sorted(
        zip(last_tokens[segments].tolist(), segments.tolist(), kinds.tolist())
    )
    ends = [last for last, _, _ in entities]
    best_ending_at, best_before = [], [(0.0, -1)]
    for entity_idx, (_, segment, kind) in enumerate(entities):
        adjacent_start, adjacent_stop = bisect_left(
            ends, first_tokens[segment] - 1
        ), bisect_right(ends, first_tokens[segment] - 1)
        adjacent_paths = [
            (best_ending_at[i][0] + transitions[entities[i][2], kind], i)
            for i in range(adjacent_start, adjacent_stop)
        ]
        prefix_score, backpointer = max([best_before[adjacent_start], *adjacent_paths])
        best_ending_at.append(
            (prefix_score + float(scores[segment, kind]), backpointer)
        )
        best_before.append(max(best_before[-1], (best_ending_at[-1][0], entity_idx)))
    best_path, entity_idx = [], best_before[-1][1]
    while entity_idx >= 0:
        best_path.append(entities[entity_idx][1:])
        entity_idx = best_ending_at[entity_idx][1]
    return best_path[::-1]


def train_span_model(
    examples: Sequence[Example], steps: int = 40, l2_penalty: float = 0.05
) -> SpanModel:
    """Train the CRF on a bounded list of examples. Labelled spans that are not candidate segments are ignored."""
    kinds = sorted({span.kind for example in examples for span in example.spans})
    tokens, text_starts = tokenize([example.text for example in examples])
    first_tokens, last_tokens = find_candidate_segments(tokens)
    hashes = extract_segment_features(tokens, first_tokens, last_tokens)
    features, feature_counts = np.unique(hashes, return_counts=True)
    features = features[feature_counts >= MIN_FEATURE_COUNT]
    feature_rows = _lookup_feature_rows(features, hashes)
    labels = _build_segment_labels(
        examples, kinds, tokens, text_starts, first_tokens, last_tokens
    )
    end_labels, start_labels = np.zeros((2, len(tokens.starts) + 1, len(kinds)))
    np.add.at(end_labels, last_tokens + 1, labels)
    np.add.at(start_labels, first_tokens, labels)
    observed_transitions = end_labels.T @ start_labels
    lattice = SegmentLattice(
        first_tokens, last_tokens, np.searchsorted(tokens.starts, [0, *text_starts[1:]])
    )

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        marginals, expected_transitions = lattice.expectations(
            _score_segments(weights, feature_rows), transitions
        )
        weight_grad = l2_penalty * weights
        for kind, errors in enumerate((marginals - labels).T):
            error_idx = np.flatnonzero(np.abs(errors) > NEGLIGIBLE)
            weight_grad[:, kind] += np.bincount(
                feature_rows[:, error_idx].ravel(),
                np.tile(errors[error_idx], len(feature_rows)),
                len(weights),
            )
        weight_grad[-1] = 0
        return [weight_grad, expected_transitions - observed_transitions + transitions]

    initial_params = np.zeros((len(features) + 1, len(kinds))), np.zeros(
        (len(kinds), len(kinds))
    )
    weights, transitions = minimize(compute_gradients, initial_params, steps, rate=0.5)
    return SpanModel(kinds, features, weights.astype(np.float32), transitions)


class SegmentLattice:
    """The lattice of all segmentations of a text batch. Label 0 is a non-entity token; ``k + 1`` is kind ``k``."""

    def __init__(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray, text_bounds: np.ndarray
    ):
        token_idx = np.arange(text_bounds[-1])
        multi_token_idx = np.flatnonzero(last_tokens > first_tokens)
        self.candidates = first_tokens.copy()
        self.candidates[multi_token_idx] = len(token_idx) + np.arange(
            len(multi_token_idx)
        )
        first_tokens = np.append(token_idx, first_tokens[multi_token_idx])
        stops = np.append(token_idx, last_tokens[multi_token_idx]) + 1
        self.texts = np.searchsorted(text_bounds, first_tokens, "right") - 1
        self.is_single = stops - first_tokens == 1
        # Nodes are token boundaries, so a text with n tokens has n + 1 nodes.
        self.sources, self.targets = first_tokens + self.texts, stops + self.texts
        self.first_nodes = text_bounds + np.arange(len(text_bounds))
        self.forward = _group_indices_by_step(first_tokens - text_bounds[self.texts])
        self.backward = _group_indices_by_step(text_bounds[self.texts + 1] - stops)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the marginals per candidate and kind, and the expected transition counts."""
        arc_scores = np.full((len(self.texts), scores.shape[1] + 1), IMPOSSIBLE)
        arc_scores[self.is_single, 0], arc_scores[self.candidates, 1:] = 0, scores
        potentials = np.exp(np.pad(transitions, (1, 0)))
        start_nodes = self.first_nodes[:-1]
        end_nodes = self.first_nodes[1:] - 1
        alpha, arc_alpha = self._sweep(
            arc_scores,
            potentials,
            start_nodes,
            self.forward,
            self.sources,
            self.targets,
        )
        beta, arc_beta = self._sweep(
            arc_scores,
            potentials.T,
            end_nodes,
            self.backward,
            self.targets,
            self.sources,
        )
        log_z = np.logaddexp.reduce(alpha[end_nodes], axis=1)
        marginals = np.exp(
            (arc_alpha + arc_scores + arc_beta - log_z[self.texts, None])[
                self.candidates, 1:
            ]
        )
        max_alpha = alpha.max(axis=1, keepdims=True)
        node_log_z = np.repeat(log_z, np.diff(self.first_nodes))[:, None]
        return (
            marginals,
            (
                np.exp(alpha - max_alpha).T
                @ np.exp(beta + max_alpha - node_log_z)
                * potentials
            )[1:, 1:],
        )

    def _sweep(
        self, arc_scores, potentials, initial_nodes, arcs_by_step, sources, targets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one forward or backward pass. Return log path sums into each node (by last label) and into each arc."""
        node_scores = np.full((self.first_nodes[-1], arc_scores.shape[1]), IMPOSSIBLE)
        incoming_scores = np.empty_like(arc_scores)
        node_scores[initial_nodes, 0] = 0
        for arcs in arcs_by_step:
            source_scores = node_scores[sources[arcs]]
            max_scores = source_scores.max(axis=1, keepdims=True)
            incoming_scores[arcs] = (
                np.log(np.exp(source_scores - max_scores) @ potentials) + max_scores
            )
            node_scores[targets[arcs]] = np.logaddexp(
                node_scores[targets[arcs]], incoming_scores[arcs] + arc_scores[arcs]
            )
        return node_scores, incoming_scores


def _group_indices_by_step(steps: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(steps, kind="stable"), np.cumsum(np.bincount(steps))[:-1]
    )


def _lookup_feature_rows(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    rows = pc.index_in(pa.array(hashes.ravel()), pa.array(features))
    return rows.fill_null(len(features)).to_numpy().reshape(hashes.shape)


def _score_segments(weights: np.ndarray, feature_rows: np.ndarray) -> np.ndarray:
    return sum(weights.take(row, axis=0) for row in feature_rows)


def _build_segment_labels(
    examples: Sequence[Example],
    kinds: list[str],
    tokens: Tokens,
    text_starts: np.ndarray,
    first_tokens: np.ndarray,
    last_tokens: np.ndarray,
) -> np.ndarray:
    """Build a binary label matrix with one row per candidate segment and one column per entity type."""
    candidate_bounds = zip(
        tokens.starts[first_tokens].tolist(), tokens.stops[last_tokens].tolist()
    )
    segment_by_bounds = {bounds: i for i, bounds in enumerate(candidate_bounds)}
    labels = np.zeros((len(first_tokens), len(kinds)))
    for example, offset in zip(examples, text_starts.tolist()):
        for kind, start, end in example.spans:
            if (bounds := (offset + start, offset + end)) in segment_by_bounds:
                labels[segment_by_bounds[bounds], kinds.index(kind)] = 1
    return labels
