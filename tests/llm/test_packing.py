"""Tests for sequence packing: the plan against a greedy reference, and the document-to-sequence round trip."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlemill.llm.encoding import tokenizer_path
from candlemill.llm.packing import (
    pack_documents,
    build_packed_sequences,
    plan_shortest_pack_first,
)
from candlemill.llm.queries import WORD_VOCABULARY
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)


def reference_packing(lengths, capacity):
    packs = []
    for length in sorted(lengths, reverse=True):
        heapq.heappush(
            packs,
            length
            + (heapq.heappop(packs) if packs and packs[0] + length <= capacity else 0),
        )
    return sorted(packs)


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_shortest_pack_first_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), rng.randint(1, 30)), k=400)
    histogram = Counter(lengths)
    tokens_by_sequence = Counter()
    for length, placements in plan_shortest_pack_first(histogram, 64).items():
        for rank in range(histogram[length]):
            placement = max(
                candidate for candidate in placements if candidate.first_rank <= rank
            )
            sequence_delta, slot = divmod(
                rank - placement.first_rank, placement.per_sequence
            )
            assert (
                tokens_by_sequence[placement.first_sequence + sequence_delta]
                == placement.first_offset + slot * length
            )
            tokens_by_sequence[placement.first_sequence + sequence_delta] += length
    assert sorted(
        tokens_by_sequence[sequence_id]
        for sequence_id in range(len(tokens_by_sequence))
    ) == reference_packing(lengths, 64)


def test_plan_size_is_bounded_for_large_corpus():
    plan = plan_shortest_pack_first(
        {length: 10**12 // length for length in range(1, 257)}, 256
    )
    assert sum(map(len, plan.values())) < 20_000


def test_packed_sequences_contain_every_token_exactly_once(spark):
    texts = [
        *(generate_text(seed % 90, seed) for seed in range(10, 200)),
        *["a frequent copy"] * 100,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=10)]
    path = tokenizer_path(WORD_VOCABULARY)
    chunks_df = pack_documents(make_documents_df(spark, rows), path, 256, end_id=1)
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(chunks_df, 256, pad_id=99_999).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    tokenizer = Tokenizer.from_file(path)
    expected = []
    actual = []
    tokens_by_sequence = defaultdict(int)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == tokens_by_sequence[chunk.sequence_id]
        tokens_by_sequence[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids.tolist()))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    for sequence_id, sequence in sequences.items():
        assert np.frombuffer(sequence.ids, "<u4")[
            tokens_by_sequence[sequence_id] :
        ].tolist() == [99_999] * (256 - sum(sequence.lengths))
    assert sum(tokens_by_sequence.values()) > 0.98 * 256 * len(sequences)
