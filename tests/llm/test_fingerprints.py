"""Tests of closed syncmer fingerprints against a reference implementation, and of shared passage detection."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from candlemill.llm.fingerprints import (
    SyncmerParams,
    align_passages,
    fingerprint_documents,
    fingerprint_similarity,
)
from candlemill.sources.stores import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)


def spark_hash(data):
    return int.from_bytes(xxh64(data, seed=42).digest(), signed=True)


def reference_anchors(text, k, s):
    data = (text or "").encode()
    smer_hashes = [
        spark_hash(data[offset : offset + s]) for offset in range(len(data) - s + 1)
    ]
    kmer_windows = (
        smer_hashes[offset : offset + k - s + 1] for offset in range(len(data) - k + 1)
    )
    anchor_offsets = [
        offset
        for offset, hashes in enumerate(kmer_windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]
    return [
        (offset, spark_hash(data[offset : offset + k])) for offset in anchor_offsets
    ] or [(0, spark_hash(data))]


@pytest.mark.parametrize("syncmers", [SyncmerParams(), SyncmerParams(5, 4)])
def test_anchors_match_reference_and_have_bounded_gaps(spark, syncmers):
    rows = [
        *EDGE_CASE_ROWS,
        *((length, generate_text(20, length)[:length]) for length in range(40)),
    ]
    actual = fingerprint_documents(make_documents_df(spark, rows), syncmers).collect()
    expected = [(doc_id, reference_anchors(text, *syncmers)) for doc_id, text in rows]
    assert collect_sorted_rows(
        (row.doc_id, list(map(tuple, row.anchors))) for row in actual
    ) == collect_sorted_rows(expected)
    for row in actual:
        assert row.fingerprint == sorted({anchor.hash for anchor in row.anchors})
        assert all(
            current[0] - previous[0] <= syncmers.k - syncmers.s
            for previous, current in pairwise(row.anchors)
        )


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(400, seed) for seed in range(3))
    pairs = [
        (first + second, first + second),
        (first + second, first + third),
        (first, second),
        (None, ""),
        ("a", "b"),
    ]
    fingerprints = [SyncmerParams().fingerprint(F.col(name)) for name in "ab"]
    similarities = [
        row[0]
        for row in create_local_df(spark, "a string, b string", pairs)
        .select(fingerprint_similarity(*fingerprints))
        .collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]


def test_aligns_moved_passage_and_reports_shift(spark):
    passage, prefix, other_prefix = (
        generate_text(word_count, word_count).encode() for word_count in (60, 100, 30)
    )
    pair_df = create_local_df(
        spark,
        "pair_id int, a string, b string",
        [(1, prefix + passage, other_prefix + passage)],
    )
    anchor_columns = {
        "anchors": SyncmerParams().anchors(F.col("a")),
        "other_anchors": SyncmerParams().anchors(F.col("b")),
    }
    [alignment] = align_passages(pair_df.withColumns(anchor_columns)).collect()
    assert alignment.shift == len(other_prefix) - len(prefix)
    assert (alignment.start, alignment.stop) == pytest.approx(
        (len(prefix), len(prefix + passage)), abs=SyncmerParams().k
    )
