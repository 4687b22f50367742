"""Tests for the corpus jobs on a cluster with no shuffle partition count configured."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.llm import queries

# Synthetic data: eight unrelated texts, each with one exact duplicate.
TEXTS = [
    " ".join(f"{first}{second}ra" for second in "abcdefghijkl") for first in "bdfgklmn"
] * 2


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = list(range(len(TEXTS)))
    metadata_columns = {
        "lang": ["en"] * len(doc_ids),
        "source": ["web"] * len(doc_ids),
        "n_chars": [len(text) for text in TEXTS],
    }
    tables = {
        "documents": {"doc_id": doc_ids, "text": TEXTS, **metadata_columns},
        "labels": {"doc_id": doc_ids, "toxic": [0] * len(doc_ids)},
        "benchmark": {
            "item_id": [0],
            "text": [
                "which of these rivers flows through the old town and into the sea"
            ],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_packs_first_occurrence_of_each_text(
    spark, untuned_cluster, corpus_dir
):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ) == list(range(8))


def test_shards_are_balanced(spark, untuned_cluster, corpus_dir):
    assignments = (
        queries.document_shards(spark, corpus_dir).select("shard", "slot").collect()
    )
    assert sorted(assignments) == [
        (shard, slot) for shard in range(8) for slot in range(2)
    ]


def test_duplicates_are_grouped(spark, untuned_cluster, corpus_dir):
    groups = (
        queries.near_duplicate_groups(spark, corpus_dir)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(groups) == [(doc_id, doc_id % 8) for doc_id in range(16)]


def test_documents_are_packed_without_splitting(spark, untuned_cluster, corpus_dir):
    chunks = queries.document_packing(spark, corpus_dir).collect()
    assert sorted(
        chunk.doc_id for chunk in chunks if chunk.length == chunk.doc_tokens
    ) == list(range(16))
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 16
