"""Tests for the corpus queries and pipeline on sample and empty tables."""

import re
import zlib

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.llm import queries, sql
from candlemill.llm.pii import pattern_spans
from candlemill.llm.work import written_wide
from tests.support import assert_same_rows, frame, get_physical_plan

QUERIES = [
    *(
        queries.document_shards,
        queries.document_token_counts,
        queries.document_token_files,
        queries.document_packing,
    ),
    *(
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.personal_data_report,
    ),
    *(queries.toxicity_scores, corpus_pipeline.run),
]


@pytest.fixture(scope="module")
def sample(sample_dir):
    return {
        name: pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }


@pytest.fixture(scope="module")
def empty_dir(sample_dir, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-documents")
    for name in sample:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_near_duplicate_sql(documents):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents)
            .sql(sql.NEAR_DUPLICATE_GROUPS)
            .to_arrow_table()
        )


def find_contaminated_doc_ids(documents, benchmark):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    benchmark_items = [normalize_text(item) for item in benchmark.text]
    return set(
        documents.doc_id[
            [
                any(item in text for item in benchmark_items)
                for text in map(normalize_text, documents.text)
            ]
        ]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(result_on, empty_dir, query):
    assert result_on(empty_dir).num_rows == 0


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir, sample):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        run_near_duplicate_sql(sample["documents"]),
    )


def test_shards_report_size_and_checksum_without_python_udfs(spark, sample_dir, sample):
    shards_df = queries.document_shards(spark, sample_dir)
    actual = frame(shards_df).merge(sample["documents"], validate="1:1")
    expected = [
        (len(text_bytes) + 1, zlib.crc32(text_bytes))
        for text_bytes in map(str.encode, actual.text)
    ]
    assert list(zip(actual["size"], actual.text_crc32)) == expected
    assert actual.groupby("shard").size().to_dict() == dict.fromkeys(
        range(8), len(sample["documents"]) // 8
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(shards_df))


def test_detects_toxicity_in_held_out_documents(spark, sample_dir, sample):
    scores = frame(queries.toxicity_scores(spark, sample_dir))
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    positive_rates = (
        scores[scores.held_out]
        .merge(sample["labels"])
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.75


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir, sample):
    stage_dfs = [queries.read_corpus_table(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(written_wide(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, masked, packed = map(frame, stage_dfs)

    retention_rates = (
        sample["labels"]
        .doc_id.isin(non_toxic.doc_id)
        .groupby(sample["labels"].toxic)
        .mean()
    )
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.15
    assert sorted(deduplicated.doc_id) == sorted(
        set(run_near_duplicate_sql(non_toxic)["component_id"].to_pylist())
    )
    assert (
        set(deduplicated.doc_id) - set(decontaminated.doc_id)
        == find_contaminated_doc_ids(deduplicated, sample["benchmark"])
        != set()
    )
    assert len(decontaminated.merge(raw)) == len(decontaminated) == len(masked)
    changed = decontaminated.merge(masked, on="doc_id").query("text_x != text_y")
    assert len(changed) and changed.text_x.str.contains("[0-9@]").all()
    assert not any(map(pattern_spans, masked.text))
    assert set(packed.doc_id) == set(masked.doc_id)
    assert packed.length.sum() > 0.98 * 2048 * packed.sequence_id.nunique()
