"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import jaccard, signature_tree
from candlemill.llm.blocking import JaccardThreshold
from candlemill.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from candlemill.llm.signature_tree import build_leaves, find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_jaccard(rows, shingle_size=5, threshold_percent=80):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    component_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


@pytest.fixture(scope="module")
def families():
    """Return a corpus with a large near-threshold cluster, a chain, templated pages, exact duplicates and small clusters."""
    base = generate_text(150, 10)
    chain = generate_text(260, 11).split()
    template = generate_text(120, 12)
    texts = [
        *(replace_random_words(base, seed % 5, seed) for seed in range(130)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 160, 8)),
        *(
            f"{template} {generate_text(10 + seed % 40, 100 + seed)}"
            for seed in range(90)
        ),
        *[generate_text(25, 13)] * 40,
        *(
            replace_random_words(
                generate_text(20 + 30 * n, 200 + n), variant * n // 2, variant
            )
            for n in range(20)
            for variant in range(3)
        ),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, start=100), *EDGE_CASE_ROWS]


def test_clusters_and_link_counts_match_brute_force_across_tiles(
    spark, families, as_if_large
):
    assert collect_sorted_rows(
        cluster_by_jaccard(make_documents_df(spark, families), chunk_sets=30)
    ) == collect_sorted_rows(brute_force_jaccard(families))


def test_clusters_match_brute_force_without_link_counting(spark, families):
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, families),
        JaccardThreshold(3, 85),
        count_links=False,
        chunk_sets=8,
    )
    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        row[:3] for row in brute_force_jaccard(families, 3, 85)
    )


def test_deduplication_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    numbers = [str(number) for number in range(104)]
    boundary_rows = [
        (20, " ".join(numbers)),
        (21, " ".join(numbers[:84])),
        (22, " ".join(numbers[21:])),
    ]
    dropped_rows = [
        (6, "two\x0bWORDS "),
        (None, generate_text(30, 1)),
        boundary_rows[1],
    ]
    rows = [*EDGE_CASE_ROWS, *boundary_rows]
    expected_df = make_documents_df(
        spark, [row for row in dict.fromkeys(rows) if row not in dropped_rows]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == collect_sorted_rows(expected_df)


def test_shared_boilerplate_produces_few_tile_candidates(spark, monkeypatch):
    """Boilerplate shingles near the prefix cutoff appear in only a few prefixes, so they look rare there."""
    candidate_counts = []
    original_stars = jaccard._stars
    monkeypatch.setattr(
        jaccard,
        "_stars",
        lambda *args: candidate_counts.append(args[1].count()) or original_stars(*args),
    )
    rows = [
        (seed, f"{generate_text(300, 0)} page{seed} {generate_text(110, seed)}")
        for seed in range(1, 2000)
    ]
    assert (
        cluster_by_jaccard(make_documents_df(spark, rows))
        .agg(F.sum("n_links"))
        .first()[0]
        == 0
    )
    assert sum(candidate_counts) < 0.1 * len(rows)


def test_large_duplicate_group_is_fully_counted_without_shuffling_by_key(
    spark, monkeypatch, as_if_large
):
    """Also covers texts whose first row is repeated or has a null ID, and a cluster too large to have rare shingles."""
    plans = []
    original_written_wide = jaccard.written_wide
    monkeypatch.setattr(
        jaccard,
        "written_wide",
        lambda df, label: plans.append(get_physical_plan(df))
        or original_written_wide(df, label),
    )
    near_duplicates = [
        (doc_id, f"{generate_text(150, 10)} page{doc_id}") for doc_id in range(80)
    ]
    exact_duplicates = [(doc_id, near_duplicates[0][1]) for doc_id in range(100, 160)]
    rows = [
        *near_duplicates,
        *exact_duplicates,
        *near_duplicates[:3] * 9,
        *[(None, generate_text(150, 10))] * 5,
    ]
    assert collect_sorted_rows(
        cluster_by_jaccard(make_documents_df(spark, rows))
    ) == collect_sorted_rows(brute_force_jaccard(rows))
    (shingle_sets_plan,) = plans
    assert not re.search(r"hashpartitioning\((key|digest)", shingle_sets_plan)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sets_to_leaves(sets):
    sizes = np.array([len(shingles) for shingles in sets])
    return build_leaves(
        np.concatenate([list(shingles) for shingles in sets]),
        sizes,
        np.zeros(0),
        0 * sizes,
    )


@pytest.mark.parametrize("percent", [30, 60, 100])
def test_signature_tree_pairs_match_brute_force(percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(seed % 9 * 10, seed % 9 * 10 + 14), rng.randint(1, 14)))
        for seed in range(150)
    ]
    all_pairs = combinations(range(150), 2)
    expected = [
        (a, b)
        for a, b in all_pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    self_join_pairs = find_similar_pairs(
        sets_to_leaves(sets), np.arange(150), None, percent
    )
    assert sorted(map(tuple, np.sort(self_join_pairs.T).tolist())) == expected
    cross_pairs = find_similar_pairs(
        sets_to_leaves(sets), np.arange(5), np.arange(5, 150), percent
    )
    assert sorted(map(tuple, cross_pairs.T.tolist())) == [
        (a, b) for a, b in expected if a < 5 <= b
    ]


def test_signature_tree_prunes_most_pairs_at_internal_nodes(monkeypatch):
    visited_counts = []
    original_within_reach = signature_tree._within_reach
    monkeypatch.setattr(
        signature_tree,
        "_within_reach",
        lambda *args: visited_counts.append(args[2].shape[1])
        or original_within_reach(*args),
    )
    sets = [set(range(i % 64 * 50, i % 64 * 50 + 50)) for i in range(256)]
    assert (
        find_similar_pairs(sets_to_leaves(sets), np.arange(256), None, 80).shape[1]
        == 64 * 6
    )
    assert sum(visited_counts) < 0.05 * 256 * 255 / 2
