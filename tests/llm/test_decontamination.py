"""Tests that decontamination flags copied and re-parameterised benchmark items, but not near misses."""

import random

import pytest

from candlemill.llm.decontamination import drop_contaminated, find_contamination
from candlemill.operators.skew import BROADCAST_SETTING
from candlemill.sources.stores import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark questions.
MATH_PROBLEM = "Tom has 15 apples and gives 4 to Ann. Ann walks 3 miles to meet Tom. How many apples does Tom have left?"
LONG = generate_text(80, 77)
SHORT = "Name the größte lake."
NUMBERS = "3 1 4 1 5 9 2 6 5"
BENCHMARK_ITEMS = [
    (1, MATH_PROBLEM),
    (1, MATH_PROBLEM),
    (2, LONG),
    (3, SHORT),
    (4, NUMBERS),
    (None, generate_text(20, 78)),
    (5, None),
    (6, ""),
    (7, "a"),
]
CONTAMINATED_TEXTS = {
    MATH_PROBLEM: [1],
    MATH_PROBLEM.upper().replace(" ", "!!\n "): [1],
    MATH_PROBLEM.lower(): [1],
    "Ida has 1,200 apples and gives six to Lee. Lee walks 2.5km to meet Ida. How many apples does Ida have left": [
        1
    ],
    " ".join(LONG.split()[30:43]): [2],
    f"{replace_random_words(LONG, 4, 0)} {SHORT.upper()}": [2, 3],
    NUMBERS: [4],
    generate_text(20, 78): [],
}
NEAR_MISS_TEXTS = [
    "Bob has 15 apples and gives 4 to Eve. Kim walks 3 miles to meet Joe. How many apples does Max have left?",
    "Tom has 15 apples and gives them all away.",
    " ".join(LONG.split()[30:42]),
    "9 8 7 8 6 5 4 3 6",
    "Name the größte river.",
]


@pytest.fixture
def benchmark(spark):
    return with_clashing_columns(
        create_local_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )


def embed_in_documents(texts, first_id):
    return [
        (
            doc_id,
            f"{generate_text(40, doc_id)}. {text} {generate_text(40, -doc_id - 1000)}",
        )
        for doc_id, text in enumerate(texts, first_id)
    ]


@pytest.mark.parametrize("broadcast_rows", [500_000, 50, 0])
def test_detects_contamination_with_any_join_strategy(
    spark, benchmark, configure, broadcast_rows
):
    configure({BROADCAST_SETTING: str(broadcast_rows)})
    clean_rows = [*embed_in_documents(NEAR_MISS_TEXTS, 200), *EDGE_CASE_ROWS]
    actual = find_contamination(
        make_documents_df(
            spark, [*embed_in_documents(CONTAMINATED_TEXTS, 100), *clean_rows]
        ),
        benchmark,
    ).collect()
    expected = [
        (doc_id, True, item_ids)
        for doc_id, item_ids in enumerate(CONTAMINATED_TEXTS.values(), 100)
    ]
    assert collect_sorted_rows(row[:3] for row in actual) == collect_sorted_rows(
        [*expected, *((doc_id, False, []) for doc_id, _ in clean_rows)]
    )
    metrics_by_id = {row.doc_id: row[3:] for row in actual}
    assert (
        metrics_by_id[100],
        metrics_by_id[103],
        metrics_by_id[104],
        metrics_by_id[200],
    ) == ((1, 0), (1, 9), (13 / 80, 0), (0, 0))


def test_copies_have_full_coverage_regardless_of_case(spark, benchmark):
    rng = random.Random(0)

    def randomize_case(text):
        return " ".join(
            rng.choice([str.lower, str.upper, str.title])(word) for word in text.split()
        )

    expected_by_text = {
        MATH_PROBLEM: ([1], 1),
        MATH_PROBLEM.replace("15", "82"): ([1], 1),
        LONG: ([2], 1),
        generate_text(80, 79): ([], 0),
    }
    case_transforms = str.title, str.swapcase, randomize_case, randomize_case
    rows = embed_in_documents(
        [transform(text) for text in expected_by_text for transform in case_transforms],
        100,
    )
    actual = sorted(
        find_contamination(make_documents_df(spark, rows), benchmark).collect()
    )
    assert [(row.item_ids, row.coverage) for row in actual] == [
        expected for expected in expected_by_text.values() for _ in case_transforms
    ]


def test_drops_only_contaminated_rows(spark, benchmark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, MATH_PROBLEM),
            (None, MATH_PROBLEM),
            (None, MATH_PROBLEM),
            (10, f"{MATH_PROBLEM} " * 2000),
        ],
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark)
    ) == collect_sorted_rows(make_documents_df(spark, EDGE_CASE_ROWS))
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == docs_df.count()
