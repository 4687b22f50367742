"""Helpers for building small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

from pyspark.sql import functions as F

from candlemill.sources.stores import create_local_df

SYLLABLES = "ka lo mi nu pe ra si to vu an el or ä é".split()
# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "digest",
        "identity",
        "document",
        "score",
        "spans",
        "masked",
        "start",
        "length",
        "ids",
        "part",
    ),
    *(
        "piece",
        "serial",
        "place",
        "step",
        "weight",
        "tokens",
        "template",
        "host",
        "rule",
        "n_tokens",
        "toxic",
    ),
)


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def replace_random_words(text, num_replacements, seed):
    """Return the text with randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_replacements):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    *(
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "a"),
        (5, "Two words"),
        (6, "two\x0bWORDS "),
        (-7, "É́ ß İ 漢字 😀\0"),
    ),
    *(
        (None, generate_text(30, 1)),
        (None, None),
        (8, generate_text(30, 2)),
        (8, generate_text(30, 2)),
        (8, generate_text(30, 3)),
        (9, generate_text(30, 1)),
    ),
    *((2**63 - 1, generate_text(40_000, 4)), (-(2**63), "z" * 70_000)),
]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns whose names could collide."""
    return with_clashing_columns(
        create_local_df(spark, "doc_id bigint, text string", list(rows)).repartition(3)
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_sorted_rows(rows):
    """Return a DataFrame or iterable of rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
