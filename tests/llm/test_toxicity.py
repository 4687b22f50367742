"""Tests for text deobfuscation and toxicity scoring of unseen texts. The insults are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import deobfuscation
from candlemill.llm.deobfuscation import NOTHING, restore_texts
from candlemill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from candlemill.sources.stores import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    make_documents_df,
    words,
)

INSULTS = ["idiot", "stupid", "loser", "scum"]
HARMLESS = "you are a good little fellow in the room".split()
OBFUSCATED_INSULTS = [
    "1d10t",
    "s t u p i d",
    "looooser",
    "$cum",
    "i.d.i.o.t",
    "STUUUP1D!!",
    "l0s3r",
    "sc*m",
    "idi​оt",
]


def text(seed, extras=()):
    tokens = [*words(40 + seed % 5 * 20, seed), *HARMLESS, *extras]
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


def toxic_text(seed, insults):
    return text(seed, random.Random(seed).choices(insults, k=4))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, toxic_text(seed, INSULTS) if seed % 4 == 0 else text(seed))
        for seed in range(100, 500)
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed, _ in rows),
        (100, 0),
        (101, None),
        (None, 1),
        (1, 0),
        (8, 0),
    ]
    labels = create_local_df(spark, "doc_id bigint, toxic int", labels)
    return train_toxicity_model(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), labels, max_examples=300
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    texts = [
        *OBFUSCATED_INSULTS,
        "You are a GOOD, little fellow!!",
        "room 101",
        "a l o s e r.",
        None,
    ]
    restored_df = restore_texts(
        make_documents_df(spark, enumerate(texts)), model.characters
    )
    restored_texts = [text for _, text in sorted(restored_df.collect())]
    assert restored_texts == [
        *INSULTS,
        *INSULTS,
        "idiot",
        "you are a good little fellow",
        "room",
        "a loser",
        "",
    ]


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(0)
    obfuscated_words = [
        "".join(rng.choices("lloo1$.*i0t", k=rng.randint(1, 6))) for _ in range(60)
    ]
    code_points, lengths = deobfuscation._words_to_code_points(
        pa.array(obfuscated_words)
    )
    lattice = deobfuscation._build_lattice(code_points, lengths)
    starts = np.cumsum(lengths) - lengths

    def compute_path_cost(arcs):
        decoded_chars = lattice.readings[list(arcs)]
        ngrams = deobfuscation._encode_ngrams(
            deobfuscation._encode_symbols(decoded_chars[decoded_chars != NOTHING])
        )
        return lattice.costs[list(arcs)].sum() + model.characters.costs[ngrams].sum()

    best_arcs = model.characters._viterbi(lattice, starts, lengths)
    for start, stop in zip(starts, starts + lengths):
        paths = product(
            *map(
                range,
                lattice.offsets[start:stop],
                lattice.offsets[start + 1 : stop + 1],
            )
        )
        assert compute_path_cost(best_arcs[start:stop]) == pytest.approx(
            min(map(compute_path_cost, paths)), abs=1e-3
        )


def test_model_trained_on_plain_text_drops_obfuscated_toxic_documents(
    spark, model, as_if_large
):
    clean_rows = [*((seed, text(seed)) for seed in range(600, 660)), *EDGE_CASE_ROWS]
    toxic_rows = [
        (seed, toxic_text(seed, OBFUSCATED_INSULTS if seed % 3 else INSULTS))
        for seed in range(700, 760)
    ]
    filtered_df = drop_toxic(
        make_documents_df(
            spark, [*clean_rows, *toxic_rows, (8, toxic_text(8, INSULTS))]
        ),
        model,
        0.7,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_documents_df(spark, clean_rows)
    )


def test_detects_toxic_passage_at_any_position_in_long_text(model):
    padding = " ".join(map(text, range(1000, 1100)))
    toxic_passage = " ".join(toxic_text(seed, OBFUSCATED_INSULTS) for seed in range(4))
    padded_texts = [
        f"{toxic_passage} {padding}",
        f"{padding} {toxic_passage} {padding}",
        f"{padding} {toxic_passage}",
    ]
    assert (
        model.score(pa.array([padding, *padded_texts, padding])) >= 0.7
    ).tolist() == [False, True, True, True, False]


def test_scores_are_independent_of_batching(spark, model):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        text(1, ["l0ser"]),
        "i d",
        "i o t",
        "1!" * 3000 + "a",
    ]
    unbatched_scores = [model.score(pa.array([doc_text]))[0] for doc_text in texts]
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    ) == collect_sorted_rows(enumerate(map(float, unbatched_scores)))
    assert 0 < unbatched_scores[0] == min(unbatched_scores) < max(unbatched_scores) < 1


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_drops_no_rows(spark, label):
    df = make_documents_df(spark, EDGE_CASE_ROWS[:12])
    model = train_toxicity_model(df, df.selectExpr("doc_id", f"{label} AS toxic"))
    assert drop_toxic(df, model, 0.7).count() == 12
