"""Tests for token counts, token files and block encoding, using round trips and the tokenizers library as a reference."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.errors import InvalidInputError
from candlemill.llm.batches import lengths_to_offsets
from candlemill.llm.encoding import Encoder, split_into_words, tokenizer_path
from candlemill.llm.patched_blocks import (
    BLOCK_SIZE,
    HEADER_DTYPE,
    decode_blocks,
    encode_blocks,
)
from candlemill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from candlemill.llm.token_counts import MergeTable, count_tokens
from candlemill.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [
    *"ab AΣİé́ß1٣.,!'\n\r\t\x0b\x1c\x85\xa0 　漢😀",
    "'s",
    "'ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=8,
)


def definition(tokenizer_name):
    return Path(tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(definition(BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counts():
    merge_table = MergeTable(json.loads(definition(BYTE_VOCABULARY)))

    def count_tokens_per_text(texts):
        words = split_into_words(pa.array(texts, pa.string()))
        return np.diff(
            lengths_to_offsets(
                merge_table.count_in_words(words.distinct)[words.numbers]
            )[words.offsets]
        ).tolist()

    return count_tokens_per_text


@pytest.fixture(
    scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY, "with an added space"]
)
def encoder(request):
    if request.param.endswith(".json"):
        return Encoder(definition(request.param), remembered_words=40)
    tokenizer_config = json.loads(definition(BYTE_VOCABULARY))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(tokenizer_config))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_vectorized_bpe_counts_match_tokenizers_library(counts, library_ids, texts):
    assert counts(texts) == [len(library_ids(text)) for text in texts]


def test_token_counts_match_for_long_runs_and_all_unicode_scripts(counts, library_ids):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x32400, 3))
    ]
    texts = [
        "a" * 5001,
        "=" * 999,
        "ab" * 700,
        generate_text(2000, 0).replace(" ", ""),
        "s the".join(characters),
    ]
    assert counts(texts) == [len(library_ids(text)) for text in texts]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_count_tokens_handles_edge_cases(spark, library_ids):
    path = tokenizer_path(BYTE_VOCABULARY)
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), path, 2)
    ) == collect_sorted_rows((*row, row[2] > 2) for row in expected_sizes)
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert count_tokens(invalid_utf8_df, path, 2).first().n_tokens == len(
        library_ids("a�")
    )
    with pytest.raises(InvalidInputError, match="byte-level"):
        count_tokens(invalid_utf8_df, tokenizer_path(WORD_VOCABULARY), 2)


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("length", [0, 1, BLOCK_SIZE, 40 * BLOCK_SIZE + 5])
def test_block_encoding_round_trips_all_bit_widths(percentile, length):
    rng = np.random.default_rng(length)
    values = rng.integers(0, 2**32, length) >> np.arange(length) // BLOCK_SIZE % 33
    values[rng.random(length) < 0.03] = 2**32 - 1
    encoded, block_offsets = encode_blocks(values, percentile)
    assert decode_blocks(encoded, block_offsets)[:length].tolist() == values.tolist()
    assert (
        decode_blocks(encoded, block_offsets[7:8]).tolist()
        == values[7 * BLOCK_SIZE : 8 * BLOCK_SIZE].tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[[3, 77]] = 1_900_000
    encoded, _ = encode_blocks(values)
    assert encoded[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item() == (
        1_000_000,
        3,
        2,
        3,
    )
    assert len(encoded) == HEADER_DTYPE.itemsize + 3 * 16 + 2 * (1 + 3)


def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, library_ids, as_if_large
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(200, 10, -1)),
    ]
    path = f"{tmp_path}/tokens"
    write_token_files(
        make_documents_df(spark, rows),
        path,
        tokenizer_path(BYTE_VOCABULARY),
        2,
        segment_tokens=1000,
    )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    stored_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert collect_sorted_rows(stored_tokens) == collect_sorted_rows(
        (doc_id, [*library_ids(text), 2]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == lengths_to_offsets(
        [len(ids) for _, ids in stored_tokens]
    )[:-1].tolist()

    token_stream = b"".join(row.ids for row in stored_rows)
    for start, stop in (
        (0, 1),
        (127, 129),
        (30_000, 70_001),
        (5, 5),
        (len(token_stream) // 4 - 3, 10**9),
    ):
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert (
            b"".join(chunk.ids for chunk in chunks)
            == token_stream[4 * start : 4 * stop]
        )
