"""Detect and mask personally identifiable information (PII) in a single scan with no shuffle.

Regexes with validation detect email addresses, IP addresses, card numbers and international phone numbers. A
semi-Markov conditional random field (CRF) detects entities with no fixed format: names, street addresses, dates of
birth, local phone numbers, ID and account numbers, and secrets.
"""

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    limit_arrow_batch_size,
    slice_text_batches,
    select_texts,
    sanitized_text,
)
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.span_crf import Span, SpanModel, train_span_model
from candlemill.llm.work import broadcast_per_worker
from candlemill.operators.arrays import arrow_schema

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
TAGGING_SLICE_BYTES = 1 << 19
# The optional domain and the lookbehind avoid rescanning long character runs; they do not affect the results.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(PATTERNS)


@cache
def default_span_model(examples: int = 3000) -> SpanModel:
    """Train a model on ``examples`` synthetic sentences, for corpora that have no labelled spans."""
    return train_span_model(generate_synthetic_examples(examples))


def find_pii(documents_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, with ties in ``PATTERN_KINDS`` order. Spans from different regexes may overlap; model
    spans are added only if they overlap no regex span. Null or empty text has no spans. ``doc_id`` is passed through.
    """
    return select_texts(documents_df).select(
        "doc_id", _spans_column(documents_df.sparkSession, model)
    )


def mask_pii(documents_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one mask. Rows with no spans, including those with null text, are unchanged.
    For masked rows, ``n_chars`` is recomputed if the column exists.
    """
    masked_df = documents_df.select(
        F.struct("*").alias("row"),
        _masked_text_column(documents_df.sparkSession, model).alias("masked"),
    )
    updated_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in documents_df.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("masked").cast(documents_df.schema["n_chars"].dataType)
        )
    return masked_df.select(
        F.when(F.isnull("masked"), F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, candidate: str) -> bool:
    if kind == "email":
        return "@" in candidate
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in candidate.split(".")
        )
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _iter_text_spans(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[str, list[Span]]]:
    for batch in slice_text_batches(
        [pa.record_batch({"text": texts})], TAGGING_SLICE_BYTES
    ):
        batch_texts = batch["text"].to_pylist()
        for text, model_spans in zip(batch_texts, model.find(batch_texts)):
            spans, covered = pattern_spans(text), bytearray(len(text))
            for _, start, end in spans:
                covered[start:end] = b"\1" * (end - start)
            spans += [
                span for span in model_spans if not any(covered[span.start : span.end])
            ]
            yield text, sorted(spans, key=lambda span: span.start)


def _spans_column(spark: SparkSession, model: SpanModel) -> Column:
    get_model = broadcast_per_worker(spark, model)
    arrow_type = arrow_schema(f"spans {SPANS_TYPE}").field("spans").type

    @F.arrow_udf(SPANS_TYPE)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _iter_text_spans(texts, get_model())], arrow_type
        )

    return find_spans_udf(sanitized_text()).alias("spans")


def _masked_text_column(spark: SparkSession, model: SpanModel) -> Column:
    """Return a column of masked text, which is null where no PII is found."""
    limit_arrow_batch_size(spark)
    get_model = broadcast_per_worker(spark, model)

    def mask_spans(text: str, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if spans else None

    @F.arrow_udf("string")
    def mask_text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                mask_spans(*text_and_spans)
                for text_and_spans in _iter_text_spans(texts, get_model())
            ],
            pa.string(),
        )

    return mask_text_udf(sanitized_text())
