"""Store a corpus as one stream of token IDs in ``doc_id`` order, in patched frame-of-reference (PFOR) blocks.

Each file holds one *part* (a ``doc_id`` range partition) as a sequence of *segments*. A segment contains whole
documents: their IDs and lengths, their encoded token blocks, and an index of block offsets. Parquet is only the
container format, chosen so that the files work with Spark's commit protocol and any Hadoop file system. Segment
offsets are relative to their part, so parts are written independently and the corpus is encoded only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    BATCH_BYTES,
    pack_binary_array,
    lengths_to_offsets,
    chunk_by_size,
    slice_text_batches,
    select_texts,
)
from candlemill.llm.encoding import make_shared_encoder
from candlemill.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from candlemill.operators.arrays import arrow_schema

SEGMENT_SCHEMA = (
    "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "block_starts binary, blocks binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
SEGMENT_TOKENS = 1 << 17
# Blocks are already compressed. Small row groups limit how many segments a reader holds in memory at a time.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = 90.0,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token stream to ``path``, which must not exist yet.

    Null or empty text is encoded as just ``eos_id``. Null IDs sort first. Rows with duplicate IDs are all written,
    ordered by text hash. Empty input produces files with no segments.
    """
    get_encoder = make_shared_encoder(documents.sparkSession, tokenizer_file)
    schema = arrow_schema(SEGMENT_SCHEMA)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slice_text_batches(batches, BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"], eos_id)
            lengths = np.diff(offsets)
            for row_start, row_stop in chunk_by_size(lengths, segment_tokens):
                tokens = token_ids[offsets[row_start] : offsets[row_stop]]
                blocks, block_starts = encode_blocks(tokens, percentile)
                segment = {
                    "part": batch["part"][0].as_py(),
                    "start": start,
                    "n_tokens": len(tokens),
                    "doc_ids": batch["doc_id"][row_start:row_stop].to_pylist(),
                    "doc_lengths": lengths[row_start:row_stop],
                    "block_starts": block_starts.astype("<u4").tobytes(),
                    "blocks": blocks.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([segment], schema)
                start += len(tokens)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partitioned_df = sorted_df.withColumn("part", F.spark_partition_id())
    partitioned_df.mapInArrow(encode_segments, SEGMENT_SCHEMA).write.options(
        **PARQUET_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens``, ``ids`` (little-endian uint32)."""
    schema = arrow_schema(DOCUMENT_SCHEMA)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            offsets = lengths_to_offsets(np.array(segment["doc_lengths"]))
            token_ids = pack_binary_array(
                _decode_token_range(segment, 0, segment["n_tokens"]), offsets
            )
            yield pa.record_batch(
                [
                    segment["doc_ids"],
                    segment["start"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ],
                schema,
            )

    return _read_segments(spark, path).mapInArrow(decode_documents, DOCUMENT_SCHEMA)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read tokens ``[start, stop)`` as chunks of ``ids`` with their ``start``, decoding only the overlapping blocks."""

    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            local_start = max(start - segment["start"], 0)
            local_stop = min(stop - segment["start"], segment["n_tokens"])
            token_ids = _decode_token_range(segment, local_start, local_stop).tobytes()
            yield pa.record_batch(
                {"start": [segment["start"] + local_start], "ids": [token_ids]}
            )

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    return (
        _read_segments(spark, path)
        .filter(overlaps_range)
        .mapInArrow(decode_chunks, "start bigint, ids binary")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and convert ``start`` to a global stream offset. The broadcast table has one row per file."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    part_sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("ahead"),
    )
    return segments.join(F.broadcast(part_offsets), "part").withColumn(
        "start", F.col("start") + F.col("ahead")
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _decode_token_range(segment: dict, start: int, stop: int) -> np.ndarray:
    block_starts = np.frombuffer(segment["block_starts"], "<u4")[
        start // BLOCK_SIZE : (stop + BLOCK_SIZE - 1) // BLOCK_SIZE
    ]
    return decode_blocks(np.frombuffer(segment["blocks"], np.uint8), block_starts)[
        start % BLOCK_SIZE :
    ][: stop - start]
