"""Executor-side text utilities: size-bounded Arrow batches, and ragged arrays stored as flat values plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
SLICE_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. Each batch is held in several off-heap copies, which Spark cannot spill.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and cannot clash with temporary ones."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), sanitized_text())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of text to bound task memory. Texts are never split.

    Python workers are reused across tasks, so unused Arrow memory is released to the OS at the end.
    """
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def chunk_by_size(lengths: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` index ranges that each total less than ``target_size``, excluding their last item."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // target_size)
    )
    return pairwise([*starts.tolist(), len(lengths)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first item of each run of equal keys."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that contains no nulls."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array, with one element holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and offsets. The inverse of :func:`pack_binary_array`."""
    data, offsets = to_byte_buffer(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def hash_combine(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit hash. The result depends on the order in which values are combined."""
    state = (state ^ values.astype(np.uint64, copy=False)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return state ^ (state >> np.uint64(32))
