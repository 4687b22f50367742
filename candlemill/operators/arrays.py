"""The bridge between DataFrames and the matrix arithmetic that runs inside tasks."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_VALUES = 16_384
_SLICE_SCHEMA = "key bigint, start bigint, cells binary"


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow form of a list of SQL fields."""
    return to_arrow_schema(StructType.fromDDL(fields))


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A numeric column as doubles, with NaN for null. A column of equally long arrays becomes a matrix."""
    if pa.types.is_list(column.type):
        return as_numpy(pc.list_flatten(column)).reshape(len(column), -1)
    return np.asarray(column, dtype=np.float64)


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Numeric columns side by side."""
    return np.column_stack([as_numpy(rows[name]) for name in columns])


def rms(values: np.ndarray) -> float:
    """The root mean square."""
    return float(np.sqrt(np.mean(np.square(values))))


def make_shuffled_batches(
    places: np.ndarray, batch_size: int, random: np.random.Generator
) -> list[np.ndarray]:
    """The places in random batches of nearly equal size."""
    return (
        np.array_split(random.permutation(places), math.ceil(len(places) / batch_size))
        if len(places)
        else []
    )


def trailing_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` consecutive rows of a matrix, as a view that copies nothing."""
    return sliding_window_view(values, (length, values.shape[1]))[:, 0]


def iter_trailing_windows(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pair each batch of a sorted partition with the windows that end on its rows.

    Windows exist only inside the task, so they never multiply the size of a shuffle. Those of a
    ticker's first ``length - 1`` rows reach into the ticker before it, and callers leave them out.
    """
    earlier = 0
    for batch in batches:
        values = np.pad(to_matrix(batch, columns), [(length - 1, 0), (0, 0)])
        values[: length - 1] = earlier
        yield batch, trailing_windows(values, length)
        earlier = values[batch.num_rows :]


def sum_partition_arrays(
    rows: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Mapping[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Add up, for a few keys, the large arrays of fixed size into which each task condenses its partition.

    The arrays are shuffled in slices, so many tasks share the adding and only the flat totals are collected.
    """

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, array in summarise(batches).items():
            cells = array.astype(np.float64).ravel()
            for start in range(0, cells.size, SLICE_VALUES):
                yield _build_slice_batch(
                    key, start, cells[start : start + SLICE_VALUES]
                )

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["key"], row["start"]] += np.frombuffer(row["cells"])
        return (
            _build_slice_batch(key, start, cells)
            for (key, start), cells in totals.items()
        )

    slices = (
        rows.mapInArrow(sliced, _SLICE_SCHEMA)
        .repartition("key", "start")
        .mapInArrow(added, _SLICE_SCHEMA)
    )
    arrays = defaultdict(bytearray)
    for key, _, cells in sorted(slices.collect()):
        arrays[key] += cells
    return {key: np.frombuffer(cells) for key, cells in arrays.items()}


def _build_slice_batch(key: int, start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [int(key)], "start": [start], "cells": [cells.tobytes()]}
    )
