"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block stores 128 values as deltas from the block minimum. The bit width is chosen to fit a given percentile
of the deltas; the high bits of larger deltas are stored in the block's exception list. The byte layout is:

    base (4, little-endian) | width (1) | exception count (1) | bytes per exception (1)
    ``width`` bit planes of 16 bytes each, least significant bit first
    exception positions (1 each) | exception high bits (little-endian)

Each block can be decoded independently, given its start offset.
"""

import math

import numpy as np

from candlemill.llm.batches import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("exception_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's start offset. The last block is padded with its final value."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"] = bases = sorted_blocks[:, 0]
    headers["width"] = _bit_lengths(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)] - bases
    )
    headers["exception_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - bases) - headers["width"] + 7
    ) // 8
    deltas = blocks - bases[:, None]
    max_packed = ((1 << headers["width"].astype(np.int64)) - 1).astype(np.uint32)
    exception_blocks, exception_positions = np.divmod(
        np.flatnonzero(deltas > max_packed[:, None]), BLOCK_SIZE
    )
    headers["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))

    plane_sizes, exception_counts, high_sizes = _section_sizes(headers)
    offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize + plane_sizes + exception_counts + high_sizes
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width, block_indices, byte_indices in _iter_plane_indices(headers, starts):
        data[byte_indices] = _pack_bit_planes(deltas[block_indices], width)
    exception_starts = starts + HEADER_DTYPE.itemsize + plane_sizes
    data[concat_ranges(exception_starts, exception_counts)] = exception_positions
    high_bytes = (
        (
            deltas[exception_blocks, exception_positions]
            >> headers["width"][exception_blocks]
        )
        .view(np.uint8)
        .reshape(-1, 4)
    )
    data[concat_ranges(exception_starts + exception_counts, high_sizes)] = high_bytes[
        np.arange(4) < headers["exception_bytes"][exception_blocks, None]
    ]
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``starts``, which may select any subset of blocks."""
    starts = starts.astype(np.int64)
    headers = (
        data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width, block_indices, byte_indices in _iter_plane_indices(headers, starts):
        deltas[block_indices] = _unpack_bit_planes(data[byte_indices], width)

    plane_sizes, exception_counts, high_sizes = _section_sizes(headers)
    exception_starts = starts + HEADER_DTYPE.itemsize + plane_sizes
    exception_blocks = lengths_to_row_indices(exception_counts)
    high_bytes = np.zeros((len(exception_blocks), 4), np.uint8)
    high_bytes[np.arange(4) < headers["exception_bytes"][exception_blocks, None]] = (
        data[concat_ranges(exception_starts + exception_counts, high_sizes)]
    )
    deltas[
        exception_blocks, data[concat_ranges(exception_starts, exception_counts)]
    ] |= (high_bytes.view("<u4").ravel() << headers["width"][exception_blocks])
    return (deltas + headers["base"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte sizes of each block's bit planes, exception positions and exception high bits."""
    exception_counts = headers["exceptions"].astype(np.int64)
    return (
        PLANE_BYTES * headers["width"].astype(np.int64),
        exception_counts,
        exception_counts * headers["exception_bytes"],
    )


def _iter_plane_indices(headers: np.ndarray, starts: np.ndarray):
    """Yield each distinct bit width with the indices of its blocks and of their bit-plane bytes."""
    for width in np.unique(headers["width"]).tolist():
        block_indices = np.flatnonzero(headers["width"] == width)
        yield width, block_indices, (starts[block_indices] + HEADER_DTYPE.itemsize)[
            :, None
        ] + np.arange(width * PLANE_BYTES)


def _pack_bit_planes(deltas: np.ndarray, width: int) -> np.ndarray:
    planes = np.empty((width, len(deltas), PLANE_BYTES), np.uint8)
    for shift in range(0, width, 8):
        byte = (deltas >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, width)):
            planes[bit] = np.packbits(byte & (1 << (bit - shift))).reshape(
                -1, PLANE_BYTES
            )
    return planes.swapaxes(0, 1).reshape(len(deltas), width * PLANE_BYTES)


def _unpack_bit_planes(packed: np.ndarray, width: int) -> np.ndarray:
    planes = np.unpackbits(packed).reshape(len(packed), width, BLOCK_SIZE)
    deltas = np.zeros((len(packed), BLOCK_SIZE), np.uint32)
    for shift in range(0, width, 8):
        byte = sum(
            planes[:, bit] * np.uint8(1 << (bit - shift))
            for bit in range(shift, min(shift + 8, width))
        )
        deltas |= byte.astype(np.uint32) << shift
    return deltas
