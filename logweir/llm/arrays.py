"""Arrow and NumPy helpers for vectorized text processing within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the concatenated runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys ascending, and return them with their original indices.

    If a key and its index fit in one integer, sorting packed values is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def pair_counts(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs from two index arrays in ascending order, with their counts."""
    base = int(second.max(initial=0)) + 1
    pairs, counts = np.unique(
        first.astype(np.int64) * base + second, return_counts=True
    )
    return pairs // base, pairs % base, counts


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to 32 bits using golden-ratio multiplicative hashing."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = values.view(np.uint64) * multiplier
    return (((mixed ^ (mixed >> 32)) * multiplier) >> 32).view(np.int64)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``values`` at ``offsets``."""
    byte_offsets = offsets.astype(np.int64, copy=False) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def row_lists(matrix: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a matrix at the row ``offsets`` and flatten each group of rows into a list."""
    return list_array(matrix.ravel(), offsets * matrix.shape[1])


def char_positions(utf8: np.ndarray, byte_positions: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero((utf8 & 0xC0) == 0x80)
    return byte_positions - np.searchsorted(continuations, byte_positions)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield size-limited slices of whole texts to bound memory usage."""
    return bounded_slices(np.diff(bytes_and_offsets(texts)[1]) + ROW_BYTES, max_bytes)


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and coalesce batches into chunks sized by ``text_slices`` of their ``text`` column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for part in (
            batch[row_slice] for row_slice in text_slices(batch["text"], max_bytes)
        ):
            size = len(bytes_and_offsets(part["text"])[0]) + ROW_BYTES * len(part)
            if buffer and buffered_bytes + size > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(part)
            buffered_bytes += size
    if buffer:
        yield pa.concat_batches(buffer)
