"""Utilities for ragged arrays in Arrow layout: flat values plus row start offsets."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row; empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes + 1), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices by byte size, without splitting individual texts.

    Processing one slice at a time bounds task memory and keeps arrays in the CPU cache.
    """
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of up to about ``max_bytes``; an oversized text gets its own."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], min(max_bytes, SLICE_BYTES)):
            if buffered and buffered_bytes + batch[row_slice].nbytes > max_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def single_row_batch(**fields: np.ndarray | pa.Array | bytes | int) -> pa.RecordBatch:
    """Build a single-row record batch, storing each array as a list column."""
    columns = {
        name: (
            [value]
            if isinstance(value, bytes | int)
            else list_array([0, len(value)], value)
        )
        for name, value in fields.items()
    }
    return pa.record_batch(columns)


def pack_uints(values: np.ndarray) -> bytes:
    """Pack unsigned integers at the smallest dtype width that fits, followed by a width byte."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def pack_uint_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values with ``pack_uints``."""
    return pa.array(
        [pack_uints(values[start:stop]) for start, stop in pairwise(offsets)],
        pa.binary(),
    )


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    """Return a zero-copy view of the integers encoded by ``pack_uints``."""
    data = np.frombuffer(value.as_buffer(), np.uint8)
    return data[:-1].view(f"<u{data[-1]}")


def unpack_uint_rows(rows: pa.ChunkedArray) -> np.ndarray:
    """Unpack and concatenate one or more packed rows."""
    return np.concatenate(list(map(unpacked, rows)), dtype=np.int64)


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress 32-bit ids with zstd, splitting them into byte planes first for a better ratio."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def decompress_ids(value: pa.BinaryScalar) -> np.ndarray:
    """Decompress the ids encoded by ``compress_ids``."""
    data = value.as_buffer()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes()), "zstd")
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
