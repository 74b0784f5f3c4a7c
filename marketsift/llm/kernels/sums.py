"""Split arrays into blocks so that Spark can sum them across tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa

BLOCKS_SCHEMA = "part bigint, start bigint, numbers binary"

_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "start": pa.int64(), "numbers": pa.binary()}
)
_BLOCK_LENGTH = 16_384
_BLOCKS_PER_BATCH = 32


def _to_record_batch(part_id: int, blocks: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    payloads = [block.tobytes() for block in blocks.values()]
    return pa.record_batch(
        [[part_id] * len(blocks), list(blocks), payloads], schema=_ARROW_SCHEMA
    )


def to_blocks(
    part_id: int, array: np.ndarray, block_length: int = _BLOCK_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Yield a partial sum as batches of float32 blocks, skipping all-zero blocks."""
    flat = array.ravel().astype(np.float32, copy=False)
    starts = (
        start
        for start in range(0, len(flat), block_length)
        if flat[start : start + block_length].any()
    )
    for batch_starts in batched(starts, _BLOCKS_PER_BATCH):
        yield _to_record_batch(
            part_id,
            {start: flat[start : start + block_length] for start in batch_starts},
        )


def read_blocks(
    blocks: pa.RecordBatch | pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's offset in the flattened array and its values."""
    for start, payload in zip(
        blocks["start"].to_pylist(), blocks["numbers"], strict=True
    ):
        yield start, np.frombuffer(payload.as_buffer(), dtype)


def add_blocks(
    batches: Iterable[pa.RecordBatch],
    dtype: type,
    finalize: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum a task's blocks by offset in float64, holding at most one full array in memory."""
    totals = defaultdict(np.float64)
    for batch in batches:
        for start, values in read_blocks(batch, dtype):
            totals[start] += values
    if totals:
        yield _to_record_batch(
            0, {start: finalize(total) for start, total in totals.items()}
        )
