"""Build, merge and range-partition sorted runs of text digests.

An *entry* represents ``size`` rows with the same ``sha`` digest and ``text``, and ``first`` is
their minimum id. A *run* is an array of entries sorted by digest.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    lengths_to_offsets,
    single_row_batch,
    run_offsets,
    slice_by_size,
    struct_array,
    text_bytes,
)

RUNS_SCHEMA = "receiver bigint, run array<struct<sha: binary, text: binary, first: bigint, size: bigint>>"

_ROW_BYTES = 4 * 1024**2
_BYTES_PER_ENTRY = 96


def sha256_digests(texts: pa.Array, digest_bytes: int) -> pa.Array:
    """Return each text's SHA-256 digest, truncated to ``digest_bytes``."""
    digests = (
        hashlib.sha256(text.as_buffer()).digest()[:digest_bytes] for text in texts
    )
    return pa.array(digests, pa.binary(), size=len(texts))


def _keys(entries: pa.StructArray) -> np.ndarray:
    data, offsets = text_bytes(entries.field("sha"))
    return data.view(f"S{offsets[1]}")


def _combined(entries: pa.StructArray) -> pa.StructArray:
    """Aggregate sorted entries into one entry per distinct digest and text."""
    keys = _keys(entries)
    texts = entries.field("text")
    leaders = np.arange(len(entries))
    unassigned = np.arange(len(entries))
    # Additional passes are needed only for hash collisions.
    while len(unassigned):
        group_offsets = run_offsets(keys[unassigned])
        leaders[unassigned] = np.repeat(
            unassigned[group_offsets[:-1]], np.diff(group_offsets)
        )
        candidates = np.delete(unassigned, group_offsets[:-1])
        is_collision = pc.not_equal(
            texts.take(candidates), texts.take(leaders[candidates])
        )
        unassigned = candidates[is_collision.to_numpy(zero_copy_only=False)]
    members = {
        "leader": leaders,
        "first": entries.field("first"),
        "size": entries.field("size"),
    }
    aggregated = (
        pa.table(members)
        .group_by("leader", use_threads=False)
        .aggregate([("first", "min"), ("size", "sum")])
        .sort_by("leader")
        .combine_chunks()
        .to_batches()[0]
    )
    return struct_array(
        sha=entries.field("sha").take(aggregated["leader"]),
        text=texts.take(aggregated["leader"]),
        first=aggregated["first_min"],
        size=aggregated["size_sum"],
    )


def build_sorted_run(entries: pa.StructArray) -> pa.StructArray:
    """Build a run by sorting entries by digest and aggregating duplicates."""
    return _combined(entries.take(np.argsort(_keys(entries))))


def _merge_sorted(left: tuple, right: tuple) -> tuple:
    """Merge two (sorted keys, entry indices) pairs."""
    positions = np.searchsorted(left[0], right[0], "right")
    return tuple(
        np.insert(lhs, positions, rhs) for lhs, rhs in zip(left, right, strict=True)
    )


def merge_runs(runs: list[pa.StructArray]) -> pa.StructArray:
    """Merge runs into one. Keys and indices are merged pairwise; entries are reordered only once."""
    indices = (
        np.arange(*span)
        for span in pairwise(lengths_to_offsets([len(run) for run in runs]))
    )
    key_runs = list(zip(map(_keys, runs), indices, strict=True))
    while len(key_runs) > 1:
        key_runs = [reduce(_merge_sorted, pair) for pair in batched(key_runs, 2)]
    return _combined(pa.concat_arrays(runs).take(key_runs[0][1]))


def merge_and_partition(
    runs: Iterable[pa.StructArray], partition_id: int, n_partners: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's runs and route each digest range to the partner partition that owns it.

    Partners are ``n_partners`` consecutive partitions that split the digest space into equal ranges.
    """
    if not (runs := list(runs)):
        return
    run = merge_runs(runs)
    del runs
    prefixes = _keys(run).astype("S4").view(">u4").astype(np.int64)
    receivers = partition_id - partition_id % n_partners + (prefixes * n_partners >> 32)
    sizes = pc.binary_length(run.field("text")).to_numpy() + _BYTES_PER_ENTRY
    for start, stop in pairwise(run_offsets(receivers).tolist()):
        for entry_slice in slice_by_size(sizes[start:stop], _ROW_BYTES):
            yield single_row_batch(
                receiver=int(receivers[start]), run=run[start:stop][entry_slice]
            )
