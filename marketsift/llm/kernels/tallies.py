"""Aggregate phrase counts across shards: approximately by hash, and exactly by phrase text.

Counts are shuffled as one packed row per shard and bucket, which is far cheaper than one row per
phrase. A *tally* (packed hashes and counts) takes about five bytes per phrase, and the *frequency
mask* returned for it takes one bit per phrase.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    pack_uint_rows,
    run_offsets,
    unpacked,
    unpack_uint_rows,
)

_KEY_SCHEMA = "shard bigint, length bigint, bucket int"
TALLIES_SCHEMA = f"{_KEY_SCHEMA}, hashes binary, counts binary"
FREQUENCY_MASKS_SCHEMA = f"{_KEY_SCHEMA}, size bigint, bits binary"
PHRASE_BLOCKS_SCHEMA = "bucket int, lang string, phrases string, counts binary"
TOTALS_SCHEMA = "lang string, phrase string, count bigint"


def _sort_by_bucket(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket hashes by their upper 32 bits and return the sorted bucket IDs and sort indices."""
    buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    sort_keys = np.sort(buckets << 32 | np.arange(len(hashes)))
    return (sort_keys >> 32).astype(np.int32), sort_keys & (2**32 - 1)


def partition_tallies(
    shard_id: int,
    phrase_length: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    """Bucket a shard's counts for one phrase length, keeping the lower 32 bits of each hash."""
    buckets, order = _sort_by_bucket(hashes, n_buckets)
    runs = run_offsets(buckets)
    columns = {
        "shard": np.full(len(runs) - 1, shard_id),
        "length": np.full(len(runs) - 1, phrase_length),
        "bucket": buckets[runs[:-1]],
        "hashes": pack_uint_rows(hashes.astype(np.uint32)[order], runs),
        "counts": pack_uint_rows(counts[order], runs),
    }
    return pa.table(columns)


def build_frequency_masks(bucket: pa.Table, min_count: int) -> pa.Table:
    """Build a bitmask per tally marking the hashes whose total count is at least ``min_count``."""
    hashes, counts = (
        list(map(unpacked, bucket[name])) for name in ("hashes", "counts")
    )
    offsets = lengths_to_offsets(list(map(len, hashes)))
    sort_keys = np.sort(
        np.concatenate(hashes, dtype=np.int64) << 32 | np.arange(offsets[-1])
    )
    order = sort_keys & (2**32 - 1)
    runs = run_offsets(sort_keys >> 32)
    totals = np.add.reduceat(np.concatenate(counts)[order], runs[:-1], dtype=np.int64)
    is_frequent = np.zeros(len(order), bool)
    is_frequent[order[np.repeat(totals >= min_count, np.diff(runs))]] = True
    bits = [
        np.packbits(is_frequent[start:stop]).tobytes()
        for start, stop in pairwise(offsets)
    ]
    key_columns = {name: bucket[name] for name in ("shard", "length", "bucket")}
    return pa.table(key_columns | {"size": np.diff(offsets), "bits": bits})


def read_frequency_masks(
    masks: pa.Table, hashes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Decode frequency masks into a boolean array aligned with the ``hashes`` that were tallied."""
    rows = masks.sort_by("bucket").to_pylist()
    bits = [
        np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["size"])
        for row in rows
    ]
    is_frequent = np.zeros(len(hashes), bool)
    if bits:
        is_frequent[_sort_by_bucket(hashes, n_buckets)[1]] = np.concatenate(bits)
    return is_frequent


def partition_phrases(
    langs: pa.DictionaryArray,
    phrases: pa.Array,
    hashes: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    """Hash-partition phrases into one newline-delimited block per bucket and language."""
    buckets, order = _sort_by_bucket(hashes, n_buckets)
    order = order[np.lexsort((langs.indices.to_numpy()[order], buckets))]
    runs = run_offsets(buckets, langs.indices.to_numpy()[order])
    columns = {
        "bucket": buckets[runs[:-1]],
        "lang": langs.take(order[runs[:-1]]).dictionary_decode(),
        "phrases": pc.binary_join(list_array(runs, phrases.take(order)), "\n"),
        "counts": pack_uint_rows(counts[order], runs),
    }
    return pa.table(columns)


def sum_phrase_counts(bucket: pa.Table, min_count: int) -> pa.Table:
    """Return exact counts for the phrases in a bucket that occur at least ``min_count`` times."""
    phrase_lists = pc.split_pattern(bucket["phrases"].combine_chunks(), "\n")
    columns = {
        "lang": bucket["lang"].take(phrase_lists.value_parent_indices()),
        "phrase": phrase_lists.flatten(),
        "count": unpack_uint_rows(bucket["counts"]),
    }
    groups = pa.table(columns).group_by(["lang", "phrase"], use_threads=False)
    totals = groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    return totals.filter(pc.greater_equal(totals["count"], min_count))
