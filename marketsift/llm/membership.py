"""Bloom filters for dropping rows with no matching join key before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, xxhash64

from marketsift.llm.kernels.arrays import struct_array
from marketsift.llm.kernels.bloom import BloomFilter, places
from marketsift.llm.tasks import MEBIBYTE, apply_batch_udf, broadcast_value

MAX_FILTER_BYTES = 32 * MEBIBYTE


def broadcast_membership_filter(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast:
    """Build and broadcast a Bloom filter of the rows' 64-bit hashes.

    The size is capped at ``max_bytes``. Exceeding its capacity only raises the false positive rate.
    """
    n_slots = 2 ** (min(4 * df.count() + 1, max_bytes // 8).bit_length() - 1)

    def compute_slot_masks(hashes: pa.Array) -> list[pa.Array]:
        slot, bits = places(hashes.to_numpy(), n_slots)
        return [struct_array(slot=slot, bits=bits)]

    slot_masks = (
        df.select(
            apply_batch_udf(
                hash_col, compute_slot_masks, "slot bigint, bits bigint"
            ).alias("place")
        )
        .groupBy("place.slot")
        .agg(bit_or("place.bits").alias("bits"))
        .toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return broadcast_value(df.sparkSession, BloomFilter(slots))


def might_contain_key(lookup_df: DataFrame, key: list[str]) -> Column:
    """Return a predicate for whether a row's key may occur in the materialized ``lookup_df``."""
    key_hash = xxhash64(*(col(name).cast("bigint") for name in key))
    bloom_filter = broadcast_membership_filter(lookup_df, key_hash)
    return apply_batch_udf(
        key_hash,
        lambda hashes: [pa.array(bloom_filter.value.may_hold(hashes.to_numpy()))],
        "boolean",
    )
