"""Word count aggregation and vocabulary lookup across shards.

Words are shuffled as one packed row per shard and bucket, which is far cheaper than a row per word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    list_array,
    single_row_batch,
    pack_uints,
    pack_uint_rows,
    run_offsets,
    unpacked,
    unpack_uint_rows,
)
from marketsift.llm.kernels.maxent import word_codes

BLOCKS = "bucket bigint, shard bigint, words string, numbers binary, counts binary"
COUNTS_SCHEMA = "word string, code bigint, count bigint"
BUCKET_LOOKUP_SCHEMA = "shard bigint, numbers binary, places binary, counts binary"
SHARD_LOOKUP_SCHEMA = "shard bigint, places binary, counts binary"


def _words(blocks: pa.Table) -> pa.ListArray:
    return pc.split_pattern(blocks["words"].combine_chunks(), " ")


def partition_words(shard: pa.StructScalar, n_buckets: int) -> pa.RecordBatch:
    """Bucket a shard's words by hash code, along with their shard-local indices and counts."""
    words = pc.split_pattern(
        pa.repeat(shard["words"], 1).view(pa.string()), " "
    ).flatten()
    buckets = unpacked(shard["codes"]).astype(np.int64) * n_buckets >> 32
    sort_keys = np.sort(buckets << 32 | np.arange(len(words)))
    buckets = sort_keys >> 32
    order = sort_keys & (2**32 - 1)
    runs = run_offsets(buckets)
    columns = {
        "bucket": buckets[runs[:-1]],
        "shard": pa.repeat(shard["shard"], len(runs) - 1),
        "words": pc.binary_join(list_array(runs, words.take(order)), " "),
        "numbers": pack_uint_rows(order, runs),
        "counts": pack_uint_rows(unpacked(shard["counts"])[order], runs),
    }
    return pa.record_batch(columns)


def count_words(blocks: pa.Table) -> pa.Table:
    """Sum the counts for each word in a bucket."""
    words = _words(blocks).flatten().dictionary_encode()
    totals = np.zeros(len(words.dictionary), np.int64)
    np.add.at(totals, words.indices.to_numpy(), unpack_uint_rows(blocks["counts"]))
    codes = word_codes(words.dictionary).astype(np.int64)
    return pa.table({"word": words.dictionary, "code": codes, "count": totals})


def look_up_words(blocks: pa.Table, vocabulary: pa.Table, oov_index: int) -> pa.Table:
    """Look up each word's index and count. Out-of-vocabulary words get ``oov_index`` and 0."""
    if not len(blocks):
        return pa.table({})
    words = _words(blocks)
    row_indices = (
        pc.index_in(words.flatten(), vocabulary["word"])
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    columns = {name: blocks[name] for name in ("shard", "numbers")}
    for name, default in {"place": oov_index, "count": 0}.items():
        values = np.append(vocabulary[name].to_numpy(), default)[row_indices]
        columns[f"{name}s"] = pack_uint_rows(values, words.offsets.to_numpy())
    return pa.table(columns)


def gather_answers(answers: pa.Table) -> pa.Table:
    """Merge a shard's lookup results into one row, in the order of its local vocabulary."""
    order = unpack_uint_rows(answers["numbers"]).argsort()
    columns = {
        name: pack_uints(unpack_uint_rows(answers[name])[order])
        for name in ("places", "counts")
    }
    return pa.table(single_row_batch(shard=answers["shard"][0].as_py(), **columns))
