"""SimHash fingerprints (Charikar, 2002) over word shingles."""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from marketsift.llm.kernels.arrays import lengths_to_offsets, concat_ranges, row_sums
from marketsift.llm.kernels.words import LOWER_CASE, split_words

_SEED = 42


def simhash_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash as an int64: the bits set in over half of its shingle hashes."""
    words = split_words(texts, LOWER_CASE)
    shingle_lengths = np.minimum(words.counts(), shingle_words)
    n_shingles = np.where(shingle_lengths > 0, words.counts() - shingle_lengths + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    byte_starts = words.starts[shingle_starts]
    byte_ends = (
        words.starts[shingle_starts + np.repeat(shingle_lengths, n_shingles)] - 1
    )

    data = words.data.tobytes()
    spans = zip(byte_starts.data, byte_ends.data, strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in spans), np.uint64
    )

    offsets = lengths_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = row_sums((hashes >> bit) & 1, offsets)
        fingerprints |= (2 * bit_counts > n_shingles).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
