"""Extract the few corpus excerpts that may contain a benchmark shingle."""

import numpy as np
import pyarrow as pa

from marketsift.llm.kernels.arrays import list_array, struct_array
from marketsift.llm.kernels.bloom import BloomFilter
from marketsift.llm.kernels.words import (
    WITHOUT_PUNCTUATION,
    shingle_hashes,
    split_words,
)

EXCERPTS_SCHEMA = "n_words bigint, excerpts array<struct<origin: bigint, text: string, hits: array<int>>>"


def hash_shingles(shingles: pa.Array) -> pa.Array:
    """Hash each shingle to the same value it has at any position in a text."""
    words = split_words(shingles, WITHOUT_PUNCTUATION)
    word_hashes = words.hashes()
    hashes = np.zeros(len(shingles), np.uint64)
    for length in np.unique(words.counts()).tolist():
        row_indices = np.flatnonzero(words.counts() == length)
        hashes[row_indices] = shingle_hashes(word_hashes, length)[
            words.offsets[row_indices]
        ]
    return pa.array(hashes.view(np.int64))


def find_excerpts(
    texts: pa.Array, shingles: BloomFilter, shingle_lengths: list[int], window: int
) -> pa.StructArray:
    """Return each text's word count and the excerpts around its candidate shingle matches.

    ``origin`` is the excerpt's word offset in the text. ``hits`` are word offsets in the excerpt
    where a shingle of any of the ``shingle_lengths`` may start. The excerpt covers every window
    containing one of its hits.
    """
    words = split_words(texts, WITHOUT_PUNCTUATION)
    word_hashes = words.hashes()
    is_hit = np.zeros(len(words), bool)
    for length in shingle_lengths:
        shingle_starts = words.window_starts(length)
        is_hit[
            shingle_starts[
                shingles.may_hold(shingle_hashes(word_hashes, length)[shingle_starts])
            ]
        ] = True

    hits = np.flatnonzero(is_hit)
    text_indices = words.text_of(hits)
    starts = np.maximum(hits - window + 1, words.offsets[text_indices])
    stops = np.minimum(hits + window, words.offsets[text_indices + 1])
    hit_offsets = np.flatnonzero(np.append(starts, len(words)) >= np.append(0, stops))
    text_indices = text_indices[hit_offsets[:-1]]
    starts = starts[hit_offsets[:-1]]
    stops = stops[hit_offsets[1:] - 1]
    excerpts = struct_array(
        origin=starts - words.offsets[text_indices],
        text=words.joined(starts, stops),
        hits=list_array(
            hit_offsets,
            (hits - np.repeat(starts, np.diff(hit_offsets))).astype(np.int32),
        ),
    )
    excerpts_by_text = list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), excerpts
    )
    return struct_array(n_words=words.counts(), excerpts=excerpts_by_text)
