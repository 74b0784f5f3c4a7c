"""A bidirectional FM-index (Lam et al., 2009) over the word ids of one text shard.

The shard is a cyclic sequence of ids, where 0 terminates each text segment and every other id
identifies a (language, word) pair. It stores one Burrows-Wheeler transform (BWT) per direction. A
phrase maps to a row interval in each BWT, and its count is the interval length. The forward BWT
holds the words preceding a phrase's occurrences and the backward BWT those following them, so all
extensions of a phrase can be computed from its interval without the original text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    compress_ids,
    decompress_ids,
    mix64,
    lengths_to_offsets,
    single_row_batch,
    pack_uints,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    text_array,
    text_bytes,
    unpacked,
)
from marketsift.llm.kernels.words import PRESERVE_CASE, LOWER_CASE, SPACE, split_words

SHARD_SCHEMA = """
    shard bigint, langs array<string>, n_words array<bigint>, words array<string>,
    word_langs binary, forward binary, backward binary
"""

LEFT, RIGHT = 0, 1

# Segment delimiters. Phrases never span these characters.
BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_TRANSLATION_TABLE = bytes(SPACE if byte in BREAKS else byte for byte in LOWER_CASE)
_LOW_32_MASK = 2**32 - 1


def _schindler_transform(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by at least their first ``depth`` ids and return the id preceding each.

    This partial sort (Schindler, 1997) supports all phrases up to that length and needs only a few
    rounds of prefix doubling.
    """
    ranks, prefix_length = text, 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return text[order - 1]
        ranks = np.empty_like(text)
        ranks[order] = offsets_to_row_indices(run_offsets(keys[order]))


def build_shard(docs: pa.RecordBatch, shard_id: int, depth: int) -> pa.RecordBatch:
    """Build an index shard from documents, supporting extension of phrases up to ``depth`` words."""
    data, offsets = text_bytes(docs["text"])
    boundaries = np.sort(np.concatenate([offsets, np.flatnonzero(_IS_BREAK[data])]))
    words = split_words(text_array(data, boundaries), _TRANSLATION_TABLE)
    langs = docs["lang"].dictionary_encode()
    encoded_words = words.strings().dictionary_encode()
    words_per_doc = np.diff(words.offsets[np.searchsorted(boundaries, offsets)])
    lang_ids = np.repeat(langs.indices.to_numpy().astype(np.int64), words_per_doc)
    ids = pa.array(
        lang_ids << 32 | encoded_words.indices.to_numpy()
    ).dictionary_encode()
    vocabulary = ids.dictionary.to_numpy()
    segment_ends = words.offsets[1:][run_offsets(words.offsets[1:])[:-1]]
    text = np.insert(ids.indices.to_numpy().astype(np.int64) + 1, segment_ends, 0)
    return single_row_batch(
        shard=shard_id,
        langs=langs.dictionary,
        n_words=np.bincount(lang_ids, minlength=len(langs.dictionary)),
        words=encoded_words.dictionary.take(vocabulary & _LOW_32_MASK),
        word_langs=pack_uints(vocabulary >> 32),
        forward=compress_ids(_schindler_transform(text, depth)),
        backward=compress_ids(_schindler_transform(text[::-1], depth)),
    )


@dataclass(frozen=True)
class Phrases:
    """Equal-length phrases, one per column: word ids, counts and interval starts in each BWT."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Filter the phrases by a boolean mask."""
        indices = np.flatnonzero(mask)
        return type(self)(
            *(arr.take(indices, -1) for arr in (self.words, self.counts, self.starts))
        )


class FmIndex:
    """An index loaded from a stored shard that extends phrases in either direction."""

    def __init__(self, shard: pa.StructScalar):
        self.number = shard["shard"].as_py()
        self._transforms = decompress_ids(shard["forward"]), decompress_ids(
            shard["backward"]
        )
        self._word_starts = lengths_to_offsets(np.bincount(self._transforms[LEFT]))
        self._first_column = offsets_to_row_indices(self._word_starts).astype(np.uint32)
        self._last_to_first = {}
        self._words = shard["words"].values
        self._langs = shard["langs"].values
        self._word_langs = unpacked(shard["word_langs"]).astype(np.int32)
        # Hex-encode language names so each hashes as a single word, whatever characters it contains.
        names = pa.array(
            [f"0{name.hex()}" for name in self._langs.cast(pa.binary()).to_pylist()]
        )
        seeds = split_words(names, PRESERVE_CASE).hashes()
        self._hashes = mix64(
            split_words(self._words, PRESERVE_CASE).hashes() + seeds[self._word_langs]
        )

    def _steps(self, side: int) -> np.ndarray:
        """Return the cached LF mapping from each row to the rotation one word towards ``side``."""
        if side not in self._last_to_first:
            rows = np.arange(len(self._first_column))
            order = (
                np.sort(self._transforms[side].astype(np.int64) << 32 | rows)
                & _LOW_32_MASK
            )
            self._last_to_first[side] = np.empty(len(rows), np.uint32)
            self._last_to_first[side][order] = rows
        return self._last_to_first[side]

    def single_words(self) -> Phrases:
        """Return all unigrams. A unigram has the same interval in both BWTs."""
        starts = self._word_starts[1:]
        ids = np.arange(1, len(starts))
        return Phrases(ids[None], np.diff(starts), np.tile(starts[:-1], (2, 1)))

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """Return every observed one-word extension of the phrases on the given side."""
        offsets = lengths_to_offsets(phrases.counts)
        rows = concat_ranges(phrases.starts[side], phrases.counts)
        parents = offsets_to_row_indices(offsets)
        rows = np.sort(parents << 32 | self._steps(side)[rows]) & _LOW_32_MASK
        words = self._first_column[rows]
        runs = run_offsets(parents, words)
        valid_runs = np.flatnonzero(words[runs[:-1]])
        run_starts = runs[valid_runs]
        parents = parents[run_starts]

        starts = np.empty((2, len(run_starts)), np.int64)
        starts[side] = rows[run_starts]
        # In the opposite BWT, the extensions partition their parent's interval in word id order.
        starts[1 - side] = (
            phrases.starts[1 - side][parents] + run_starts - offsets[parents]
        )
        parent_words = phrases.words.take(parents, axis=1)
        new_words = words[run_starts]
        ids = np.vstack(
            [parent_words, new_words] if side == RIGHT else [new_words, parent_words]
        )
        return Phrases(ids, runs[valid_runs + 1] - run_starts, starts)

    def walk(
        self, filter_candidates: Callable[[Phrases], Phrases]
    ) -> Iterator[Phrases]:
        """Yield the phrases that pass ``filter_candidates``, by increasing length, indefinitely.

        The filter receives all unigrams and bigrams. A longer phrase is a candidate only if it is
        both a right and a left extension of accepted phrases, which holds for any frequent phrase.
        """
        yield filter_candidates(self.single_words())
        phrases = filter_candidates(self.extend(self.single_words(), RIGHT))
        while True:
            yield phrases
            left_extended = self.extend(phrases, LEFT)
            right_extended = self.extend(phrases, RIGHT)
            in_both = np.isin(
                right_extended.starts[LEFT], left_extended.starts[LEFT], kind="table"
            )
            phrases = filter_candidates(right_extended.where(in_both))

    def hashes(self, phrases: Phrases) -> np.ndarray:
        """Return a 64-bit hash of each phrase and its language, stable across shards."""
        hashes = np.zeros(len(phrases.counts), np.uint64)
        for words in phrases.words:
            hashes = mix64(hashes * GOLDEN_GAMMA + self._hashes[words - 1])
        return hashes

    def spell(self, phrases: Phrases) -> tuple[pa.DictionaryArray, pa.Array]:
        """Decode each phrase into its language and space-separated text."""
        langs = pa.DictionaryArray.from_arrays(
            self._word_langs[phrases.words[0] - 1], self._langs
        )
        return langs, pc.binary_join_element_wise(
            *map(self._words.take, phrases.words - 1), " "
        )
