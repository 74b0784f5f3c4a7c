"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_array,
    text_bytes,
)

SPACE = ord(" ")

# Translation tables for tokenization. Each maps a byte to its normalized form, or to a space.
PRESERVE_CASE = bytes(SPACE if bytes([byte]).isspace() else byte for byte in range(256))
LOWER_CASE = PRESERVE_CASE.lower()
WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in LOWER_CASE
)

_LANE = 8
_LANE_MASKS = np.array([256**length - 1 for length in range(_LANE + 1)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``data`` holds each word followed by one space, and ``starts`` holds their byte offsets.
    ``offsets`` holds the index of each text's first word.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def strings(self) -> pa.StringArray:
        """Return all words as a string array."""
        return pc.ascii_rtrim(text_array(self.data, self.starts), " ")

    def joined(self, start: np.ndarray, stop: np.ndarray) -> pa.StringArray:
        """Join each ``[start, stop)`` range of words into a space-separated string."""
        words = text_array(self.data, self.starts).take(
            concat_ranges(start, stop - start)
        )
        return pc.ascii_rtrim(
            pc.binary_join(list_array(lengths_to_offsets(stop - start), words), ""), " "
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte lanes."""
        padded = np.concatenate([self.data, np.zeros(_LANE, np.uint8)])
        lane_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = np.diff(self.starts) - 1

        def hash_lanes(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            lanes = (
                lane_view[byte_offsets]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE)]
            )
            return mix64(lanes ^ (remaining_bytes.view(np.uint64) * GOLDEN_GAMMA))

        hashes = hash_lanes(self.starts[:-1], lengths)
        long_words = np.flatnonzero(lengths > _LANE)
        n_extra_lanes = (lengths[long_words] - 1) // _LANE
        word_indices = np.repeat(long_words, n_extra_lanes)
        lane_offsets = concat_ranges(np.ones_like(long_words), n_extra_lanes) * _LANE
        extra_hashes = hash_lanes(
            self.starts[word_indices] + lane_offsets,
            lengths[word_indices] - lane_offsets,
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + row_sums(extra_hashes, lengths_to_offsets(n_extra_lanes))
        )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize full texts using one of the translation tables above. Null texts have no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, offsets = text_bytes(terminated)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_space = np.concatenate([[True], data == SPACE])
    is_extra_space = is_space[1:] & is_space[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    data = data[~is_extra_space]
    starts = np.flatnonzero(np.concatenate([[True], data == SPACE]))
    return Words(data, starts, np.searchsorted(starts, offsets))


def shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit rolling hash of every complete shingle of ``length`` consecutive words."""
    n_shingles = max(len(word_hashes) - length + 1, 0)
    powers = np.full(len(word_hashes), GOLDEN_GAMMA, np.uint64).cumprod()
    inverse_powers = np.full(
        n_shingles, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix64((prefix_sums[length:] - prefix_sums[:n_shingles]) * inverse_powers)
