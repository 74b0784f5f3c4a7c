"""Vectorise texts as sparse rows of hashed character n-gram counts."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from marketsift.llm.kernels.arrays import (
    lengths_to_offsets,
    to_python_strings,
    concat_ranges,
    row_sums,
    run_offsets,
)
from marketsift.llm.kernels.words import SPACE, WITHOUT_PUNCTUATION

_BLOCK_CHARS = 1 << 19
# Knuth's constant for multiplicative hashing of 32-bit numbers.
_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, parts: Iterable[Self]) -> Self:
        """Stack matrices vertically, preserving row order."""
        parts = list(parts)
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(part.offsets) for part in parts])
            ),
            np.concatenate([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return type(self)(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def with_values(self, values: np.ndarray) -> Self:
        """Return a copy with the values replaced and zero entries dropped."""
        nonzero = np.flatnonzero(values != 0)
        return type(self)(
            np.searchsorted(nonzero, self.offsets),
            self.columns[nonzero],
            values[nonzero],
        )

    def normalised(self) -> Self:
        """Return a copy with each row scaled to unit L2 norm."""
        norms = np.sqrt(row_sums(self.values**2, self.offsets))
        return replace(
            self, values=self.values / np.repeat(norms, np.diff(self.offsets))
        )


@dataclass(frozen=True)
class CharNgrams:
    """Character n-grams of the given ``orders``, hashed into ``2 ** bits`` columns.

    Text is lower-cased, and ASCII punctuation is treated as a space. N-grams never span multiple
    words but may include the space on either side of a word.
    """

    orders: tuple[int, ...]
    bits: int

    def _keys(self, block: str, rows: np.ndarray) -> np.ndarray:
        """Return packed (row, column) keys for n-grams starting in the first ``len(rows)`` chars."""
        length = len(rows)
        codes = np.frombuffer(
            block.ljust(length + max(self.orders)).encode("utf-32-le"), "<u4"
        )
        hashes = np.ones(length, np.uint32)
        within_word = np.ones(length, bool)
        keys = []
        for order in range(1, max(self.orders) + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ codes[order - 1 :][:length]
            ) * _MULTIPLIER
            if order > 2:
                within_word &= codes[order - 2 :][:length] != SPACE
            if order in self.orders:
                packed = (rows << self.bits) | (hashes >> (32 - self.bits))
                keys.append(packed.compress(within_word) if order > 2 else packed)
        return np.concatenate(keys)

    def count(self, texts: pa.Array) -> SparseRows:
        """Count the hashed n-grams in each full text. Long inputs are processed in blocks."""
        padded_texts = [f" {text.lower()}" for text in to_python_strings(texts)]
        offsets = lengths_to_offsets([len(text) for text in padded_texts])
        joined = "".join(padded_texts).encode().translate(WITHOUT_PUNCTUATION).decode()
        # Prefer 32-bit keys, which sort three times as fast as 64-bit keys.
        key_type = np.uint32 if len(texts) << self.bits < 2**32 else np.uint64
        rows = np.arange(len(texts) + 1, dtype=key_type)

        keys, counts = np.zeros(0, key_type), np.zeros(0)
        for start in range(0, len(joined), _BLOCK_CHARS):
            stop = start + _BLOCK_CHARS
            char_rows = np.repeat(rows[:-1], np.diff(offsets.clip(start, stop)))
            block_keys = np.sort(
                self._keys(joined[start : stop + max(self.orders)], char_rows)
            )
            runs = run_offsets(block_keys)
            if start == 0:
                keys = block_keys[runs[:-1]]
                counts = np.diff(runs)
            else:
                keys, inverse = np.unique(
                    np.append(keys, block_keys[runs[:-1]]), return_inverse=True
                )
                counts = np.bincount(inverse, np.append(counts, np.diff(runs)))
        return SparseRows(
            np.searchsorted(keys, rows << self.bits),
            (keys & (2**self.bits - 1)).astype(np.int32),
            counts.astype(np.float32),
        )
