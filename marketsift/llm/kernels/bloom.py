"""A blocked Bloom filter that reads a single 64-bit word per lookup (Putze et al., 2007)."""

from dataclasses import dataclass

import numpy as np

_BITS_PER_HASH = 4


def places(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bit mask of each 64-bit hash. ``n_slots`` must be a power of two."""
    hashes = hashes.view(np.uint64)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_HASH):
        masks |= 1 << ((hashes >> 6 * i) & 63)
    return ((hashes >> 32) & (n_slots - 1)).view(np.int64), masks.view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    slots: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash might be in the set."""
        slot_indices, masks = places(hashes, len(self.slots))
        return self.slots[slot_indices] & masks == masks
