"""Vectorised byte-level BPE over a batch of texts, driven by an index of pair occurrences.

The distinct pre-tokens of a batch form one linked list of symbols. The index maps the rank of each
mergeable pair to all its positions. Merges are applied in ascending rank order, each at all its
positions in one step, and only the pairs adjacent to a merge are reindexed.
"""

import heapq
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    iter_text_slices,
    to_python_strings,
    concat_ranges,
    release_memory,
    run_offsets,
    slice_by_size,
    text_array,
    text_bytes,
)
from marketsift.llm.kernels.words import SPACE

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_NONE = -1
_IDS_PER_BLOCK = 100_000


class MergeTable:
    """BPE merge rules in rank order, stored as (left, right, merged) token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.merges = merges
        ids = np.array(merges, np.int64).reshape(-1, 3)
        pairs = np.append((ids[:, 0] << 32) | ids[:, 1], np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if it has no merge rule."""
        pairs = (left.astype(np.int64) << 32) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class PairIndex:
    """A linked list of pre-token symbols, with an index from merge rank to pair positions."""

    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        self._table = table
        # A sentinel position with no symbol is the neighbour at both ends of every pre-token.
        self._outside = len(symbols)
        self._symbols = np.append(symbols, np.int32(_NONE))
        self._left = np.arange(-1, self._outside, dtype=np.int32)
        self._right = self._left + 2
        self._left[offsets] = self._right[offsets - 1] = self._outside
        self._rank_at = np.full_like(self._symbols, _NONE)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for positions in np.array_split(
            np.arange(self._outside), 1 + self._outside // 2**18
        ):
            self._index(positions)

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks(
            self._symbols[positions], self._symbols[self._right[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(((ranks << 32) | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        runs = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of a repeated symbol by keeping the first pair, third, etc."""
        positions, indices = np.sort(positions), np.arange(len(positions))
        overlaps = np.append(False, self._right[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        left, right, merged = self._table.merges[rank]
        if left == right:
            positions = self._every_other(positions)
        removed = self._right[positions]
        self._symbols[positions] = merged
        self._symbols[removed] = self._rank_at[removed] = _NONE
        self._right[positions] = following = self._right[removed]
        self._left[following] = positions
        preceding = self._left[positions]
        preceding = preceding[
            (preceding != self._outside) & (self._rank_at[preceding] != rank)
        ]
        self._index(np.concatenate([positions, preceding]))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return each position's symbol, or -1 where a merge removed it."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            candidates = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            # An entry is stale if either of its symbols has been merged since it was indexed.
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._apply(rank, valid_positions)
        return self._symbols[:-1]


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them into rows delimited by ``offsets``."""
    selected = lists.take(indices)
    return list_array(selected.offsets.to_numpy()[offsets], selected.values)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by token bytes, byte-to-id mapping, merge rules and added tokens.

    ``pre_token`` is the regex that splits text into pre-tokens before merges are applied.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    table: MergeTable
    added: dict[str, int]
    pre_token: str

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at spaces guaranteed to start a pre-token; return segments and per-text offsets.

        Most segments repeat many times, so few need the regex after deduplication.
        """
        data, offsets = text_bytes(texts)
        ambiguous_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in self.added
        )
        is_unambiguous = ~np.isin(np.arange(256), list(ambiguous_bytes))
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary[spaces] = is_unambiguous[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return text_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _pre_tokens(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into added tokens (longest match first) and regular pre-tokens."""
        split_plain = re.compile(self.pre_token).findall
        longest_first = sorted(self.added, key=len, reverse=True)
        added_re = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

        def split_with_added(text: str) -> list[str]:
            parts = (
                [part] if part in self.added else split_plain(part)
                for part in added_re.split(text)
            )
            return [pre_token for part in parts for pre_token in part]

        def split_batch(texts: list[str]) -> list[list[str]]:
            return list(
                map(
                    (
                        split_with_added
                        if added_re.search("".join(texts))
                        else split_plain
                    ),
                    texts,
                )
            )

        parts = (
            split_batch(to_python_strings(segments[block]))
            for block in iter_text_slices(segments)
        )
        return pa.chunked_array(parts, pa.list_(pa.string())).combine_chunks()

    def _merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(pre_tokens)
        symbols = self.byte_ids[data]
        is_added = pc.is_in(pre_tokens, pa.array(self.added, pa.string()))
        added = np.flatnonzero(is_added)
        symbols[concat_ranges(offsets[added], np.diff(offsets)[added])] = _NONE
        symbols[offsets[added]] = [
            self.added[text] for text in pre_tokens.take(added).to_pylist()
        ]
        symbols = PairIndex(self.table, symbols, offsets).merge_all()
        token_positions = np.flatnonzero(symbols != _NONE)
        return list_array(
            np.searchsorted(token_positions, offsets), symbols[token_positions]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text as token ids. Nulls are treated as empty strings."""
        segments, offsets = self._stretches(texts)
        segments = segments.dictionary_encode()
        pre_token_lists = self._pre_tokens(segments.dictionary)
        pre_tokens = pre_token_lists.values.dictionary_encode()
        # Arrow and NumPy use separate heaps, so their peak memory usage would otherwise add up.
        release_memory()
        ids = self._merged(pre_tokens.dictionary)
        release_memory()
        ids = _concat_lists(ids, pre_tokens.indices, pre_token_lists.offsets.to_numpy())
        return _concat_lists(ids, segments.indices, offsets)

    def _spelled(self, id_lists: pa.ListArray, lengths: np.ndarray) -> list[str]:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        data, starts = text_bytes(tokens)
        return to_python_strings(text_array(data, starts[lengths_to_offsets(lengths)]))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode id lists to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        blocks = slice_by_size(lengths, _IDS_PER_BLOCK)
        parts = (self._spelled(id_lists[block], lengths[block]) for block in blocks)
        return pa.chunked_array(parts, pa.string()).combine_chunks()
