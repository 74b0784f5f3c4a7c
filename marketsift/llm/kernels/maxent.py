"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Every training word is a leaf of a class hierarchy (see ``word_classes``), as are the end-of-text
and unknown-word tokens. Predicting a token takes one *decision* per class on the path to its leaf:
choosing a child of that class given the context. Each decision is a softmax over those children.

A token's *context* is the hashes of the two preceding words, packed into one integer. Each context
feature is hashed together with the decision's class to select one row of weights.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    compress_ids,
    decompress_ids,
    list_array,
    mix64,
    lengths_to_offsets,
    single_row_batch,
    pack_uints,
    iter_text_slices,
    concat_ranges,
    run_offsets,
    unpacked,
)
from marketsift.llm.kernels.word_classes import WordClasses
from marketsift.llm.kernels.words import PRESERVE_CASE, LOWER_CASE, split_words

_WORD_BITS = 32
_SUFFIX_BITS = 8
_WORD = 2**_WORD_BITS - 1
_ENDING = 2**_SUFFIX_BITS - 1

# Context bit masks for each feature: bigram, trigram, skip-gram, and the previous word's suffix,
# which stays informative even when that word is rare in the training data.
FEATURES = (_WORD, _WORD << _WORD_BITS | _WORD, _WORD << _WORD_BITS, _ENDING)

_FEATURE_MASKS = np.array(FEATURES, np.uint64)[:, None]
_FEATURE_SEEDS = mix64(np.arange(1, len(FEATURES) + 1, dtype=np.uint64))[:, None]
_BATCH_TOKENS = 1024
_ROWS_IN_CACHE = 768
_WORDS_PER_BLOCK = 16_384
_CACHE_LINES = 128

# Clip logits to this bound so float32 neither overflows nor rounds a probability to zero.
_MAX_LOGIT = np.float32(30)

# The end-of-text token is counted and assigned a leaf like a word, but cannot collide with one.
END = ""

SHARD_SCHEMA = """
    lengths array<bigint>, n_words bigint, words binary, codes binary, counts binary, tokens binary
"""


def encode_shard(texts: pa.Array, **extra_columns: pa.Array | int) -> pa.RecordBatch:
    """Encode texts as a single row holding a shard-local vocabulary and token ids."""
    chunks = (
        split_words(texts[text_slice], LOWER_CASE)
        for text_slice in iter_text_slices(texts)
    )
    n_words, strings = zip(
        *((words.counts(), words.strings()) for words in chunks), strict=True
    )
    encoded = pa.concat_arrays([pa.array([END]), *strings]).dictionary_encode()
    words = encoded.dictionary
    n_words = np.concatenate(n_words)
    tokens = np.insert(encoded.indices.to_numpy()[1:], np.cumsum(n_words), 0)
    return single_row_batch(
        **extra_columns,
        lengths=n_words + 1,
        n_words=len(words),
        words=pc.binary_join(list_array([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes(),
        codes=pack_uints(word_codes(words)),
        counts=pack_uints(np.bincount(tokens)),
        tokens=compress_ids(tokens),
    )


def word_codes(words: pa.Array) -> np.ndarray:
    """Pack the hashes of each word and its last two bytes into a context code, or 0 if empty."""
    split = split_words(words, PRESERVE_CASE)
    codes = np.zeros(len(words), np.uint32)
    last = split.starts[1:] - 2
    suffix_hashes = (
        mix64(split.data[last - 1].astype(np.uint64) << 8 | split.data[last]) & _ENDING
    )
    codes[split.counts() > 0] = split.hashes() & (_WORD - _ENDING) | suffix_hashes
    return codes


@dataclass(frozen=True)
class Tokens:
    """Per-token word ids (``words``) and ``contexts``, plus each word's leaf id (``places``)."""

    words: np.ndarray
    contexts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, shard: pa.StructScalar) -> Self:
        """Load a shard that has a ``places`` field. Contexts are zero-padded at each text's start."""
        words = decompress_ids(shard["tokens"])
        codes = unpacked(shard["codes"])[words]
        contexts = np.zeros((len(words), 2), "<u4")
        contexts[1:, 0] = codes[:-1]
        np.multiply(codes[:-2], words[1:-1] != 0, out=contexts[2:, 1])
        return cls(
            words,
            contexts.view("<u8").ravel(),
            unpacked(shard["places"]).astype(np.int64),
        )


class _PathDecisions:
    """The decisions along each token's class path. Paths are computed once per distinct word."""

    def __init__(self, classes: WordClasses, tokens: Tokens):
        depths, steps = [], []
        min_dtype = np.min_scalar_type(
            max(classes.first_class[-1], classes.log_shares.shape[1])
        )
        for leaves in np.array_split(
            tokens.places, 1 + len(tokens.places) // _WORDS_PER_BLOCK
        ):
            word_indices, *path = classes.paths(leaves)
            depths.append(np.bincount(word_indices))
            # Pad to four columns, which NumPy gathers much faster than three.
            padded = np.column_stack([*path, np.zeros_like(word_indices)]).astype(
                min_dtype
            )
            steps.append(padded.take(word_indices.argsort(stable=True), axis=0))
        offsets = lengths_to_offsets(np.concatenate(depths))
        self._spans = np.column_stack([offsets[:-1], np.diff(offsets)]).astype(np.int32)
        self._tokens = tokens
        self._steps = np.concatenate(steps)

    def of(self, batch: np.ndarray | slice, n_rows: int) -> tuple[np.ndarray, ...]:
        """Return the token index, target, bias row and weight rows of each decision in a batch."""
        starts, depths = self._spans.take(self._tokens.words[batch], axis=0).T
        tokens = np.arange(len(depths)).repeat(depths)
        steps = (starts + depths - depths.cumsum()).take(tokens) + np.arange(
            len(tokens)
        )
        classes, targets, bias_rows, _ = self._steps.take(steps, axis=0).T.astype(
            np.intp, order="C"
        )
        features = mix64(
            (self._tokens.contexts[batch] & _FEATURE_MASKS) ^ _FEATURE_SEEDS
        )
        rows = features.take(tokens, axis=1, mode="clip")
        rows ^= mix64(classes.view(np.uint64))
        rows *= GOLDEN_GAMMA
        rows >>= 65 - n_rows.bit_length()
        return tokens, targets, bias_rows, rows.view(np.intp)


class _ScratchBuffers:
    """Scratch arrays reused across batches so they stay in the CPU cache."""

    def __init__(self, width: int):
        self.total = _allocate_aligned(_ROWS_IN_CACHE, width)
        self.term = _allocate_aligned(_ROWS_IN_CACHE, width)
        self._table = _allocate_aligned(0, width)

    def table(self, n_decisions: int) -> np.ndarray:
        """Return a buffer with a row per decision, then one per potentially shared weight row."""
        n_rows = n_decisions + n_decisions * len(FEATURES) // 2
        if len(self._table) < n_rows:
            self._table = _allocate_aligned(n_rows, self._table.shape[1])
        return self._table


@dataclass(frozen=True)
class MaxEnt:
    """Model state: word ``classes``, hashed ``weights`` and per-row update counts (``visits``).

    Each child's fixed bias is the log of its fraction of the class's smoothed count, so all-zero
    weights give the unigram model.
    """

    classes: WordClasses
    weights: np.ndarray
    visits: np.ndarray

    def _copy(self) -> Self:
        weights = _allocate_aligned(*self.weights.shape)
        weights[:] = self.weights
        return replace(self, weights=weights, visits=self.visits.copy())

    def _odds(
        self, bias_rows: np.ndarray, rows: np.ndarray, scratch: _ScratchBuffers
    ) -> np.ndarray:
        """Compute each decision's unnormalised probabilities in the scratch table's first rows."""
        exp_logits = scratch.table(len(bias_rows))[: len(bias_rows)]
        for start in range(0, len(bias_rows), _ROWS_IN_CACHE):
            block = slice(start, start + _ROWS_IN_CACHE)
            logits = _gather_rows(self.weights, rows[0, block], scratch.total)
            for feature_rows in rows[1:, block]:
                logits += _gather_rows(self.weights, feature_rows, scratch.term)
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
            logits += _gather_rows(
                self.classes.log_shares, bias_rows[block], scratch.term
            )
            np.exp(logits, out=exp_logits[block])
        return exp_logits

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token given its context."""
        decisions = _PathDecisions(self.classes, tokens)
        result = np.empty(len(tokens.words))
        model = self._copy()
        scratch = _ScratchBuffers(self.weights.shape[1])
        for start in range(0, len(result), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            token_indices, targets, bias_rows, rows = decisions.of(
                batch, len(self.weights)
            )
            exp_logits = model._odds(bias_rows, rows, scratch)
            probs = exp_logits.ravel()[
                _flat_indices(exp_logits, targets)
            ] / _row_totals(exp_logits)
            result[batch] = np.bincount(
                token_indices, np.log10(probs, dtype=np.float64)
            )
        return result

    def _descend(
        self, rows: np.ndarray, learning_rate: float, scratch: _ScratchBuffers
    ) -> None:
        """Apply one gradient step in place, using the errors in the scratch table's first rows."""
        gradients = scratch.table(rows.shape[1])
        active_rows, n_visits, sum_indices = _sums_by_row(
            rows, len(self.weights), gradients
        )
        self.visits[active_rows] = visits = self.visits.take(active_rows) + n_visits
        # Decay the step with a row's update count; damp it so many tokens at once cannot overshoot.
        decay = np.sqrt(visits.astype(np.float32))
        rates = -1 / (decay / learning_rate + n_visits * (len(FEATURES) / 4))[:, None]
        row_view = self.weights.view(f"V{self.weights.strides[0]}")
        for start in range(0, len(active_rows), _ROWS_IN_CACHE):
            block = slice(start, start + _ROWS_IN_CACHE)
            updated = _gather_rows(gradients, sum_indices[block], scratch.total)
            updated *= rates[block]
            updated += _gather_rows(self.weights, active_rows[block], scratch.term)
            row_view.put(active_rows[block], updated.view(row_view.dtype), mode="clip")

    def trained_on(self, tokens: Tokens, learning_rate: float) -> Self:
        """Return a copy of the model trained for one shuffled pass over a shard's tokens."""
        decisions = _PathDecisions(self.classes, tokens)
        model = self._copy()
        scratch = _ScratchBuffers(self.weights.shape[1])
        order = np.arange(len(tokens.words), dtype=np.uint32)
        np.random.default_rng(0).shuffle(order)
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS].astype(np.intp)
            _, targets, bias_rows, rows = decisions.of(batch, len(self.weights))
            errors = model._odds(bias_rows, rows, scratch)
            errors *= 1 / _row_totals(errors)[:, None]
            errors.ravel()[_flat_indices(errors, targets)] -= 1
            model._descend(rows, learning_rate, scratch)
        return model

    def add_change(self, update: np.ndarray, trained: Self) -> None:
        """Accumulate a trained copy's deltas into ``update``, overwriting the copy's weights.

        Each row of ``update`` holds the weight deltas times the update count, then that count.
        """
        visits = (trained.visits - self.visits).astype(np.float32)
        deltas = np.subtract(trained.weights, self.weights, out=trained.weights)
        deltas *= visits[:, None]
        update[:, :-1] += deltas
        update[:, -1] += visits

    def move(self, start: int, block: np.ndarray) -> None:
        """Apply one block of ``mean_changes`` output in place."""
        block = block.reshape(-1, self.weights.shape[1] + 1)
        rows = slice(start // block.shape[1], start // block.shape[1] + len(block))
        self.weights[rows] += block[:, :-1]
        self.visits[rows] += block[:, -1]


def mean_changes(summed_updates: np.ndarray, width: int) -> np.ndarray:
    """Convert complete rows of summed updates to count-weighted mean deltas and update counts."""
    rows = summed_updates.reshape(-1, width + 1).astype(np.float32)
    rows[:, :-1] /= np.maximum(rows[:, -1:], 1)
    return rows


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row of the matrix."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _row_totals(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], np.float32)


def _allocate_aligned(n_rows: int, width: int) -> np.ndarray:
    """Allocate an uninitialised float32 matrix, cache-line aligned for faster row reads."""
    buffer = np.empty(4 * n_rows * width + _CACHE_LINES, np.uint8)
    return np.ndarray(
        (n_rows, width), np.float32, buffer, -buffer.ctypes.data % _CACHE_LINES
    )


def _gather_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Copy the given rows to the start of ``out``. Clip mode avoids an intermediate copy."""
    return table.take(rows, axis=0, out=out[: len(rows)], mode="clip")


def _sums_by_row(
    rows: np.ndarray, n_rows: int, table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct weight rows, their decision counts and their sums' indices in ``table``.

    The table starts with the per-decision values. Most weight rows belong to a single decision,
    whose values already are the sum and need no copy. Other sums are written after those values.
    """
    values = table[: rows.shape[1]]
    scratch = table[rows.shape[1] :]
    bits = len(values).bit_length()
    entries = rows.astype(np.min_scalar_type((n_rows << bits) - 1)) << bits
    entries |= np.arange(len(values), dtype=entries.dtype)
    entries = entries.ravel()
    entries.sort()
    row_ids = entries >> bits
    decision_ids = entries & (2**bits - 1)
    runs = run_offsets(row_ids)
    starts, lengths = runs[:-1], runs[1:] - runs[:-1]
    sum_indices = decision_ids.take(starts).astype(np.intp)

    pairs = np.flatnonzero(lengths == 2)
    long_runs = np.flatnonzero(lengths > 2)
    pair_sums = _gather_rows(values, sum_indices.take(pairs), scratch)
    pair_sums += values.take(decision_ids.take(starts.take(pairs) + 1), axis=0)
    n_terms = lengths.take(long_runs)
    terms = values.take(
        decision_ids.take(concat_ranges(starts.take(long_runs), n_terms)), axis=0
    )
    # NumPy reduces these runs one column at a time, so a complex view is twice as fast.
    lanes = terms if terms.shape[1] % 2 else terms.view(np.complex64)
    sums = scratch[len(pairs) : len(pairs) + len(long_runs)].view(lanes.dtype)
    np.add.reduceat(lanes, n_terms.cumsum() - n_terms, out=sums)
    sum_indices[np.concatenate([pairs, long_runs])] = len(values) + np.arange(
        len(pairs) + len(long_runs)
    )
    return row_ids.take(starts).astype(np.intp), lengths.astype(np.float32), sum_indices
