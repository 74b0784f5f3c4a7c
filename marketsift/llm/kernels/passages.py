"""Executor-side kernels for substring deduplication.

The kernels operate on passages: rows with a document's ``doc`` and ``digest``, the passage's word
offset in that document (``origin``), and its ``text``. Windows are identified by their start index.
"""

import pickle
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from marketsift.llm.kernels.arrays import iter_text_slices, run_offsets
from marketsift.llm.kernels.automata import SuffixAutomaton
from marketsift.llm.kernels.words import (
    PRESERVE_CASE,
    Words,
    shingle_hashes,
    split_words,
)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice], split_words(batch["text"][row_slice], PRESERVE_CASE)


def _build_segment_batch(
    passages: pa.RecordBatch,
    row_indices: np.ndarray,
    word_offsets: np.ndarray | int,
    **columns: object
) -> pa.RecordBatch:
    """Build a batch of segments, each starting ``word_offsets`` words into its source passage."""
    key_columns = {name: passages[name].take(row_indices) for name in ("doc", "digest")}
    origin = passages["origin"].to_numpy()[row_indices] + word_offsets
    return pa.record_batch(key_columns | {"origin": origin} | columns)


def _run_length_encode(
    words: Words, window_starts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, first window, window count and value of each run of equal values."""
    text_indices = words.text_of(window_starts)
    runs = run_offsets(text_indices, values)
    return (
        text_indices[runs[:-1]],
        window_starts[runs[:-1]],
        np.diff(runs),
        values[runs[:-1]],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an ``anchor``, their minimum shingle hash."""
    for passages, words in _tokenize_batches(batches):
        shingles = shingle_hashes(words.hashes(), anchor_words).view(np.int64)
        window_starts = words.window_starts(window)
        anchors = _sliding_minimum(shingles, window - anchor_words + 1)[window_starts]
        text_indices, starts, n_windows, run_anchors = _run_length_encode(
            words, window_starts, anchors
        )
        starts -= words.offsets[text_indices]
        yield _build_segment_batch(
            passages,
            text_indices,
            0,
            first=starts,
            n_windows=n_windows,
            anchor=run_anchors,
        )


def cut_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract each passage's sorted window ``runs``, merging adjacent ones by owner and section."""
    for passages, words in _tokenize_batches(batches):
        runs, text_indices = (
            passages["runs"].flatten(),
            passages["runs"].value_parent_indices().to_numpy(),
        )
        starts, n_windows, owner, section = (
            field.to_numpy() for field in runs.flatten()
        )
        # Runs are adjacent if the total number of windows skipped before each is the same.
        merged_offsets = run_offsets(
            text_indices, owner, section, starts + n_windows - np.cumsum(n_windows)
        )
        stops = (starts + n_windows + window - 1)[merged_offsets[1:] - 1]
        text_indices = text_indices[merged_offsets[:-1]]
        starts = starts[merged_offsets[:-1]]
        owner_columns = {
            "owner": owner[merged_offsets[:-1]],
            "section": section[merged_offsets[:-1]],
        }
        segments = words.joined(
            words.offsets[text_indices] + starts, words.offsets[text_indices] + stops
        )
        yield _build_segment_batch(
            passages,
            text_indices,
            starts,
            n_words=stops - starts,
            text=segments,
            **owner_columns
        )


def build_automaton(references: pa.Table) -> SuffixAutomaton:
    """Build a suffix automaton from one shard's reference passages."""
    references = references.sort_by("doc")
    words = split_words(references["text"].combine_chunks(), PRESERVE_CASE)
    return SuffixAutomaton(words, references["doc"].to_numpy())


def pack_automaton(automaton: SuffixAutomaton) -> bytes:
    """Serialize and compress an automaton for broadcasting."""
    return zlib.compress(cloudpickle.dumps(automaton), level=1)


def match_passages(
    batches: Iterable[pa.RecordBatch], automaton: SuffixAutomaton, window: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into maximal runs of matched (``repeated``) and unmatched windows.

    Only unmatched runs keep their text, since they are still unresolved.
    """
    for passages, words in _tokenize_batches(batches):
        match_lengths = automaton.matching_statistics(words, passages["doc"].to_numpy())
        window_starts = words.window_starts(window)
        is_repeated = match_lengths[window_starts + window - 1] >= window
        text_indices, starts, n_windows, repeated = _run_length_encode(
            words, window_starts, is_repeated
        )
        n_words = n_windows + window - 1
        unmatched_text = words.joined(starts, starts + np.where(repeated, 0, n_words))
        word_offsets = starts - words.offsets[text_indices]
        yield _build_segment_batch(
            passages,
            text_indices,
            word_offsets,
            n_words=n_words,
            text=unmatched_text,
            repeated=repeated,
        )


def match_by_shard(
    batches: Iterable[pa.RecordBatch], automata: pa.Table, window: int
) -> Iterator[pa.RecordBatch]:
    """Match each passage against the serialized ``automaton`` for its ``shard``."""
    serialized = dict(
        zip(automata["shard"].to_pylist(), automata["automaton"], strict=True)
    )
    load_automaton = cache(
        lambda shard: pickle.loads(zlib.decompress(serialized[shard].as_buffer()))
    )
    for batch in batches:
        for shard in batch["shard"].unique():
            shard_batch = batch.filter(pc.equal(batch["shard"], shard))
            yield from match_passages(
                [shard_batch], load_automaton(shard.as_py()), window
            )
