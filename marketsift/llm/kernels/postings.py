"""Per-shard inverted index and term-at-a-time search.

Accumulator pruning follows Moffat and Zobel (1996), but uses score bounds instead of a fixed
accumulator limit, so results are exact. All scores are integers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import (
    lengths_to_offsets,
    single_row_batch,
    pack_uints,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    unpacked,
)
from marketsift.llm.kernels.words import WITHOUT_PUNCTUATION, split_words

SHARD_SCHEMA = """
    doc_ids array<bigint>, lengths array<bigint>, terms array<string>, n_postings array<bigint>,
    docs binary, counts binary
"""
HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


def build_inverted_index(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Index a shard, storing each term's document indices (in ID order) and term frequencies."""
    docs = docs.sort_by("doc_id")
    words = split_words(docs["text"], WITHOUT_PUNCTUATION)
    terms = words.strings().dictionary_encode()
    term_doc_pairs = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | offsets_to_row_indices(words.offsets)
    )
    runs = run_offsets(term_doc_pairs)
    term_doc_pairs = term_doc_pairs[runs[:-1]]
    return single_row_batch(
        doc_ids=docs["doc_id"],
        lengths=words.counts(),
        terms=terms.dictionary,
        n_postings=np.bincount(term_doc_pairs >> 32),
        docs=pack_uints(term_doc_pairs & (2**32 - 1)),
        counts=pack_uints(np.diff(runs)),
    )


@dataclass(frozen=True)
class Bm25Saturation:
    """BM25 term-frequency saturation, in millionths, for ``n_docs`` totalling ``n_terms``."""

    k1_tenths: int
    b_percent: int
    n_docs: int
    n_terms: int

    def norms(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return document length norms in percent. The intermediate product can exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each posting's contribution to the document score, before term weighting."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


class PostingList(NamedTuple):
    """A term's document indices in ascending order, their impact scores and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    bound: int


class Accumulators:
    """Partial scores for the documents that can still reach a query's top ``k``.

    ``threshold`` is a lower bound on the top-k scores and never decreases.
    """

    def __init__(self, n_docs: int, k: int, threshold: int):
        self.k, self.threshold = k, threshold
        self.was_created = np.zeros(n_docs, bool)
        self._scores = np.zeros(n_docs, np.int64)
        self._alive = np.zeros(0, np.int64)

    def add_terms(self, terms: list[tuple[int, PostingList]]) -> None:
        """Accumulate scores for all weighted query terms, which should be ordered rarest first."""
        remaining_bound = sum(weight * postings.bound for weight, postings in terms)
        for weight, postings in terms:
            # A new candidate that can only tie the threshold may still win the tie-break on ID.
            if remaining_bound >= self.threshold:
                self._create_and_update(weight, postings)
            elif len(self._alive):
                self._update_survivors(weight, postings)
            else:
                return
            remaining_bound -= weight * postings.bound
            self._prune(remaining_bound)

    def _create_and_update(self, weight: int, postings: PostingList) -> None:
        self._alive = np.append(
            self._alive, postings.docs[~self.was_created[postings.docs]]
        )
        self.was_created[postings.docs] = True
        self._scores[postings.docs] += weight * postings.impacts

    def _update_survivors(self, weight: int, postings: PostingList) -> None:
        positions = postings.docs.searchsorted(self._alive, "right") - 1
        matched = positions[postings.docs[positions] == self._alive]
        self._scores[postings.docs[matched]] += weight * postings.impacts[matched]

    def _prune(self, remaining_bound: int) -> None:
        scores = self._scores[self._alive]
        if len(scores) >= self.k:
            self.threshold = max(
                self.threshold, int(np.partition(scores, -self.k)[-self.k])
            )
        self._alive = self._alive[scores >= self.threshold - remaining_bound]

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k document indices and exact scores, breaking ties by lowest index."""
        docs = self._alive[
            np.lexsort((self._alive, -self._scores[self._alive]))[: self.k]
        ]
        return docs, self._scores[docs]


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries with their terms' ``vocabulary`` indices and weights, rarest first."""

    queries: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.StringArray
    places: np.ndarray
    weights: np.ndarray

    def _posting_lists(
        self, shard: pa.StructScalar, saturation: Bm25Saturation
    ) -> dict:
        """Decode a shard's posting lists for this block's terms, keyed by vocabulary index."""
        term_ids = (
            pc.index_in(shard["terms"].values, self.vocabulary).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(term_ids >= 0)
        sizes = shard["n_postings"].values.to_numpy()
        posting_indices = concat_ranges(
            lengths_to_offsets(sizes)[matched], sizes[matched]
        )
        offsets = lengths_to_offsets(sizes[matched])
        docs, term_freqs = (
            unpacked(shard[name])[posting_indices].astype(np.int64)
            for name in ("docs", "counts")
        )
        norms = saturation.norms(shard["lengths"].values.to_numpy())
        impacts = saturation.impacts(term_freqs, norms[docs])
        bounds = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
        spans = (slice(*span) for span in pairwise(offsets.tolist()))
        return {
            term_id: PostingList(docs[span], impacts[span], bound)
            for term_id, span, bound in zip(
                term_ids[matched].tolist(), spans, bounds, strict=True
            )
        }

    def search(
        self, batches: Iterable[pa.RecordBatch], saturation: Bm25Saturation, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` hits per shard, pruned by thresholds from earlier shards."""
        thresholds = [1] * len(self.queries)
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            postings, doc_ids = (
                self._posting_lists(shard, saturation),
                shard["doc_ids"].values,
            )
            hits = []
            for query_index, span in enumerate(
                slice(*span) for span in pairwise(self.offsets)
            ):
                terms = zip(
                    self.weights[span].tolist(), self.places[span].tolist(), strict=True
                )
                accumulators = Accumulators(len(doc_ids), k, thresholds[query_index])
                accumulators.add_terms(
                    [
                        (weight, postings[term_id])
                        for weight, term_id in terms
                        if term_id in postings
                    ]
                )
                thresholds[query_index] = accumulators.threshold
                hits.append(accumulators.best())
            docs, scores = map(np.concatenate, zip(*hits, strict=True))
            queries = np.repeat(self.queries, [len(top_docs) for top_docs, _ in hits])
            yield pa.record_batch(
                {"query": queries, "doc_id": doc_ids.take(docs), "score": scores}
            )
