"""Matrix multiplication kernels that run inside Spark tasks on bounded blocks of profiles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "symbol string, peer_symbol string, similarity double"

_CELLS_PER_PRODUCT = 2**20
_MAX_PENDING_MATCHES = 2**18

# Floating-point tolerance: dot products of the same profiles may differ in their last digits.
_TIE = 1e-12


def _to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(profiles)).reshape(len(profiles), -1)


def gram_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of one partition's profiles as (row, column, value) entries."""
    blocks = (_to_matrix(batch["profile"]) for batch in batches if batch.num_rows)
    gram = sum(block.T @ block for block in blocks)
    if isinstance(gram, np.ndarray):
        row, column = np.indices(gram.shape, dtype=np.int32)
        yield pa.record_batch(
            {"row": row.ravel(), "column": column.ravel(), "value": gram.ravel()}
        )


def hyperplane_buckets(profiles: pa.Array, tables: range, n_planes: int) -> pa.Array:
    """Return each profile's LSH bucket per table: the table index, then one bit per hyperplane."""
    vectors, buckets = _to_matrix(profiles), []
    for table in tables:
        planes = np.random.default_rng(table).normal(size=(vectors.shape[1], n_planes))
        buckets.append(
            (table << n_planes) + (vectors @ planes > 0) @ 2 ** np.arange(n_planes)
        )
    flat = np.column_stack(buckets).ravel()
    return pa.FixedSizeListArray.from_arrays(flat, len(tables)).cast(
        pa.list_(pa.int64())
    )


def list_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows with the same ``symbol`` into one row with a ``buckets`` list."""
    for batch in filter(len, batches):
        offsets = [0, *pc.run_end_encode(batch["symbol"]).run_ends.to_pylist()]
        payload = batch.select(
            [name for name in batch.schema.names if name != "bucket"]
        )
        columns = dict(
            zip(payload.schema.names, payload.take(offsets[:-1]).columns, strict=True)
        )
        buckets = pa.ListArray.from_arrays(offsets, batch["bucket"])
        yield pa.record_batch(columns | {"buckets": buckets})


def _group_by_bucket(
    buckets: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bucket ids, row indices sorted by bucket, and offsets into those rows."""
    flat_buckets = np.asarray(pc.list_flatten(buckets))
    bucket_ids, sizes = np.unique(flat_buckets, return_counts=True)
    rows = np.arange(len(buckets), dtype=np.int32).repeat(pc.list_value_length(buckets))
    return bucket_ids, rows[flat_buckets.argsort()], np.append(0, sizes.cumsum())


def _iter_candidate_blocks(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and candidate row indices for each shared bucket, chunking large buckets."""
    query_buckets, query_rows, query_offsets = _group_by_bucket(queries["buckets"])
    candidate_buckets, candidate_rows, candidate_offsets = _group_by_bucket(
        candidates["buckets"]
    )
    _, *shared = np.intersect1d(
        query_buckets, candidate_buckets, assume_unique=True, return_indices=True
    )
    for i, j in zip(*shared, strict=True):
        rows = query_rows[query_offsets[i] : query_offsets[i + 1]]
        columns = candidate_rows[candidate_offsets[j] : candidate_offsets[j + 1]]
        chunk_size = max(1, _CELLS_PER_PRODUCT // len(columns))
        for start in range(0, len(rows), chunk_size):
            yield rows[start : start + chunk_size], columns


def _rank_top_matches(matches: list[tuple], n_peers: int) -> tuple[np.ndarray, ...]:
    """Deduplicate (query, peer, similarity) arrays and return each query's top peers with ranks."""
    query, peer, similarity = map(np.concatenate, zip(*matches, strict=True))
    _, distinct = np.unique((query.astype(np.int64) << 32) + peer, return_index=True)
    order = distinct[np.lexsort((-similarity[distinct], query[distinct]))]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order]) + 1
    top_indices = order[rank <= n_peers]
    return (
        query[top_indices],
        peer[top_indices],
        similarity[top_indices],
        rank[rank <= n_peers],
    )


def find_top_matches(queries: pa.Table, candidates: pa.Table, n_peers: int) -> pa.Table:
    """Find the most similar candidates in each query's ``buckets``, excluding self-matches.

    The result includes at least the top ``n_peers`` of the candidates that meet the query's
    ``to_beat`` similarity threshold. A null threshold means no lower bound.
    """
    if not queries.num_rows or not candidates.num_rows:
        return pa.table({})
    query_matrix = _to_matrix(queries["profile"])
    candidate_matrix = _to_matrix(candidates["profile"])
    symbols = pc.unique(candidates["symbol"]).sort()
    peer_ids = np.asarray(pc.index_in(candidates["symbol"], symbols))
    thresholds = np.asarray(pc.fill_null(queries["to_beat"], -np.inf)) - _TIE
    top_k = n_peers + 1
    match_buffer, n_pending = [], 0
    for rows, columns in _iter_candidate_blocks(queries, candidates):
        products = (
            query_matrix.take(rows, axis=0) @ candidate_matrix.take(columns, axis=0).T
        )
        row, column = np.nonzero(products >= thresholds.take(rows)[:, None])
        if len(row) > top_k * len(rows):
            row = np.arange(len(rows)).repeat(top_k)
            column = np.argpartition(products, -top_k, axis=1)[:, -top_k:].ravel()
        if len(row):
            match_buffer.append(
                (rows[row], peer_ids[columns[column]], products[row, column])
            )
            n_pending += len(row)
        if n_pending > _MAX_PENDING_MATCHES:
            query, peer, similarity, rank = _rank_top_matches(match_buffer, top_k)
            np.maximum.at(
                thresholds, query[rank == top_k], similarity[rank == top_k] - _TIE
            )
            match_buffer = [(query, peer, similarity)]
            n_pending = 0
    if not match_buffer:
        return pa.table({})
    query, peer, similarity, _ = _rank_top_matches(match_buffer, top_k)
    matches = pa.table(
        {
            "symbol": queries["symbol"].take(query),
            "peer_symbol": symbols.take(peer),
            "similarity": similarity,
        }
    )
    return matches.filter(pc.not_equal(matches["symbol"], matches["peer_symbol"]))
