"""Partition-local graph operations."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCHES_PER_BLOCK = 100


def contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each block's edges with edges to the minimum node of each connected component."""
    for block in batched(batches, _BATCHES_PER_BLOCK):
        edges = pa.Table.from_batches(block)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array([pc.index_in(column, nodes) for column in edges.columns])
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )
