"""Test the executor-side graph and deduplication kernels against plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.kernels.copies import first_per_key
from marketsift.kernels.graphs import contract_to_stars

SYMBOLS = st.sampled_from(["", "A", "A ", "B", "C", "D", "E", "a", "Ä", "Ａ", "😀"])


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.tuples(SYMBOLS, SYMBOLS), min_size=1, max_size=12))
def test_star_contraction_links_each_symbol_to_its_component_minimum(edges):
    components = {symbol: {symbol} for edge in edges for symbol in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = {
        symbol: min(component)
        for symbol, component in components.items()
        if symbol != min(component)
    }

    table = pa.table(list(zip(*edges, strict=True)), names=["node", "parent"])
    (stars,) = contract_to_stars(table.to_batches(max_chunksize=5))
    assert {row["node"]: row["parent"] for row in stars.to_pylist()} == expected


def test_first_per_key_deduplicates_within_each_batch():
    batch = pa.record_batch(
        {"key": ["hot", None, "hot", "rare", None], "value": [1, 2, 3, 4, 5]}
    )
    deduplicated = first_per_key([batch, batch[2:], batch[:0]], ["key"])
    assert [sorted(rows["value"].to_pylist()) for rows in deduplicated] == [
        [1, 2, 4],
        [3, 4, 5],
        [],
    ]
