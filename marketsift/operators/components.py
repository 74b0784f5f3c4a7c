"""Connected components of a graph, such as the symbol co-mention graph.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It rewires edges from a ``node`` to a smaller ``parent`` until each component is a
star. The number of iterations is logarithmic in the length of the longest path. Edges are
materialized after each step, so query plans stay short and a lost executor costs at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    least,
    struct,
    when,
)

from marketsift.kernels.graphs import contract_to_stars
from marketsift.operators.skew import with_key_aggregates
from marketsift.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    forward = struct(col(src_col).alias("node"), col(dst_col).alias("neighbour"))
    backward = struct(col(dst_col).alias("node"), col(src_col).alias("neighbour"))
    return edges.select(inline(array(forward, backward)), *passthrough_cols)


def _contract_within_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract edges within each partition, like a combiner. Larger partitions save iterations."""
    coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
    return materialize(coalesced.mapInArrow(contract_to_stars, edges.schema))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = symmetrize_edges(edges, "node", "parent")
    return (
        with_key_aggregates(neighbours, "node", "neighbour", least=F.min("neighbour"))
        .where(col("neighbour") > col("node"))
        .select(col("neighbour").alias("node"), least("node", "least").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    src_node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        with_key_aggregates(edges, "node", "parent", least=F.min("parent"))
        .select(src_node.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    degrees = (
        symmetrize_edges(edges, "node", "parent")
        .groupBy("node")
        .agg(
            count("*").alias("n_links"),
            bool_or(col("neighbour") < col("node")).alias("has_parent"),
        )
    )
    return degrees.where(col("has_parent") & (col("n_links") > 1)).isEmpty()


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, as ``parent``.

    The roots themselves have no row in the output. Node IDs may be strings or numbers.
    """
    parent_edges = edges.toDF("node", "parent")
    while True:
        parent_edges = _contract_within_partitions(
            materialize(parent_edges), edges_per_task
        )
        if _is_star_forest(parent_edges):
            return parent_edges
        parent_edges = _small_star(materialize(_large_star(parent_edges)))


def label_connected_components(symbols: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label each symbol with the smallest symbol in its component, and add the component size."""
    parents = find_component_roots(pairs.select("symbol_b", "symbol_a")).toDF(
        "symbol", "parent"
    )
    members = materialize(
        symbols.join(parents, "symbol", "left").select(
            "symbol", coalesce("parent", "symbol").alias("group_symbol")
        )
    )
    return with_key_aggregates(members, "group_symbol", "symbol", group_size=count("*"))
