"""Approximate nearest neighbour search with a forest of random-projection trees.

The trees are fully independent. They are fitted on a bounded sample and gain a level whenever the
row count doubles, and every row is assigned to one leaf per tree. A query selects its most
promising leaves from a priority queue shared by all trees (see ``kernels.forests``), and their rows
are reranked by exact distance. The number of leaves to search is calibrated so that a small subset
of the sample reaches the target recall.

Leaves and their queries are grouped by cell, a subtree of roughly constant size. An oversized cell
is split into blocks that each receive all of its queries, and a cell with many queries is
replicated, so task size stays bounded without dropping rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from marketsift.errors import InvalidSettingsError
from marketsift.llm.kernels.arrays import list_array, concat_ranges, run_offsets
from marketsift.llm.kernels.forests import RandomProjectionForest, as_matrix, rerank
from marketsift.llm.tasks import apply_batch_udf, broadcast_value
from marketsift.operators.ranking import top_per_group
from marketsift.operators.skew import hash_or_explode_shards, shard_count
from marketsift.sources.files import create_empty_df
from marketsift.sources.scratch import materialize

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestSearchConfig:
    """Target ``recall`` and index parameters.

    A leaf holds between ``leaf_rows`` and twice as many rows, and a query searches at least
    ``min_leaves`` leaves. Splits are fitted on ``sample_rows`` rows, and recall is measured on
    ``probe_rows`` of them. The last three settings limit task and shuffle size, and affect
    performance but never the result.
    """

    recall: float = 0.96
    n_trees: int = 8
    leaf_rows: int = 16
    min_leaves: int = 128
    sample_rows: int = 16_384
    probe_rows: int = 128
    cell_rows: int = 8_192
    queries_per_task: int = 8_192
    trees_per_pass: int = 2

    def __post_init__(self):
        if not 0 <= self.recall <= 1 or self.min_leaves < 1:
            raise InvalidSettingsError(
                "recall is a share, and a query takes one leaf at least"
            )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.where(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicated across trees."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).where(col("rank") <= k).distinct()


def _fit(
    vectors: DataFrame, n_rows: int, k: int, search: ForestSearchConfig
) -> tuple[RandomProjectionForest, int]:
    """Fit the forest and calibrate the number of leaves per query with one full scan."""
    sample_key = pmod(xxhash64("vec_id"), 2**53) / 2**53
    oversampled = vectors.where(sample_key < (2 * search.sample_rows + 20) / n_rows)
    sample = (
        oversampled.orderBy(sample_key, "vec_id").limit(search.sample_rows).toArrow()
    )
    depth = max(n_rows // search.leaf_rows, 1).bit_length() - 1
    forest = RandomProjectionForest.fit(
        as_matrix(sample["embedding"]), search.n_trees, depth
    )
    probes = sample.take(np.arange(min(search.probe_rows, len(sample))))

    def exact_search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_indices = repeat(np.arange(len(batch)), len(probes))
            yield from rerank(pa.table(batch), probes, all_indices, k).to_batches()

    candidates = vectors.mapInArrow(
        exact_search, f"query_id bigint, {vectors.schema.toDDL()}, score double"
    )
    ground_truth = _select_top_k(candidates, k).toArrow()
    neighbours = as_matrix(ground_truth["embedding"])
    query_ids = ground_truth["query_id"].to_numpy()
    true_neighbours = (
        neighbours[query_ids == probe_id] for probe_id in probes["vec_id"].to_pylist()
    )
    calibration_set = list(
        zip(as_matrix(probes["embedding"]), true_neighbours, strict=True)
    )
    return forest, max(
        forest.leaves_needed(calibration_set, search.recall), search.min_leaves
    )


def _route_queries(
    queries: DataFrame, forest: Broadcast, n_leaves: int, cell_bits: int
) -> DataFrame:
    """Materialize each query's best leaves, and return one sorted list per query and cell."""

    def select_leaves(embeddings: pa.Array) -> Iterator[pa.Array]:
        for query in as_matrix(embeddings):
            leaves = np.sort(list(islice(forest.value.best_leaves(query), n_leaves)))
            by_cell = list_array(run_offsets(leaves >> cell_bits), leaves)
            yield list_array([0, len(by_cell)], by_cell)

    selected_leaves = apply_batch_udf(
        col("embedding"), select_leaves, "array<array<bigint>>"
    )
    routed = materialize(queries.withColumn("leaves", selected_leaves))
    return routed.withColumn("leaves", explode("leaves")).withColumn(
        "leaf", col("leaves")[0]
    )


def _search_leaves(
    index: DataFrame,
    routed_queries: DataFrame,
    depth: int,
    cell_bits: int,
    k: int,
    search: ForestSearchConfig,
) -> DataFrame:
    """Rerank the vectors in each routed query's ``leaves`` and return the top ``k`` per query."""

    def search_block(block: pa.Table) -> pa.Table:
        vectors = block.filter(pc.field("leaves").is_null()).sort_by("leaf")
        queries = block.filter(pc.field("leaves").is_valid())
        if not (len(vectors) and len(queries)):
            return pa.table({})
        leaf_ids = vectors["leaf"].to_numpy()

        def get_row_indices(leaves: pa.ListScalar) -> np.ndarray:
            start, stop = (
                leaf_ids.searchsorted(leaves.values, side) for side in ("left", "right")
            )
            return concat_ranges(start, stop - start)

        return rerank(
            vectors, queries, map(get_row_indices, queries["leaves"]), k
        ).drop_columns("embedding")

    is_query = isnotnull("leaves")
    combined = index.unionByName(routed_queries, allowMissingColumns=True)
    combined = combined.withColumn("cell", shiftright("leaf", cell_bits))
    shard_counts = combined.groupBy("cell").agg(
        shard_count(count_if(~is_query), 2 * search.cell_rows).alias("n_blocks"),
        shard_count(count_if(is_query), search.queries_per_task).alias("n_copies"),
    )
    # Few cells are split or replicated. Materialize them so Spark can plan the join by their size.
    skewed_cells = materialize(shard_counts.where(greatest("n_blocks", "n_copies") > 1))
    sharded = (
        combined.join(skewed_cells, "cell", "left")
        .fillna(1, ["n_blocks", "n_copies"])
        .withColumn("block", hash_or_explode_shards(is_query, "vec_id", "n_blocks"))
        .withColumn("copy", hash_or_explode_shards(~is_query, "vec_id", "n_copies"))
    )
    top_k = _select_top_k(create_empty_df(index.sparkSession, _CANDIDATE_SCHEMA), k)
    for first_tree in range(0, search.n_trees, search.trees_per_pass):
        in_pass = shiftright("leaf", depth).between(
            first_tree, first_tree + search.trees_per_pass - 1
        )
        candidates = (
            sharded.where(in_pass)
            .groupBy("cell", "block", "copy")
            .applyInArrow(search_block, _CANDIDATE_SCHEMA)
        )
        top_k = materialize(_select_top_k(top_k.drop("rank").union(candidates), k))
    return top_k


def _search(
    vectors: DataFrame,
    n_rows: int,
    queries: DataFrame,
    k: int,
    search: ForestSearchConfig,
) -> DataFrame:
    """Index and search vectors of the same dimension."""
    forest, n_leaves = _fit(vectors, n_rows, k, search)
    broadcast_forest = broadcast_value(vectors.sparkSession, forest)
    depth = forest.depth
    cell_bits = min(
        max(search.cell_rows // (2 * search.leaf_rows), 1).bit_length() - 1, depth
    )

    def assign_leaves(embeddings: pa.Array) -> Iterator[pa.Array]:
        leaves = broadcast_forest.value.leaves(as_matrix(embeddings))
        yield list_array(np.arange(len(leaves) + 1) * leaves.shape[1], leaves.ravel())

    index = vectors.withColumn(
        "leaf", apply_batch_udf(col("embedding"), assign_leaves, "array<bigint>")
    )
    index = materialize(index).withColumn("leaf", explode("leaf"))
    results = []
    # Retry queries with fewer than k neighbours on more leaves, until all leaves are searched.
    while True:
        routed_queries = _route_queries(queries, broadcast_forest, n_leaves, cell_bits)
        top_k = _search_leaves(index, routed_queries, depth, cell_bits, k, search)
        completed_ids = top_k.where(col("rank") == k).select("query_id")
        queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if n_leaves >= search.n_trees << depth or queries.isEmpty():
            return reduce(DataFrame.union, results, top_k)
        results.append(top_k.join(completed_ids, "query_id", "left_semi"))
        n_leaves *= 8


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Find each query's approximate ``k`` nearest vectors of equal dimension and different id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in
    double precision. Ties are broken by ascending id, and a query with fewer than ``k`` candidates
    returns all of them.

    A row is dropped if its id or vector is null, or if the vector is zero or has a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is kept. The
    result is empty if there are no valid rows.
    """
    # Among identical vectors, only the first k + 1 can appear in a result.
    corpus = top_per_group(
        _clean_vectors(vectors), ["embedding"], ["vec_id"], k + 1, "copy"
    ).drop("copy")
    corpus, queries, dim_col = (
        materialize(corpus),
        materialize(_clean_vectors(queries)),
        size("embedding"),
    )
    query_dims = queries.select(dim_col.alias("length")).distinct()
    dim_counts = (
        corpus.groupBy(dim_col.alias("length"))
        .count()
        .join(query_dims, "length")
        .collect()
    )
    results = (
        _search(
            corpus.where(dim_col == dim),
            n_rows,
            queries.where(dim_col == dim),
            k,
            search,
        )
        for dim, n_rows in dim_counts
    )
    empty_df = create_empty_df(vectors.sparkSession, f"{_CANDIDATE_SCHEMA}, rank int")
    return reduce(DataFrame.union, results, empty_df).select(
        "query_id", "rank", "vec_id", "score"
    )
