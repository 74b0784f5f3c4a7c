"""Tests for approximate nearest neighbour search, using brute force as the reference."""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from marketsift.llm import queries
from marketsift.llm.kernels.forests import RandomProjectionForest
from marketsift.llm.neighbours import ForestSearchConfig, nearest_neighbours
from tests.builders import collect_sorted
from tests.llm.corpus import with_clashing_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def clustered(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(40, 32))[rng.integers(0, 40, n_rows)]
    return centres + 0.3 * rng.normal(size=(n_rows, 32)) + 5


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and distances, and return recall@10."""
    rows, n_hits = collect_sorted(neighbours_df), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = zip(*rows[10 * i : 10 * i + 10], strict=True)
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        distances[query_id] = math.inf
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        n_hits += len(set(ids) & set(distances.argsort(stable=True)[:10]))
    return n_hits / len(rows)


def test_recall_on_sample_embeddings(spark, sample_folder):
    rows = collect_sorted(
        queries.read_table(spark, sample_folder, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    neighbours_df = queries.nearest_vectors(spark, sample_folder)
    assert compute_recall(neighbours_df, vectors, range(0, len(rows), 100)) >= 0.9


@pytest.mark.parametrize("kind", ["noise", "clusters and copies"])
def test_recall_with_many_cells_query_blocks_and_duplicates(spark, kind):
    if kind == "noise":
        vectors = np.random.default_rng(13).normal(size=(4_000, 32)).astype(np.float32)
    else:
        vectors = clustered(4_000).astype(np.float32)
        vectors[::3] = vectors[0]
        vectors[1::3] = vectors[1] + 0.001 * vectors[1::3]
    df = make_embeddings_df(spark, enumerate(vectors))
    config = ForestSearchConfig(leaf_rows=8, cell_rows=200, queries_per_task=30)
    neighbours_df = nearest_neighbours(df, df.where("vec_id % 20 = 0"), search=config)
    assert compute_recall(neighbours_df, vectors, range(0, 4_000, 20)) >= 0.9


def compute_rerank_fraction(vectors: np.ndarray) -> float:
    """Return mean candidates per query (duplicates included) over row count, at default recall."""
    config = ForestSearchConfig()
    depth = (len(vectors) // config.leaf_rows).bit_length() - 1
    forest = RandomProjectionForest.fit(
        vectors[: config.sample_rows], config.n_trees, depth
    )
    distance_scores = (vectors**2).sum(axis=1) - 2 * vectors[:64] @ vectors.T
    ground_truth = [
        (vectors[i], vectors[row.argsort()[1:11]])
        for i, row in enumerate(distance_scores)
    ]
    n_leaves = forest.leaves_needed(ground_truth, config.recall)
    leaf_sizes = np.bincount(
        forest.leaves(vectors).ravel(), minlength=config.n_trees << depth
    )
    probed_leaves = [
        list(islice(forest.best_leaves(query), n_leaves)) for query, _ in ground_truth
    ]
    return leaf_sizes[probed_leaves].sum(axis=1).mean() / len(vectors)


def test_rerank_fraction_is_low_for_clustered_vectors():
    assert compute_rerank_fraction(clustered(4_096)) < 1 / 5


def test_rerank_fraction_decreases_with_table_size_for_random_vectors():
    noise = np.random.default_rng(14).normal(size=(64_000, 32))
    small, medium, large = (
        compute_rerank_fraction(noise[:n_rows]) for n_rows in (1_000, 8_000, 64_000)
    )
    assert large < 0.7 * medium < 0.5 * small


def test_best_leaves_yields_each_leaf_once_starting_with_query_leaves():
    vectors = clustered(500)
    forest = RandomProjectionForest.fit(vectors[:100], n_trees=3, depth=5)
    ranked_leaves = list(forest.best_leaves(vectors[200]))
    assigned_leaves = forest.leaves(vectors)
    assert ranked_leaves[:3] == assigned_leaves[200].tolist()
    assert sorted(ranked_leaves) == list(range(3 * 2**5))
    assert len({tuple(sides) for sides in (assigned_leaves >> 4 & 1).T}) == 3


def test_probes_more_leaves_when_candidates_are_insufficient(spark):
    df = make_embeddings_df(spark, enumerate(clustered(40).astype(np.float32)))
    config = ForestSearchConfig(recall=0, n_trees=1, leaf_rows=2, min_leaves=4)
    neighbours_df = nearest_neighbours(df, df, search=config)
    assert collect_sorted(neighbours_df, "query_id", "rank") == [
        (n, r) for n in range(40) for r in range(1, 11)
    ]


def test_only_matches_vectors_of_same_dimension(spark):
    df = make_embeddings_df(spark, [(1, [1.0]), (2, [4.0]), (3, [1, 1]), (4, [4, 5])])
    assert collect_sorted(
        nearest_neighbours(df, df, search=ForestSearchConfig(n_trees=1))
    ) == [
        (1, 1, 2, 3.0),
        (2, 1, 1, 3.0),
        (3, 1, 4, 5.0),
        (4, 1, 3, 5.0),
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (3, [1, 0]),
        (2, [1, 2]),
        (1, [1, 1]),
        (1, [1, 1]),
        (1, [9, 9]),
        (None, [1, 1]),
    ]
    df = make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    assert collect_sorted(nearest_neighbours(df, df.where("vec_id != 2"))) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 2.0),
    ]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        collect_sorted(nearest_neighbours(single_row_df.limit(0), single_row_df)) == []
    )
    assert (
        collect_sorted(nearest_neighbours(single_row_df, single_row_df.limit(0))) == []
    )
    assert collect_sorted(nearest_neighbours(single_row_df, single_row_df)) == []
