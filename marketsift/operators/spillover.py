"""Propagation of a day's anomaly scores over the graph of co-mentioned symbols.

Exposures are computed by Chebyshev iteration (Golub and Varga, 1961), which extrapolates from the
last two estimates and needs about a third of the shuffles of plain fixed-point iteration. Each step
is one join and one aggregation. The state is materialized every few steps, so only those steps are
recomputed if an executor is lost.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from marketsift.operators.components import symmetrize_edges
from marketsift.operators.signals import SCORE
from marketsift.operators.skew import (
    ROWS_PER_SHARD,
    explode_shards,
    hash_shard,
    shard_count,
    with_key_aggregates,
)
from marketsift.sources.scratch import materialize

DAMPING = 0.85

_STEPS_PER_PASS = 8
_FLOAT_TOLERANCE = 1e-13


def _build_sharded_edges(links: DataFrame, rows_per_shard: int) -> DataFrame:
    """Build the outgoing edges of each linked symbol, sharding those of high-degree symbols.

    Each symbol also gets a zero-weight self-loop that carries its own state. This lets a step read
    the state only once, so several steps can be chained into one query plan.
    """
    edges = links.select("symbol", "own_score", "neighbour", "n_shared")
    loops = edges.withColumns(
        {"neighbour": col("symbol"), "n_shared": lit(0)}
    ).distinct()
    all_edges = with_key_aggregates(
        edges.union(loops), "symbol", "neighbour", n_routes=count("*")
    )
    return all_edges.withColumn(
        "shard", hash_shard("neighbour", shard_count("n_routes", rows_per_shard))
    )


def _make_propagation_step(
    edges: DataFrame, damping: float, rows_per_shard: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that sends each ``estimate`` along the edges and returns the next state."""
    is_self_loop = col("symbol") == col("neighbour")
    state_columns = ("own_score", "n_routes", "estimate", "last_estimate", "boost")
    aggregates = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in state_columns
    ]
    aggregates.append(
        (F.sum(col("n_shared") * col("estimate")) / F.sum("n_shared")).alias("nearby")
    )

    exposure = (1 - damping) * col("own_score") + damping * col("nearby")
    # The extrapolation weight (omega) is a state column, so all steps reuse the same generated code.
    omega = col("boost")
    next_omega = 1 / (1 - damping**2 * when(omega == 1, 2).otherwise(omega) / 4)
    next_state = [
        col("neighbour").alias("symbol"),
        "own_score",
        "n_routes",
        exposure.alias("exposure"),
        (omega * exposure + (1 - omega) * col("last_estimate")).alias("estimate"),
        col("estimate").alias("last_estimate"),
        next_omega.alias("boost"),
    ]
    shards = explode_shards(shard_count("n_routes", rows_per_shard))

    def step(state: DataFrame) -> DataFrame:
        messages = state.withColumn("shard", shards).join(edges, ["symbol", "shard"])
        return messages.groupBy("neighbour").agg(*aggregates).select(next_state)

    return step


def _propagate_scores(
    links: DataFrame, damping: float, tolerance: float, rows_per_shard: int
) -> DataFrame:
    edges = materialize(_build_sharded_edges(links, rows_per_shard))
    state = (
        edges.where(col("symbol") == col("neighbour"))
        .select("symbol", "own_score", "n_routes", lit(1.0).alias("boost"))
        .withColumns(dict.fromkeys(["estimate", "last_estimate"], col("own_score")))
    )
    step = _make_propagation_step(
        edges.drop("own_score", "n_routes"), damping, rows_per_shard
    )
    # The update is a contraction, so its last change bounds the distance to the fixed point.
    error_bound = (
        F.abs(col("exposure") - col("last_estimate")) * damping / (1 - damping)
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            state = step(state)
        state = materialize(state)
        if state.where(
            error_bound > tolerance + _FLOAT_TOLERANCE * F.abs("exposure")
        ).isEmpty():
            return state.select(
                "symbol",
                "own_score",
                (col("n_routes") - 1).alias("n_neighbours"),
                "exposure",
            )


def spillover(
    signals: DataFrame,
    pairs: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-6,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Propagate a day's scores over news co-mentions, to within ``tolerance`` of the fixed point.

    A linked symbol's ``exposure`` is ``damping`` times the weighted mean exposure of its
    neighbours, plus ``1 - damping`` times its own score. Isolated symbols keep their own score.
    """
    if not 0 <= damping < 1:
        raise ValueError("there is a fixed point only for a damping from 0 to below 1")
    scores = signals.select("symbol", col(SCORE).alias("own_score"))
    links = materialize(
        symmetrize_edges(pairs, "symbol_a", "symbol_b", "n_shared")
        .withColumnRenamed("node", "symbol")
        .join(scores, "symbol", "left")
        .fillna({"own_score": 0.0})
    )
    isolated = scores.join(links.select("symbol").distinct(), "symbol", "left_anti")
    return _propagate_scores(links, damping, tolerance, rows_per_shard).unionByName(
        isolated.withColumns({"n_neighbours": lit(0), "exposure": col("own_score")})
    )
