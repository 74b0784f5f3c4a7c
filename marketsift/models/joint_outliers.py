"""Per-symbol multivariate outlier detection on return, volume and price range."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketsift.functions import alias_columns
from marketsift.functions.linear import covariances, dot, solve_ridge
from marketsift.functions.numeric import meets_threshold

SCORED_DAYS = 20
MIN_TRAINING_BARS = 30
OUTLIER_DISTANCE = 4.0

# Keeps the covariance matrix invertible when a feature has zero variance.
_RIDGE = 1e-6


def joint_outliers(signals: DataFrame, trading_days: list[dt.date]) -> DataFrame:
    """Compute the Mahalanobis ``distance`` of each recent bar from its symbol's earlier bars.

    A single aggregation fits each symbol's model and collects the few bars to score.
    """
    high = col("high")
    low = col("low")
    close = col("close")
    features = {
        "move": col("ret_1d"),
        "activity": log1p("rvol_60"),
        "range": try_divide(high - low, close),
    }
    is_valid = (
        isnotnull("ret_1d")
        & (col("rvol_60") >= 0)
        & (high > 0)
        & (low > 0)
        & (close > 0)
    )
    vector = when(is_valid, struct(*alias_columns(features)))
    is_recent = col("run_date").isin(trading_days[-SCORED_DAYS:])
    bars = signals.select(
        "symbol",
        when(~is_recent, vector).alias("training"),
        when(is_recent, struct("run_date", vector.alias("vector"))).alias("recent"),
    )
    symbol_stats = (
        bars.select("symbol", "training.*", "recent")
        .groupBy("symbol")
        .agg(
            count("move").alias("n_train"),
            *(avg(name).alias(name) for name in features),
            *covariances(list(features)),
            collect_list("recent").alias("recent"),
        )
    )

    deviations = {
        f"offset_{name}": col(f"vector.{name}") - col(name) for name in features
    }
    scaled_cols = [f"scaled_{name}" for name in features]
    recent_bars = symbol_stats.select("*", inline("recent")).withColumns(deviations)
    distance = when(
        col("n_train") >= MIN_TRAINING_BARS,
        sqrt(F.abs(dot(list(deviations), scaled_cols))),
    )
    return (
        solve_ridge(
            recent_bars, list(features), lit(_RIDGE), list(deviations), scaled_cols
        )
        .select("symbol", "run_date", "n_train", distance.alias("distance"))
        .withColumn("is_outlier", meets_threshold("distance", OUTLIER_DISTANCE))
    )
