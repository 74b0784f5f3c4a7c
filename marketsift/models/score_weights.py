"""Fit per-sector weights for the score's terms to predict the next absolute return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sqrt,
)

from marketsift.functions.linear import (
    covariance_column_name,
    covariances,
    dot,
    solve_ridge,
)
from marketsift.functions.numeric import simple_return
from marketsift.operators.features import symbol_window
from marketsift.operators.signals import compute_signals, score_terms
from marketsift.operators.universe import with_sectors
from marketsift.settings import DEFAULTS, Settings

MAX_MOVE_PERCENT = 20.0


def fit_score_weights(
    bars: DataFrame,
    universe: DataFrame,
    settings: Settings = DEFAULTS,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a per-sector ridge regression of the next absolute percent return on the score terms.

    The coefficients and error are derived from means and covariances, so a single aggregation
    covers all sectors, regardless of their size.
    """
    labelled_bars = bars.withColumn(
        "next_return", simple_return(lead("close").over(symbol_window()), "close")
    )
    terms = score_terms()
    examples = (
        with_sectors(compute_signals(labelled_bars, settings), universe)
        .where(isnotnull("next_return"))
        .withColumns(
            {**terms, "move": least(100 * F.abs("next_return"), lit(MAX_MOVE_PERCENT))}
        )
    )
    variables = [*terms, "move"]
    moments = examples.groupBy("sector").agg(
        count("*").alias("n_rows"),
        *(avg(name).alias(name) for name in variables),
        *covariances(variables),
    )

    weights = [f"weight_{name}" for name in terms]
    target_covs = [covariance_column_name(name, "move") for name in terms]
    ridge = penalty / col("n_rows")
    mean_squared_error = (
        col(covariance_column_name("move", "move"))
        - dot(weights, target_covs)
        - ridge * dot(weights, weights)
    )
    return solve_ridge(moments, list(terms), ridge, target_covs, weights).select(
        "sector",
        "n_rows",
        (col("move") - dot(weights, list(terms))).alias("intercept"),
        *weights,
        sqrt(greatest(mean_squared_error, lit(0.0))).alias("rmse"),
    )
