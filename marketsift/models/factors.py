"""A statistical factor model of recent returns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, least, lit, zip_with

from marketsift.functions import alias_columns
from marketsift.functions.linear import array_sum
from marketsift.kernels import matrices
from marketsift.models.profiles import PROFILE_DAYS


def fit_factors(profiles: DataFrame, n_factors: int) -> np.ndarray:
    """Return the leading right singular vectors of the profile matrix, one per row.

    These are the eigenvectors of its Gram matrix, which is summed across tasks and has one row and
    column per day.
    """
    partial_sums = profiles.select("profile").mapInArrow(
        matrices.gram_cells, "row int, column int, value double"
    )
    gram_entries = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    if gram_entries.empty:
        return np.zeros((n_factors, PROFILE_DAYS))
    _, eigenvectors = np.linalg.eigh(
        gram_entries.pivot(index="row", columns="column", values="value").to_numpy()
    )
    return eigenvectors.T[::-1][:n_factors]


def _explained_variance_share(factor: np.ndarray) -> Column:
    loading = array_sum(zip_with("profile", lit(factor), lambda x, y: x * y))
    return least(F.pow(loading, 2), lit(1.0))


def factor_shares(profiles: DataFrame, n_factors: int = 3) -> DataFrame:
    """Return each symbol's explained variance share per factor and its residual ``own_share``."""
    factors = enumerate(fit_factors(profiles, n_factors), start=1)
    shares = {
        f"share_{number}": _explained_variance_share(factor)
        for number, factor in factors
    }
    residual_share = greatest(1 - array_sum(array(*shares)), lit(0.0))
    return profiles.select("symbol", *alias_columns(shares)).withColumn(
        "own_share", residual_share
    )
