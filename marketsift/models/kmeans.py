"""Deterministic k-means whose centroids do not depend on input partitioning."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from marketsift.models import SEED

_ROWS_PER_TASK = 20_000


def fit_kmeans(vectors: DataFrame, n_symbols: int, k: int, **options) -> KMeansModel:
    """Fit up to ``k`` centroids to the symbols' ``features``.

    Initialization samples per partition, so rows are first repartitioned and sorted by symbol.
    """
    n_partitions = math.ceil(n_symbols / _ROWS_PER_TASK)
    repartitioned = vectors.repartition(n_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    return KMeans(k=k, seed=SEED, predictionCol="cluster", **options).fit(repartitioned)
