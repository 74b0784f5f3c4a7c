"""Cluster symbols by return profile, as an alternative to the vendor's sectors."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zip_with

from marketsift.functions.linear import array_sum
from marketsift.models.kmeans import fit_kmeans
from marketsift.operators.universe import with_sectors
from marketsift.sources.scratch import materialize

_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.001


def symbol_clusters(profiles: DataFrame, universe: DataFrame) -> DataFrame:
    """Cluster the profiles with k-means, with k set to the number of sectors among their symbols.

    Each cluster is labelled with its smallest symbol. ``sq_distance`` is measured to its centroid.
    """
    symbols = materialize(with_sectors(profiles, universe)).withColumn(
        "features", array_to_vector("profile")
    )
    n_symbols, k = symbols.agg(count("*"), count_distinct("sector")).first()
    if k > 1:
        model = fit_kmeans(
            symbols, n_symbols, k, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
        )
        assignments = model.transform(symbols)
    else:
        assignments = symbols.withColumn("cluster", lit(0))

    clusters = assignments.groupBy("cluster").agg(
        F.min("symbol").alias("cluster_symbol"),
        count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
    )
    sq_distance = array_sum(
        zip_with("profile", "centre", lambda x, mean: (x - mean) * (x - mean))
    )
    return assignments.join(materialize(clusters), "cluster").select(
        "symbol",
        "sector",
        "cluster_symbol",
        "cluster_size",
        sq_distance.alias("sq_distance"),
    )
