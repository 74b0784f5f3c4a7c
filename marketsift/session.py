"""SparkSession factory with configuration tuned for the marketsift jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A daily run generates more classes than the default codegen cache holds and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # At our date partition counts, listing files and gathering stats is faster without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.hive.gatherFastStats": "false",
    # Recording a Python call site per column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Query results do not depend on this configuration."""
    builder = SparkSession.builder.appName("marketsift").config(
        map={**_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
