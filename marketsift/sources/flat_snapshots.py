"""Snapshots in the legacy flat layout: one ``ingestion_date=<day>.parquet`` per day."""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from marketsift.errors import NoDataError
from marketsift.functions.numeric import finite
from marketsift.sources import files
from marketsift.sources.schemas import BRONZE_PRICES

NAME_PATTERN = "ingestion_date=????-??-??.parquet"


def _cast_to_declared_type(field: StructField) -> Column:
    value = col(field.name).try_cast(field.dataType)
    return (finite(value) if field.dataType == DoubleType() else value).alias(
        field.name
    )


def as_bronze_prices(snapshot: DataFrame) -> DataFrame:
    """Cast a flat price snapshot to the bronze schema, replacing non-finite values with null."""
    return snapshot.select(
        *map(_cast_to_declared_type, StructType.fromDDL(BRONZE_PRICES))
    )


def read_flat_snapshots(
    spark: SparkSession, folder: str, conform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read and union all flat snapshots, using ``conform`` to give them a common schema.

    The legacy writer inferred types per day, and a single scan cannot read a column that is an
    integer in one file and a double in another. Each distinct schema therefore gets its own scan.
    """
    paths_by_schema = defaultdict(list)
    for path in files.glob(spark, folder, NAME_PATTERN):
        paths_by_schema[spark.read.parquet(path).schema].append(path)
    if not paths_by_schema:
        raise NoDataError(f"nothing in {folder} is named like {NAME_PATTERN}")
    dfs = (
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    )
    return reduce(DataFrame.unionByName, map(conform, dfs))
