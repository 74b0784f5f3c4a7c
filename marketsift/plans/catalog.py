"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketsift.plans import (
    indicators,
    lake,
    models,
    news,
    reports,
    signals,
    streams,
    studies,
)
from marketsift.settings import Settings

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (lake, signals, reports, news, indicators, studies, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    """Run a query by name, passing ``settings`` if its signature accepts them."""
    query = QUERIES[name]
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    return query(spark, folder, **kwargs)
