"""Per-minute vendor API metrics: call counts, errors and rate limit utilization."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from marketsift.functions.dates import utc_date
from marketsift.sources.lake import Lake
from marketsift.sources.tables import UpsertTable
from marketsift.streaming.feed import StreamContext

_CALL_KINDS = ("member", "price", "news")
_FETCH_HEALTH_SCHEMA = """
    minute_start timestamp, n_member_calls bigint, n_price_calls bigint, n_news_calls bigint,
    n_errors bigint, quota_share double
"""


def _get_fetch_health_table(lake: Lake) -> UpsertTable:
    partitioning = lake.by_period(utc_date("minute_start"))
    return lake.upsert_table(
        "live/fetch_health", _FETCH_HEALTH_SCHEMA, partitioning, "minute_start"
    )


def start_fetch_health(feed: StreamContext) -> StreamingQuery:
    """Aggregate member, price and news calls in one-minute tumbling windows on ``fetched_at``."""
    call_streams = (
        feed.inputs.stream(f"{kind}_payloads").select(
            lit(kind).alias("kind"), "fetched_at", "error"
        )
        for kind in _CALL_KINDS
    )
    windowed_df = (
        reduce(DataFrame.unionByName, call_streams)
        .groupBy(window("fetched_at", "1 minute"))
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_{kind}_calls")
                for kind in _CALL_KINDS
            ),
            count("error").alias("n_errors"),
            (count("*") / feed.settings.calls_per_minute).alias("quota_share"),
        )
    )
    metrics_df = windowed_df.withColumn("minute_start", col("window.start"))
    return feed.update(
        "fetch_health", metrics_df, _get_fetch_health_table(feed.lake).upsert
    )


def fetch_health(lake: Lake) -> DataFrame:
    """Read the metrics for every minute with at least one call."""
    return _get_fetch_health_table(lake).read()
