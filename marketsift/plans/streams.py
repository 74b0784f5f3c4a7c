"""Streaming queries that process all available input and return the output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake
from marketsift.streaming import fetch_health, news, news_windows, prices, universe
from marketsift.streaming.feed import StreamContext


def _run_available_now(
    start: Callable[[StreamContext], StreamingQuery],
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
) -> Lake:
    lake = Lake.temporary(spark)
    start(StreamContext(Inputs(spark, folder), lake, settings)).awaitTermination()
    return lake


def stream_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of price responses and return the status per member and day."""
    return prices.price_ingest_status(
        _run_available_now(prices.start_price_ingest, spark, folder)
    )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of snapshot rows into the daily price table."""
    return prices.merged_prices(
        _run_available_now(prices.start_price_upserts, spark, folder)
    )


def stream_signal_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Raise, revise and withdraw anomaly alerts as bars stream in."""
    return prices.alerts(
        _run_available_now(prices.start_alerts, spark, folder, settings)
    )


def stream_universe_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the symbol table and current membership from a stream of snapshot rows."""
    return universe.universe_state(
        _run_available_now(universe.start_universe_state, spark, folder)
    )


def stream_news_skew(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each symbol's sentiment skew and headlines as responses arrive."""
    return news.news_skew(
        _run_available_now(news.start_news_skew, spark, folder, settings)
    )


def stream_new_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate stories across fetches, emitting each once per symbol."""
    return news.read_new_stories(
        _run_available_now(news.start_new_stories, spark, folder)
    )


def stream_earnings_news(spark: SparkSession, folder: str) -> DataFrame:
    """Join the earnings and article streams within a time window around each announcement."""
    return news.earnings_news(
        _run_available_now(news.start_earnings_news, spark, folder)
    )


def stream_sentiment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Track each symbol's news counts and sentiment skew over sliding three-day windows."""
    return news_windows.sentiment_windows(
        _run_available_now(news_windows.start_sentiment_windows, spark, folder)
    )


def stream_news_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of articles for each symbol."""
    return news_windows.news_bursts(
        _run_available_now(news_windows.start_news_bursts, spark, folder)
    )


def stream_fetch_health(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monitor vendor API calls, failures and rate limit usage per minute."""
    lake = _run_available_now(fetch_health.start_fetch_health, spark, folder, settings)
    return fetch_health.fetch_health(lake)
