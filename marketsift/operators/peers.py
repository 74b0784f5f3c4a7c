"""Peer selection for screened symbols based on return correlation."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull

from marketsift.functions.numeric import correlation, rounded
from marketsift.operators.calendars import with_day_index
from marketsift.operators.ranking import top_per_group
from marketsift.operators.screen import screen
from marketsift.operators.signals import SCORE, SIGNAL_KEY
from marketsift.sources.scratch import materialize

CORRELATION_DAYS = 60
MIN_COMMON_DAYS = 30


def find_correlated_peers(
    signals: DataFrame, trading_days: list[dt.date], screen_size: int, n_peers: int = 5
) -> DataFrame:
    """Find the most correlated peers of each symbol on the last day's screen.

    Each peer includes its return and score for that day; correlations use the preceding days.
    The screened symbols' returns, at most ``screen_size * CORRELATION_DAYS`` rows, are broadcast,
    so the cost is linear in the number of symbols and each correlation is computed entirely
    within the peer's partition.
    """
    days = trading_days[-CORRELATION_DAYS - 1 :]
    indexed_signals = materialize(
        with_day_index(
            signals.select(*SIGNAL_KEY, "ret_1d", SCORE, "passed"), "run_date", days
        )
    )
    is_last_day = col("day_no") == len(days) - 1
    latest_signals = indexed_signals.where(is_last_day)
    prior_returns = (
        indexed_signals.where(~is_last_day).select(*SIGNAL_KEY, "ret_1d").dropna()
    )

    screened_returns = prior_returns.join(
        broadcast(screen(latest_signals, screen_size).select("symbol")), "symbol"
    )
    peer_returns = prior_returns.select(
        "run_date",
        col("symbol").alias("peer_symbol"),
        col("ret_1d").alias("peer_return"),
    )
    correlations = (
        peer_returns.repartition("peer_symbol")
        .join(broadcast(screened_returns), "run_date")
        .where(col("symbol") != col("peer_symbol"))
        .groupBy("symbol", "peer_symbol")
        .agg(
            count("*").cast("int").alias("n_common"),
            correlation("ret_1d", "peer_return").alias("correlation"),
        )
        .where((col("n_common") >= MIN_COMMON_DAYS) & isnotnull("correlation"))
    )
    peers = top_per_group(
        correlations,
        ["symbol"],
        [rounded("correlation").desc(), "peer_symbol"],
        n_peers,
        "peer_rank",
    )
    peer_signals = latest_signals.select("symbol", "ret_1d", SCORE).toDF(
        "peer_symbol", "peer_ret_1d", "peer_score"
    )
    return peers.join(peer_signals, "peer_symbol", "left").select(
        "symbol",
        "peer_symbol",
        "peer_rank",
        "n_common",
        "correlation",
        "peer_ret_1d",
        "peer_score",
    )
