"""Rolling features used as baselines for detecting anomalous bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, lag
from pyspark.sql.window import WindowSpec

from marketsift.functions.numeric import simple_return
from marketsift.operators import trailing
from marketsift.operators.trailing import Statistic
from marketsift.settings import DEFAULTS, Settings

FAST_AVERAGE_BARS = 50
SLOW_AVERAGE_BARS = 200

# The _d2 suffix denotes a value from the previous bar.
PREVIOUS_BAR_COLUMNS = {"close_d2": "close", "volume_d2": "volume"}
FEATURE_COLUMNS = (
    "close_d2",
    "volume_d2",
    "sma_50",
    "sma_200",
    "close_60d_mean",
    "close_60d_std",
    "vol_60d_median",
    "high_252d_max",
    "low_252d_min",
)


def symbol_window(order_col: str = "date") -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``order_col`` ascending."""
    return Window.partitionBy("symbol").orderBy(order_col)


def lag_by_symbol(column: str) -> Column:
    """Return the column's value from the symbol's previous bar."""
    return lag(column).over(symbol_window())


def moving_averages() -> dict[str, Statistic]:
    """Define the fast and slow SMAs of the close, plus the slow SMA lagged by one bar."""
    return {
        "sma_50": trailing.mean("close", trailing.last(FAST_AVERAGE_BARS)),
        "sma_200": trailing.mean("close", trailing.last(SLOW_AVERAGE_BARS)),
        "sma_200_d2": trailing.mean("close", trailing.before(SLOW_AVERAGE_BARS)),
    }


def baseline_statistics(settings: Settings) -> dict[str, Statistic]:
    """Define the statistics with configurable lookbacks. Column names reflect the defaults."""
    close_span = trailing.lookback_span(settings.ret_lookback_days)
    volume_span = trailing.lookback_span(settings.vol_lookback_days)
    high_low_span = trailing.lookback_span(settings.price_lookback_days)
    return {
        "close_60d_mean": trailing.mean("close", close_span),
        "close_60d_std": trailing.deviation("close", close_span),
        "vol_60d_median": trailing.median("volume", volume_span),
        "high_252d_max": trailing.maximum("high", high_low_span),
        "low_252d_min": trailing.minimum("low", high_low_span),
    }


def feature_statistics(settings: Settings) -> dict[str, Statistic]:
    """Return all statistics required by the anomaly score."""
    return moving_averages() | baseline_statistics(settings)


def rolling_features(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the rolling feature columns to every bar."""
    return trailing.with_trailing_stats(
        bars, feature_statistics(settings), PREVIOUS_BAR_COLUMNS
    )


def max_lookback_bars(settings: Settings = DEFAULTS) -> int:
    """Return the longest feature lookback, in bars."""
    return max(
        statistic.span.oldest for statistic in feature_statistics(settings).values()
    )


def filter_bars_with_lookback(
    bars: DataFrame, start_date_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep each symbol's bars from ``start_date_col`` onward, plus the lookback they require.

    The lookback is counted in bars, so features from the start date onward match those computed
    over the full history.
    """
    max_lookback = max_lookback_bars(settings)
    desc_window = Window.partitionBy("symbol").orderBy(desc("date"))
    lookback_offset = count_if(col("date") < col(start_date_col)).over(desc_window)
    return (
        bars.withColumn("_back", lookback_offset)
        .where(col("_back") <= max_lookback)
        .drop("_back")
    )


def last_bar_features(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the ``rolling_features`` row for each symbol's last bar only."""
    return trailing.trailing_stats_at_last_bar(
        bars, feature_statistics(settings), PREVIOUS_BAR_COLUMNS
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``run_date`` and ``ret_1d`` for callers that need no other signals."""
    ret_1d = simple_return("close", lag_by_symbol("close"))
    return bars.select("symbol", col("date").alias("run_date"), ret_1d.alias("ret_1d"))
