"""Per-symbol indicators that supplement the anomaly score, computed without look-ahead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, sqrt, try_divide, when

from marketsift.functions.numeric import meets_threshold, simple_return, zscore
from marketsift.kernels.histories import CLIPPED_SCHEMA, clip_histories
from marketsift.operators import trailing
from marketsift.operators.features import baseline_statistics, lag_by_symbol
from marketsift.settings import DEFAULTS, Settings

ATR_BARS = 14
VARIANCE_DECAY = 0.94

# Avoid dividing by floating-point noise: nominally equal returns differ by about 1e-16.
_MIN_RETURN_STDDEV = 1e-12


def return_zscores(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute trailing return z-scores; ``disagrees`` marks conflicts with the price-based flag."""
    span = trailing.lookback_span(settings.ret_lookback_days)
    statistics = {
        name: baseline_statistics(settings)[name]
        for name in ("close_60d_mean", "close_60d_std")
    }
    statistics |= {
        "ret_mean": trailing.mean("ret_1d", span),
        "ret_std": trailing.deviation("ret_1d", span),
    }
    returns = bars.select(
        "symbol",
        "date",
        "close",
        simple_return("close", lag_by_symbol("close")).alias("ret_1d"),
    )

    ret_z = when(
        col("ret_std") >= _MIN_RETURN_STDDEV, zscore("ret_1d", "ret_mean", "ret_std")
    )
    return_flag = meets_threshold(F.abs(ret_z), settings.min_abs_ret_z)
    price_flag = meets_threshold(
        F.abs(zscore("close", "close_60d_mean", "close_60d_std")),
        settings.min_abs_ret_z,
    )
    return trailing.with_trailing_stats(returns, statistics).select(
        "symbol",
        col("date").alias("run_date"),
        "ret_1d",
        "ret_mean",
        "ret_std",
        ret_z.alias("ret_z"),
        return_flag.alias("flag_return_move"),
        (return_flag != price_flag).alias("disagrees"),
    )


def opening_gaps(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find bars that open at least ``min_gap_atr`` average true ranges from the previous close."""
    high = col("high")
    low = col("low")
    prev_close = lag_by_symbol("close")
    true_range = when(
        (high + low + prev_close).isNotNull(),
        greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
    )
    ranges = bars.select(
        "symbol",
        "date",
        (col("open") - prev_close).alias("gap"),
        true_range.alias("true_range"),
    )
    return (
        trailing.with_trailing_stats(
            ranges, {"atr": trailing.mean("true_range", trailing.before(ATR_BARS))}
        )
        .drop("true_range")
        .withColumn("gap_atr", try_divide("gap", "atr"))
        .where(meets_threshold(F.abs("gap_atr"), settings.min_gap_atr))
        .withColumn("direction", when(col("gap") > 0, "up").otherwise("down"))
    )


def volume_spikes(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find bars whose trailing volume z-score is at least ``min_vol_spike_z``."""
    span = trailing.lookback_span(settings.vol_lookback_days)
    statistics = {
        "vol_mean": trailing.mean("volume", span),
        "vol_std": trailing.deviation("volume", span),
    }
    return (
        trailing.with_trailing_stats(
            bars.select("symbol", "date", "volume"), statistics
        )
        .withColumn("vol_z", zscore("volume", "vol_mean", "vol_std"))
        .where(meets_threshold("vol_z", settings.min_vol_spike_z))
    )


def volatility_shocks(returns: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Scale each return by the EWMA volatility of all prior returns and flag shocks."""
    squared_returns = returns.withColumn("square", col("ret_1d") * col("ret_1d"))
    statistics = {"variance": trailing.ewma("square", VARIANCE_DECAY)}
    return (
        trailing.with_trailing_stats(squared_returns, statistics, order="run_date")
        .select(
            "symbol", "run_date", "ret_1d", sqrt("variance").alias("prior_volatility")
        )
        .withColumn("shock", try_divide("ret_1d", "prior_volatility"))
        .withColumn(
            "flag_shock", meets_threshold(F.abs("shock"), settings.min_abs_ret_z)
        )
    )


def clipped_baselines(returns: DataFrame) -> DataFrame:
    """Estimate each symbol's baseline return and volatility by iterative three-sigma clipping.

    The iteration count varies by symbol, so the loop runs within the symbol's partition rather
    than as one Spark job per iteration. Python worker memory is bounded by one Arrow batch plus
    the remaining returns of one symbol.
    """
    return (
        returns.where(isnotnull("ret_1d"))
        .repartition("symbol")
        .sortWithinPartitions("symbol")
        .select("symbol", col("ret_1d").alias("bar"))
        .mapInArrow(clip_histories, CLIPPED_SCHEMA)
    )
