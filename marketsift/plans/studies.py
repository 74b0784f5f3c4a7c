"""Queries that backtest and calibrate the screen over the full history."""

from pyspark.sql import DataFrame, SparkSession

from marketsift.market import Market
from marketsift.operators import calibration, replay
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs


def point_in_time_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute signals as of each snapshot date and return them with their final scores."""
    inputs = Inputs(spark, folder)
    prices = inputs.read("bronze_prices")
    universe = inputs.read("bronze_universe")
    return replay.replay_signals(prices, universe, settings)


def member_only_screen(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild each day's screen using point-in-time index membership."""
    market = Market.from_folder(spark, folder, settings)
    snapshots = Inputs(spark, folder).read("bronze_universe")
    return replay.member_only_screen(market.signals(), snapshots, settings.screen_size)


def alert_cooldown(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select ten symbols per day, suppressing repeats within six trading days."""
    market = Market.from_folder(spark, folder, settings)
    return replay.featured_symbols(market.signals(), market.trading_days())


def threshold_sweep(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the screen at each candidate score threshold."""
    market = Market.from_folder(spark, folder, settings)
    return calibration.threshold_sweep(market.signals(), settings.screen_size)


def lookback_sweep(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare lookback settings by their flags and by their agreement with the default."""
    market = Market.from_folder(spark, folder, settings)
    return calibration.lookback_sweep(market.bars(), settings)


def forward_returns_by_flag(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise 1-, 5- and 20-bar forward returns by flag type."""
    market = Market.from_folder(spark, folder, settings)
    return calibration.forward_returns(market.bars(), settings)


def approx_score_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the quantiles of the score and its inputs per sector and month."""
    market = Market.from_folder(spark, folder, settings)
    return calibration.score_quantiles(market.signals(), market.universe)
