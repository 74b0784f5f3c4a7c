"""Queries for additional per-symbol and cross-sectional indicators."""

from pyspark.sql import DataFrame, SparkSession

from marketsift.market import Market
from marketsift.operators import adjustments, cross_section, episodes, indicators, peers
from marketsift.operators.bars import conform_prices
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs


def return_zscore(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing return z-scores and flag disagreements with the price-based z-score."""
    market = Market.from_folder(spark, folder, settings)
    return indicators.return_zscores(market.bars(), settings)


def gap_atr_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect opening gaps that are large relative to the symbol's average true range (ATR)."""
    market = Market.from_folder(spark, folder, settings)
    return indicators.opening_gaps(market.bars(), settings)


def volume_spike_zscore(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect daily volume spikes by z-score."""
    market = Market.from_folder(spark, folder, settings)
    return indicators.volume_spikes(market.bars(), settings)


def ewma_volatility_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each return against the EWMA volatility of the symbol's full history."""
    market = Market.from_folder(spark, folder, settings)
    return indicators.volatility_shocks(market.returns(), settings)


def clipped_return_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's baseline return and volatility after clipping outliers."""
    return indicators.clipped_baselines(Market.from_folder(spark, folder).returns())


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return 50/200-bar moving average crossovers and the duration of each trend."""
    return episodes.average_crossovers(Market.from_folder(spark, folder).bars())


def anomaly_streaks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive anomalous bars into streaks."""
    return episodes.anomaly_streaks(
        Market.from_folder(spark, folder, settings).signals()
    )


def adjustment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect splits and reverse splits for all symbols with price data."""
    return adjustments.detect_split_events(
        conform_prices(Inputs(spark, folder).read("bronze_prices"))
    )


def adjusted_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return false positives and false negatives caused by using unadjusted prices."""
    market = Market.from_folder(spark, folder, settings)
    return adjustments.adjustment_errors(market.bars(), settings)


def relative_strength_ranks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank symbols by 60-bar return within each trading day."""
    market = Market.from_folder(spark, folder, settings)
    return cross_section.relative_strength(market.bars(), settings)


def market_breadth(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily market breadth metrics."""
    return cross_section.market_breadth(
        Market.from_folder(spark, folder, settings).signals()
    )


def sector_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up daily anomalies by sub-sector, sector and market."""
    market = Market.from_folder(spark, folder, settings)
    return cross_section.sector_rollup(market.signals(), market.universe)


def sector_relative_moves(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each symbol's return into sector and idiosyncratic components."""
    market = Market.from_folder(spark, folder, settings)
    return cross_section.sector_relative_moves(
        market.returns(), market.universe, settings
    )


def screened_peers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each screened symbol's five most correlated peers and whether they also moved."""
    market = Market.from_folder(spark, folder, settings)
    run_date = market.resolve_run_date()
    days = [day for day in market.trading_days() if day < run_date] + [run_date]
    return peers.find_correlated_peers(market.signals(), days, settings.screen_size)
