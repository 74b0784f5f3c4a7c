"""Queries for features, signals and the anomaly screen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketsift.jobs.alerts import AlertBook
from marketsift.jobs.catch_up import catch_up
from marketsift.jobs.ingest import import_snapshots, ingest_price_reruns
from marketsift.jobs.signals import backfill_signals, update_signals
from marketsift.market import Market
from marketsift.operators import calendars, features, reach, requests, screen, signals
from marketsift.operators.bars import BAR_KEY, detect_bar_changes, get_latest_bars
from marketsift.operators.signals import BRIEF_COLUMNS, SCORE, SIGNAL_KEY
from marketsift.operators.universe import conform_universe, filter_active_symbols
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake
from marketsift.sources.partitions import by_period
from marketsift.sources.scratch import materialize


def _load_previous_market(inputs: Inputs, settings: Settings) -> Market:
    prices = calendars.earlier_snapshots(inputs.read("bronze_prices"))
    return Market.from_snapshots(prices, inputs.read("bronze_universe"), settings)


def rolling_features(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add lagged values, moving averages, and rolling statistics, highs and lows to each bar."""
    bars = Market.from_folder(spark, folder).bars().drop("open", "adj_close")
    features_df = features.rolling_features(bars, settings)
    return features_df.select(*bars.columns, *features.FEATURE_COLUMNS)


def signal_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the metrics, flags and anomaly score for every symbol and date."""
    market = Market.from_folder(spark, folder, settings)
    return backfill_signals(market, Lake.temporary(spark).signals)


def signal_revisions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update stored signals with the latest snapshot and return the new and revised rows."""
    inputs = Inputs(spark, folder)
    table = Lake.temporary(spark).signals
    backfill_signals(_load_previous_market(inputs, settings), table)
    snapshot = calendars.newest_snapshot(inputs.read("bronze_prices"))
    return update_signals(Market.from_folder(spark, folder, settings), table, snapshot)


def alert_notices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the latest snapshot to stored alerts and return those raised, revised or withdrawn."""
    inputs = Inputs(spark, folder)
    alert_store = AlertBook.of(Lake.temporary(spark))
    universe = materialize(conform_universe(inputs.read("bronze_universe")))
    for select_batch in (calendars.earlier_snapshots, calendars.newest_snapshot):
        counts = alert_store.revise(
            select_batch(inputs.read("bronze_prices")), universe, settings
        )
        alert_store.counts.append(counts, select_batch.__name__)
    return alert_store.notices.read().where(col("batch_no") == 1).drop("batch_no")


def snapshot_reach(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bars per symbol and month, and flag the months affected by the latest snapshot."""
    inputs = Inputs(spark, folder)
    snapshots = inputs.read("bronze_prices")
    existing_bars = materialize(get_latest_bars(calendars.earlier_snapshots(snapshots)))
    changes = detect_bar_changes(existing_bars, calendars.newest_snapshot(snapshots))
    bars = existing_bars.select(*BAR_KEY).join(changes, list(BAR_KEY), "full")
    bars = filter_active_symbols(bars, conform_universe(inputs.read("bronze_universe")))
    bars_with_month = bars.withColumn("period", by_period("date", "month").value)
    counts = reach.bar_counts(bars_with_month, col("change_kind") != "confirmed")
    return reach.change_impact_report(
        materialize(counts), features.max_lookback_bars(settings)
    )


def signal_rerun_revisions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update stored signals after reruns overwrite snapshots and return the changed rows."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    import_snapshots(inputs, lake)
    catch_up(lake, settings)
    ingest_price_reruns(inputs, lake)
    return catch_up(lake, settings).revisions


def best_signal_dedup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate signals from before and after the latest snapshot, keeping the higher score."""
    metric_cols = ("z_ret_1d", "rvol_60", "event_flag_count", SCORE)
    runs = {
        "latest": Market.from_folder(spark, folder, settings).signals(),
        "previous": _load_previous_market(Inputs(spark, folder), settings).signals(),
    }
    return signals.merge_signal_runs(runs).select(
        *SIGNAL_KEY, "kept_run", "n_runs", *metric_cols
    )


def daily_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and rank the full signal row of every active symbol on the latest trading day."""
    return screen.rank_all(
        Market.from_folder(spark, folder, settings).daily_signals().drop("passed")
    )


def top_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest trading day's top ten signals, whether or not they pass the screen."""
    return screen.shortlist_signals(
        Market.from_folder(spark, folder, settings).daily_signals()
    )


def anomaly_screen(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest trading day's top symbols (50 by default) that meet the score threshold."""
    return Market.from_folder(spark, folder, settings).screen().listed


def price_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trailing year of closing prices and volumes for each screened symbol."""
    market = Market.from_folder(spark, folder, settings)
    return screen.price_history(materialize(market.screen().listed), market.prices)


def screen_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the screen for every historical trading day."""
    market = Market.from_folder(spark, folder, settings)
    screened = screen.screen(market.signals(), settings.screen_size)
    return screened.select("run_date", "symbol", "signal_rank", *BRIEF_COLUMNS)


def screen_overview(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for each trading day's screen."""
    market = Market.from_folder(spark, folder, settings)
    scores = materialize(
        market.signals().select(*SIGNAL_KEY, "z_ret_1d", SCORE, "passed")
    )
    return screen.overview(scores, settings.screen_size)


def request_lookups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate analysts' screen requests, each with its own date, threshold and symbol."""
    market = Market.from_folder(spark, folder, settings)
    screen_requests = Inputs(spark, folder).read("screen_requests")
    latest_date = max(market.trading_days(), default=None)
    return requests.answer_requests(
        screen_requests, market.signals(), latest_date, settings
    )
