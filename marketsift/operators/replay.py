"""Point-in-time replay of screens, using only the bars, members and picks known on each day."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from marketsift.functions import literal_array
from marketsift.kernels.cooldown import feature_in_turn
from marketsift.operators.bars import bar_versions
from marketsift.operators.calendars import collect_distinct_days, with_day_index
from marketsift.operators.features import PREVIOUS_BAR_COLUMNS, feature_statistics
from marketsift.operators.screen import rank_all, screen
from marketsift.operators.signals import (
    BRIEF_COLUMNS,
    SCORE,
    SIGNAL_KEY,
    score_features,
)
from marketsift.operators.trailing import trailing_stats_as_of
from marketsift.operators.universe import deduplicate_listings
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.scratch import materialize

_FINAL_AS_OF_DATE = dt.date.max


def _collect_run_dates(price_snapshots: DataFrame) -> dict[dt.date, dt.date]:
    """Map each snapshot date to the latest bar date known as of that snapshot."""
    latest_dates = price_snapshots.groupBy("ingestion_date").agg(
        F.max("date").alias("date")
    )
    running_max = F.max("date").over(Window.orderBy("ingestion_date"))
    return dict(latest_dates.withColumn("date", running_max).dropna().collect())


def replay_signals(
    price_snapshots: DataFrame,
    universe_snapshots: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute and rank point-in-time signals for each snapshot date, labeled ``as_of``.

    ``final_score`` is the score of the same bar after all corrections. It is computed in the same
    pass over the histories, by replaying as of the maximum date.
    """
    run_dates = _collect_run_dates(price_snapshots)
    dates_as_of = {as_of: [run_date] for as_of, run_date in run_dates.items()} | {
        _FINAL_AS_OF_DATE: list(run_dates.values())
    }
    versions = bar_versions(price_snapshots).drop(
        "open", "adj_close", "version_no", "n_snapshots"
    )
    features = trailing_stats_as_of(
        versions, feature_statistics(settings), PREVIOUS_BAR_COLUMNS, dates_as_of
    )
    signals = materialize(
        score_features(features, settings).select("as_of", *SIGNAL_KEY, *BRIEF_COLUMNS)
    )

    as_of = col("as_of")
    final_scores = signals.where(as_of == _FINAL_AS_OF_DATE).select(
        *SIGNAL_KEY, col(SCORE).alias("final_score")
    )
    first_listed = universe_snapshots.groupBy("symbol").agg(
        F.min("ingestion_date").alias("listed_from")
    )
    eligible_signals = signals.join(first_listed, "symbol").where(
        (as_of >= col("listed_from")) & (as_of < _FINAL_AS_OF_DATE)
    )
    ranked = rank_all(eligible_signals.select(*signals.columns), day="as_of")
    return ranked.join(final_scores, list(SIGNAL_KEY)).select(
        *ranked.columns, "final_score"
    )


def member_only_screen(
    signals: DataFrame, universe_snapshots: DataFrame, size: int
) -> DataFrame:
    """Build each day's screen from the symbols in the universe snapshot effective on that day."""
    snapshot_days = literal_array(
        collect_distinct_days(universe_snapshots, "ingestion_date"), "date"
    )
    effective_date = array_max(
        F.filter(snapshot_days, lambda day: day <= col("run_date"))
    )
    listings = deduplicate_listings(universe_snapshots).withColumnRenamed(
        "ingestion_date", "snapshot_date"
    )
    passing = signals.where("passed").withColumn("snapshot_date", effective_date)
    return screen(passing.join(listings, ["symbol", "snapshot_date"]), size).select(
        "run_date",
        "symbol",
        col("signal_rank").alias("member_rank"),
        SCORE,
        "snapshot_date",
        "company_name",
        "sector",
    )


def featured_symbols(
    signals: DataFrame,
    trading_days: list[dt.date],
    per_day: int = 10,
    cooldown_days: int = 5,
) -> DataFrame:
    """Select each day's top passing symbols, excluding those featured within the cooldown period.

    Each day depends on the previous one, so selection is sequential. However, at most
    ``per_day * cooldown_days`` symbols are in cooldown at once, so only that many top ranks plus
    ``per_day`` can be selected. This shortlist is computed in parallel, leaving only a few dozen
    rows per trading day to process in a single task.
    """
    shortlist = screen(signals, per_day * (cooldown_days + 1)).select(
        "run_date", "symbol", "signal_rank", SCORE
    )
    candidates = with_day_index(shortlist, "run_date", trading_days)
    select_featured = partial(
        feature_in_turn, per_day=per_day, cooldown_days=cooldown_days
    )
    return (
        candidates.repartition(1)
        .sortWithinPartitions("day_no", "signal_rank")
        .mapInArrow(select_featured, f"{candidates.schema.toDDL()}, feature_rank int")
        .select("run_date", "symbol", "feature_rank", "signal_rank", SCORE)
    )
