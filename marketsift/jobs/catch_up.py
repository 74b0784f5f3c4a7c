"""Incrementally update silver tables, signals and historical screens from landed snapshots.

Late-arriving snapshots and reruns are treated as new. Each step is idempotent, and snapshots are
marked as applied only after the last step, so an interrupted run is recovered by rerunning it.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketsift.jobs.bar_index import read_prices_with_lookback
from marketsift.jobs.signals import recompute_signals
from marketsift.jobs.silver import rebuild_periods
from marketsift.jobs.steps import step
from marketsift.market import Market
from marketsift.operators.features import max_lookback_bars
from marketsift.operators.screen import screen, screen_changes
from marketsift.operators.universe import conform_universe, filter_active_symbols
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize

_JOB = "catch_up"


class CatchUpResult(NamedTuple):
    """New, revised or removed signal rows, and a before/after comparison of every screen."""

    revisions: DataFrame
    screen_changes: DataFrame


def _find_status_changes(
    active_symbols: DataFrame, scored_symbols: DataFrame
) -> DataFrame:
    """Return symbols that became active or inactive since their signals were last stored."""
    return materialize(
        active_symbols.union(scored_symbols)
        .groupBy("symbol")
        .count()
        .where(col("count") == 1)
    )


def _find_affected_symbols(
    date_ranges: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Return each symbol's earliest affected date. A status change affects its full history."""
    return materialize(
        date_ranges.select("symbol", "first_date")
        .union(status_changes.select("symbol", lit("0001-01-01").cast("date")))
        .groupBy("symbol")
        .agg(F.min("first_date").alias("touched_from"))
    )


def catch_up(lake: Lake, settings: Settings = DEFAULTS) -> CatchUpResult:
    """Apply all new or modified snapshots and return the resulting changes.

    The updated tables match a full rebuild, and are empty if there are no snapshots. The first
    error raises a ``StepError`` and leaves the failed step's table unchanged.
    """
    with step("find snapshots"):
        universe_backlog = lake.universe_backlog(_JOB)
        price_backlog = lake.price_backlog(_JOB)
    with step("update universe"):
        if universe_backlog.days:
            lake.silver_universe.overwrite(
                conform_universe(
                    lake.bronze_universe.read(), settings.retire_former_members
                )
            )
    with step("update prices"):
        rebuild_periods(lake, price_backlog.periods())
    with step("update signals"):
        market = Market.from_lake(lake, settings)
        active_symbols = market.universe.where("is_active").select("symbol")
        status_changes = _find_status_changes(
            active_symbols, lake.scored_symbols.read()
        )
        affected_symbols = _find_affected_symbols(price_backlog.reach, status_changes)
        prices = read_prices_with_lookback(
            lake,
            filter_active_symbols(affected_symbols, market.universe),
            max_lookback_bars(settings),
        )
        revisions = recompute_signals(
            replace(market, prices=prices), lake.signals, affected_symbols
        )
    with step("update screens"):
        previous_screens = materialize(lake.screens.read())
        if start_date := affected_symbols.agg(F.min("touched_from")).first()[0]:
            updated_screens = screen(
                lake.signals.read_periods(start_date), settings.screen_size
            )
            lake.screens.replace(lake.screens.read_periods(start_date), updated_screens)
    with step("record snapshots"):
        if not status_changes.isEmpty():
            lake.scored_symbols.overwrite(active_symbols)
        universe_backlog.settle()
        price_backlog.settle()
    return CatchUpResult(
        revisions, screen_changes(previous_screens, materialize(lake.screens.read()))
    )
