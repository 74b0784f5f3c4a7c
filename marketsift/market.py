"""The entry point for every analysis: canonical prices, the symbol universe and the settings."""

import datetime as dt
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsift.errors import NoDataError
from marketsift.operators.bars import conform_prices
from marketsift.operators.calendars import collect_distinct_days
from marketsift.operators.features import daily_returns
from marketsift.operators.screen import overview, screen_table
from marketsift.operators.signals import compute_signals, compute_signals_for_date
from marketsift.operators.universe import conform_universe, filter_active_symbols
from marketsift.settings import DEFAULTS, DateLike, Settings, to_date
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize


class Screen(NamedTuple):
    """A day's most unusual symbols, plus a summary row of counts, top score and mean absolute z."""

    listed: DataFrame
    overview: DataFrame


@dataclass(frozen=True)
class Market:
    """Daily ``prices`` (one row per symbol and date) and a ``universe`` (one row per symbol).

    ``newest_prices`` is an optional subset containing the latest bar, used to avoid a full scan.
    """

    prices: DataFrame
    universe: DataFrame
    settings: Settings = DEFAULTS
    newest_prices: DataFrame | None = None

    @classmethod
    def from_lake(cls, lake: Lake, settings: Settings = DEFAULTS) -> "Market":
        """Load the silver tables of a refreshed lake."""
        table, latest_partition = lake.silver_prices, None
        if table.is_partitioned():
            latest_partition = table.read_partitions(sorted(table.partitions())[-1:])
        return cls(
            table.read(), lake.silver_universe.read(), settings, latest_partition
        )

    @classmethod
    def from_snapshots(
        cls, prices: DataFrame, universe: DataFrame, settings: Settings = DEFAULTS
    ) -> "Market":
        """Conform raw price and universe snapshots on the fly."""
        conformed_universe = conform_universe(universe, settings.retire_former_members)
        return cls(conform_prices(prices), conformed_universe, settings)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> "Market":
        """Read snapshots from an input folder and conform them on the fly."""
        inputs = Inputs(spark, folder)
        return cls.from_snapshots(
            inputs.read("bronze_prices"), inputs.read("bronze_universe"), settings
        )

    def bars(self) -> DataFrame:
        """Return the bars of active symbols."""
        # Per-symbol windows need this shuffle anyway. A sort-merge join would sort by symbol
        # only, so each task would buffer the bars a second time to sort them by date.
        return filter_active_symbols(self.prices, self.universe.hint("shuffle_hash"))

    def trading_days(self) -> list[dt.date]:
        """Collect the distinct bar dates, oldest first, including symbols outside the universe."""
        return collect_distinct_days(self.prices, "date")

    def returns(self) -> DataFrame:
        """Compute the one-day return for every bar of the active symbols."""
        return daily_returns(self.bars())

    def signals(self) -> DataFrame:
        """Compute the features and signals for every bar of the active symbols."""
        return compute_signals(self.bars(), self.settings)

    def resolve_run_date(self, run_date: DateLike | None = None) -> dt.date:
        """Return ``run_date``, falling back to the settings and then to the latest bar's date."""
        resolved_date = run_date or self.settings.run_date
        # A rerun may have emptied the latest partition.
        for bars in (self.newest_prices, self.prices):
            if not resolved_date and bars is not None:
                resolved_date = bars.agg(F.max("date")).first()[0]
        if resolved_date is None:
            raise NoDataError("the daily price table is empty; refresh the lake first")
        return to_date(resolved_date)

    def daily_signals(self, run_date: DateLike | None = None) -> DataFrame:
        """Materialize one day's full signal rows so that several reports can reuse them."""
        day = self.resolve_run_date(run_date)
        signals = materialize(compute_signals_for_date(self.bars(), day, self.settings))
        if signals.isEmpty():
            raise NoDataError(f"no active symbol has a bar on {day}")
        return signals

    def screen(
        self, run_date: DateLike | None = None, min_score: float | None = None
    ) -> Screen:
        """Run the screen for one day. Omitted arguments default to the settings."""
        settings = (
            self.settings
            if min_score is None
            else replace(self.settings, min_score=min_score)
        )
        signals = replace(self, settings=settings).daily_signals(run_date)
        return Screen(
            screen_table(signals, settings.screen_size),
            overview(signals, settings.screen_size),
        )
