"""Maintain the signal table with date-range backfills and incremental updates from snapshots."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketsift.errors import InvalidDateError
from marketsift.market import Market
from marketsift.operators.features import filter_bars_with_lookback
from marketsift.operators.signals import compute_signals, revisions
from marketsift.settings import DateLike, to_date
from marketsift.sources.scratch import materialize
from marketsift.sources.tables import UpsertTable


def overwrite_date_range(
    market: Market,
    table: UpsertTable,
    start: DateLike | None,
    end: DateLike | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform the signals from ``start`` to ``end``, write the result and read it back.

    Only rows in that date range are replaced. Bars before ``start`` are still read, because
    windows are row-based and a sparse symbol's lookback can extend arbitrarily far back.
    """
    start_date, end_date = (to_date(day) if day else None for day in (start, end))
    if start_date and end_date and start_date > end_date:
        raise InvalidDateError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    in_range = lit(True)
    if start_date:
        in_range &= col("run_date") >= start_date
    if end_date:
        in_range &= col("run_date") <= end_date
        market = replace(market, prices=market.prices.where(col("date") <= end_date))
    transformed = transform(market.signals().where(in_range))
    table.replace(table.read_periods(start_date, end_date).where(in_range), transformed)
    return table.read_periods(start_date, end_date).where(in_range)


def backfill_signals(
    market: Market,
    table: UpsertTable,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Overwrite the signals from ``start`` to ``end`` (all dates by default) and read them back."""
    return overwrite_date_range(market, table, start, end, lambda signals: signals)


def _find_affected_symbols(snapshot: DataFrame) -> DataFrame:
    return materialize(
        snapshot.groupBy("symbol").agg(F.min("date").alias("touched_from"))
    )


def _stored_and_recomputed(
    market: Market, table: UpsertTable, affected_symbols: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each affected symbol's stored and recomputed signals from ``touched_from`` onward."""
    start_date = affected_symbols.agg(F.min("touched_from")).first()[0]
    if start_date is None:
        return table.read_partitions([]), table.read_partitions([])
    is_affected = col("run_date") >= col("touched_from")
    stored = (
        table.read_periods(start_date)
        .join(affected_symbols, "symbol")
        .where(is_affected)
    )
    bars = filter_bars_with_lookback(
        market.bars().join(affected_symbols, "symbol"), "touched_from", market.settings
    )
    recomputed = compute_signals(bars, market.settings).where(is_affected)
    return stored.select(table.columns), recomputed.select(table.columns)


def recompute_signals(
    market: Market, table: UpsertTable, affected_symbols: DataFrame
) -> DataFrame:
    """Recompute each affected symbol's signals from its ``touched_from`` date onward.

    Only the affected bars and their lookback are scored, and only partitions with changed rows
    are written. Returns the rows that are new, removed or materially revised.
    """
    stored, recomputed = map(
        materialize, _stored_and_recomputed(market, table, affected_symbols)
    )
    table.replace(stored, recomputed)
    return revisions(stored, recomputed)


def update_signals(
    market: Market, table: UpsertTable, snapshot: DataFrame
) -> DataFrame:
    """Update the stored signals for a new snapshot, which ``market`` must already include."""
    return recompute_signals(market, table, _find_affected_symbols(snapshot))
