"""Read only the daily price partitions needed to recompute a set of signals.

The lake stores bar counts per symbol and period, along with the partition version they came from.
This keeps the counts in sync with the prices, whichever job rewrites them and even if it fails.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, map_from_arrays

from marketsift.functions import literal_array
from marketsift.operators.reach import (
    PERIOD_KEY,
    read_bars_for_periods,
    select_periods_with_lookback,
)
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize
from marketsift.sources.tables import Table


def _read(prices: Table, periods: set[str]) -> DataFrame:
    return prices.read_partitions(periods).withColumn(
        "period", prices.partitioning.value
    )


def refresh_bar_counts(lake: Lake) -> DataFrame:
    """Recount stale partitions and return ``n_bars`` per symbol and period."""
    prices = lake.silver_prices
    table = lake.bar_counts
    current_versions = prices.versions()
    counted_versions = dict(
        table.read().select("period", "version").distinct().collect()
    )
    if stale_periods := {
        period for period, _ in current_versions.items() ^ counted_versions.items()
    }:
        version_map = map_from_arrays(
            literal_array(current_versions.keys(), "string"),
            literal_array(current_versions.values(), "string"),
        )
        counts = (
            _read(prices, stale_periods)
            .groupBy(PERIOD_KEY)
            .agg(count("*").alias("n_bars"))
        )
        table.overwrite(
            counts.withColumn("version", version_map[col("period")]), stale_periods
        )
    return table.read().drop("version")


def read_prices_with_lookback(
    lake: Lake, affected_symbols: DataFrame, lookback_bars: int
) -> DataFrame:
    """Read at least each affected symbol's bars since ``touched_from``, plus the lookback bars.

    Partitions that no symbol needs are pruned. A bucketed table is unpartitioned and read in full.
    """
    prices = lake.silver_prices
    affected_symbols = affected_symbols.dropna(subset="touched_from")
    if not prices.is_partitioned():
        return prices.read()
    if affected_symbols.isEmpty():
        return prices.read_partitions([])
    counts = refresh_bar_counts(lake).join(affected_symbols, "symbol")
    required_periods = materialize(
        select_periods_with_lookback(
            counts, lake.by_period("touched_from").value, lookback_bars
        )
    )
    return read_bars_for_periods(required_periods, partial(_read, prices)).drop(
        "period"
    )
