"""Build and update the canonical (silver) tables. Each job returns its table as stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketsift.operators.bars import (
    detect_bar_changes,
    bar_versions,
    conform_prices,
    conform_prices_for_layout,
)
from marketsift.operators.coverage import story_sketches
from marketsift.operators.news import conform_stories
from marketsift.operators.universe import conform_universe, membership_periods
from marketsift.sources.datasets import require_non_empty
from marketsift.sources.lake import Lake
from marketsift.sources.tables import Table, UpsertTable


def build_universe(
    snapshots: DataFrame, lake: Lake, retire_former_members: bool = False
) -> DataFrame:
    """Rebuild the ``silver_universe`` table from all universe snapshots."""
    require_non_empty(
        snapshots, "there is no universe snapshot to build the symbol table from"
    )
    return lake.silver_universe.replace(
        conform_universe(snapshots, retire_former_members)
    )


def _conform_for_table(table: Table, snapshots: DataFrame) -> DataFrame:
    partitioning = table.partitioning
    return (
        conform_prices_for_layout(partitioning, snapshots)
        if partitioning
        else conform_prices(snapshots)
    )


def build_prices(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the ``silver_price_daily`` table from all price snapshots."""
    require_non_empty(
        snapshots, "there is no price snapshot to build the daily prices from"
    )
    return lake.silver_prices.replace(_conform_for_table(lake.silver_prices, snapshots))


def build_news(archive: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the ``silver_news`` table from the article archive."""
    return lake.silver_news.replace(conform_stories(archive))


def build_story_sketches(
    archive: DataFrame, universe: DataFrame, lake: Lake
) -> DataFrame:
    """Rebuild the daily sketches used to count distinct stories over any date range."""
    return lake.story_sketches.replace(story_sketches(archive, universe))


def build_universe_history(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the table of membership periods from all universe snapshots."""
    return lake.universe_history.replace(membership_periods(snapshots))


def compact_prices(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the bar version table, dropping unchanged duplicates. Snapshots are retained."""
    return lake.bar_versions.replace(bar_versions(snapshots))


def _read_period_bars(lake: Lake, periods: list[str]) -> DataFrame:
    """Read snapshot rows for the given periods. The plain date predicate enables file skipping."""
    in_periods = lake.by_period("date").value.isin(periods)
    return lake.bronze_prices.read().where((col("date") >= min(periods)) & in_periods)


def rebuild_periods(lake: Lake, periods: list[str]) -> None:
    """Rebuild the given periods of ``silver_price_daily``, or the whole table if unpartitioned."""
    table = lake.silver_prices
    if periods and table.is_partitioned():
        table.overwrite(
            _conform_for_table(table, _read_period_bars(lake, periods)), periods
        )
    elif periods:
        table.overwrite(_conform_for_table(table, lake.bronze_prices.read()))


def merge_prices(snapshot: DataFrame, table: UpsertTable) -> DataFrame:
    """Upsert new or late-arriving snapshot rows into a price table without reading other snapshots.

    Only partitions in which the snapshot has bars are read, and only changed ones are written.
    """
    stored = table.read_partitions(table.partitioning.values_in(snapshot))
    table.upsert(detect_bar_changes(stored, snapshot))
    return table.read()


def merge_new_snapshots(lake: Lake) -> DataFrame:
    """Apply new, late-arriving and replaced snapshots to the lake's merged price table.

    A bar dropped by a rerun reverts to its latest remaining version, or is deleted if none exists.
    """
    backlog = lake.price_backlog("merge_prices")
    table = lake.merged_prices
    if periods := backlog.periods():
        stored = table.read_partitions(periods)
        is_superseded = col("ingestion_date").isin(backlog.rerun_days)
        incoming = (
            _read_period_bars(lake, periods) if backlog.rerun_days else backlog.rows
        )
        upserts = detect_bar_changes(stored.where(~is_superseded), incoming)
        table.replace(stored.where(is_superseded), upserts)
    backlog.settle()
    return table.read()
