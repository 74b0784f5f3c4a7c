"""Queries for data lake ingestion, maintenance and auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    day,
    map_keys,
    sort_array,
    when,
)

from marketsift.jobs import ingest, refresh, silver
from marketsift.jobs.catch_up import catch_up
from marketsift.market import Market
from marketsift.operators import bars, calendars, payloads, quality, universe
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.datasets import require_non_empty
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake


def ingest_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw member lists into one universe snapshot per day."""
    snapshots = ingest.ingest_universe(Inputs(spark, folder), Lake.temporary(spark))
    keys = sort_array(array_distinct(map_keys("extra_fields")))
    extra_keys = array_join(keys, ",").alias("extra_keys")
    return snapshots.select(
        "symbol", "name", "sector", "subsector", extra_keys, "ingestion_date"
    )


def member_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member list pages missing from a snapshot, each with its last API response."""
    lake = Lake.temporary(spark)
    ingest.ingest_universe(Inputs(spark, folder), lake)
    return lake.rejected_pages.read().select(
        "ingestion_date", "page_no", "response_id", "error", "payload"
    )


def ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the current members' price responses and write their bars as daily snapshots."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    members = calendars.newest_snapshot(inputs.read("bronze_universe"))
    lake.bronze_universe.write(payloads.fold_extra_fields(members))
    return ingest.ingest_prices(inputs, lake)


def price_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each member's missing, failed or malformed price response, with the reason."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    members = universe.get_current_members(inputs.read("bronze_universe"))
    ingest.quarantine_price_responses(inputs.read("price_payloads"), members, lake)
    return lake.rejected_prices.read().select(
        "symbol", "ingestion_date", "response_id", "reason", "missing_keys"
    )


def current_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot's members, numbered in price fetch order."""
    snapshots = Inputs(spark, folder).read_or_empty("bronze_universe")
    require_non_empty(snapshots, f"there is no universe snapshot in {folder}")
    return universe.with_fetch_order(universe.get_current_members(snapshots))


def silver_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Build the symbol table with the latest attributes of every symbol ever listed."""
    return silver.build_universe(
        Inputs(spark, folder).read_or_empty("bronze_universe"), Lake.temporary(spark)
    )


def silver_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily price table from the latest version of each bar."""
    return silver.build_prices(
        Inputs(spark, folder).read_or_empty("bronze_prices"), Lake.temporary(spark)
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a lake with stored snapshots, refresh it from raw responses and return its bars."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    ingest.import_snapshots(inputs, lake)
    refresh.refresh_lake(inputs, lake)
    companies = lake.silver_universe.read().drop("sub_sector")
    return (
        lake.silver_prices.read()
        .join(companies, "symbol", "left")
        .fillna({"is_active": False})
    )


def lake_catch_up(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process odd-day snapshots as late-arriving data and return the changes to past screens."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    ingest.import_snapshots(inputs, lake, only=day("ingestion_date") % 2 == 0)
    catch_up(lake, settings)
    ingest.import_snapshots(inputs, lake)
    return catch_up(lake, settings).screen_changes


def silver_price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest price snapshot over the earlier ones and label each row's change type."""
    snapshots = Inputs(spark, folder).read("bronze_prices")
    table = Lake.temporary(spark).merged_prices
    silver.merge_prices(calendars.earlier_snapshots(snapshots), table)
    merged = silver.merge_prices(calendars.newest_snapshot(snapshots), table)
    is_from_latest = col("ingestion_date") == calendars.latest_ingestion_date(snapshots)
    return merged.withColumn(
        "change_kind", when(is_from_latest, col("change_kind")).otherwise("untouched")
    )


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact price snapshots to one row per bar version, preserving point-in-time history."""
    return silver.compact_prices(
        Inputs(spark, folder).read("bronze_prices"), Lake.temporary(spark)
    )


def bar_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return vendor restatements by bar and field, with the size and lag of each change."""
    return bars.find_restatements(
        bars.bar_versions(Inputs(spark, folder).read("bronze_prices"))
    )


def universe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the membership history: additions, removals, re-entries, renames and sector changes."""
    return silver.build_universe_history(
        Inputs(spark, folder).read("bronze_universe"), Lake.temporary(spark)
    )


def available_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available trading days, latest first, or no rows if the price table is missing."""
    return calendars.trading_days(
        bars.conform_prices(Inputs(spark, folder).read_or_empty("bronze_prices"))
    )


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each symbol's coverage and its incomplete or invalid bars."""
    inputs = Inputs(spark, folder)
    return quality.bar_quality(
        inputs.read("bronze_prices"),
        universe.conform_universe(inputs.read("bronze_universe")),
    )


def missing_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of consecutive trading days on which a current member has no bar."""
    market = Market.from_folder(spark, folder)
    members = universe.get_current_members(
        Inputs(spark, folder).read("bronze_universe")
    )
    return quality.find_missing_bars(market.prices, members, market.trading_days())
