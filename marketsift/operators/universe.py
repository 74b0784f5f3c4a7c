"""Index membership: the symbol table, current members and membership history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
)

from marketsift.functions.text import null_if_empty, fill_null
from marketsift.operators.calendars import latest_ingestion_date, newest_snapshot
from marketsift.operators.ranking import latest_per_key, with_group_position

UNKNOWN_SECTOR = "Unknown"
ATTRIBUTES = ("company_name", "sector", "sub_sector")


def _select_listings(snapshots: DataFrame) -> DataFrame:
    renamed = snapshots.withColumnsRenamed(
        {"name": "company_name", "subsector": "sub_sector"}
    )
    return renamed.select("symbol", *ATTRIBUTES, "ingestion_date")


def conform_universe(
    snapshots: DataFrame, retire_former_members: bool = False
) -> DataFrame:
    """Build the symbol table: one row per symbol ever listed, with its latest attributes.

    Former members stay active and keep producing signals unless ``retire_former_members`` is set.
    """
    listings = _select_listings(snapshots).where(isnotnull("symbol"))
    latest_listings = latest_per_key(
        listings, ["symbol"], ["ingestion_date", *ATTRIBUTES]
    )
    is_active = lit(True)
    if retire_former_members:
        is_active = col("ingestion_date") == latest_ingestion_date(snapshots)
    return latest_listings.select("symbol", *ATTRIBUTES, is_active.alias("is_active"))


def deduplicate_listings(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots to one row per symbol and ``ingestion_date``."""
    listings = _select_listings(snapshots).where(isnotnull("symbol"))
    return latest_per_key(listings, ["symbol", "ingestion_date"], ATTRIBUTES)


def get_current_members(snapshots: DataFrame) -> DataFrame:
    """Return the distinct symbols in the latest snapshot, with its ``ingestion_date``."""
    listings = newest_snapshot(snapshots).where(isnotnull("symbol"))
    return listings.select("symbol", "ingestion_date").distinct()


def with_fetch_order(members: DataFrame) -> DataFrame:
    """Add ``fetch_order``, the 1-based order in which members' prices are requested."""
    numbered = with_group_position(members, [], ["symbol"])
    return numbered.select(
        "symbol", col("position").cast("int").alias("fetch_order"), "ingestion_date"
    )


def filter_active_symbols(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter rows to active symbols. Duplicate symbols in ``universe`` do not duplicate rows."""
    # Spark pushes a semi-join below an aggregation if it expects a broadcast. If it then shuffles
    # instead, all raw rows of a symbol end up in one task. An inner join is not pushed down.
    return df.join(universe.where("is_active").select("symbol").distinct(), "symbol")


def sector_name(column: str) -> Column:
    """Normalize a sector or sub-sector for grouping: null and empty names become "Unknown"."""
    return fill_null(null_if_empty(column), UNKNOWN_SECTOR)


def with_sectors(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Add non-null ``sector`` and ``sub_sector`` columns from the universe."""
    joined = df.join(
        universe.select("symbol", "sector", "sub_sector"), "symbol", "left"
    )
    return joined.withColumns(
        {name: sector_name(name) for name in ("sector", "sub_sector")}
    )


def membership_periods(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 membership history.

    Each row covers consecutive snapshots that list a symbol with unchanged attributes.
    ``valid_to`` is the first snapshot after the period. ``opened_by`` is "first_seen", "changed" or
    "rejoined", and ``closed_by`` is "changed", "left" or null while the period is open.
    """
    next_snapshot_date = lead("ingestion_date").over(Window.orderBy("ingestion_date"))
    calendar = (
        snapshots.select("ingestion_date")
        .distinct()
        .withColumn("following_day", next_snapshot_date)
    )

    symbol_window = Window.partitionBy("symbol").orderBy("ingestion_date")
    attributes = struct(*ATTRIBUTES)
    expected_date = lag("following_day").over(symbol_window)
    opened_by = (
        when(expected_date.isNull(), "first_seen")
        .when(expected_date < col("ingestion_date"), "rejoined")
        .when(attributes != lag(attributes).over(symbol_window), "changed")
    )
    in_next_snapshot = lead("ingestion_date").over(symbol_window) == col(
        "following_day"
    )
    closed_by = when(in_next_snapshot, "changed").when(
        isnotnull("following_day"), "left"
    )
    return (
        deduplicate_listings(snapshots)
        .join(broadcast(calendar), "ingestion_date")
        .withColumns({"opened_by": opened_by, "closed_by": closed_by})
        .withColumn("period_no", count("opened_by").over(symbol_window))
        .groupBy("symbol", "period_no", *ATTRIBUTES)
        .agg(
            F.min("ingestion_date").alias("valid_from"),
            max_by("following_day", "ingestion_date").alias("valid_to"),
            F.max("opened_by").alias("opened_by"),
            max_by("closed_by", "ingestion_date").alias("closed_by"),
        )
        .select(
            "symbol", "valid_from", "valid_to", *ATTRIBUTES, "opened_by", "closed_by"
        )
    )


def aggregate_listing_state(snapshots: DataFrame) -> DataFrame:
    """Aggregate batch or streaming snapshots into each symbol's latest attributes and dates seen.

    Rows with a null symbol are kept as a group, because they also show that a newer snapshot exists.
    """
    state = (
        _select_listings(snapshots)
        .groupBy("symbol")
        .agg(
            F.max(struct("ingestion_date", *ATTRIBUTES)).alias("newest"),
            collect_set("ingestion_date").alias("days"),
        )
    )
    return state.select(
        "symbol",
        *(f"newest.{name}" for name in ATTRIBUTES),
        array_min("days").alias("first_seen"),
        array_max("days").alias("last_seen"),
        size("days").alias("n_snapshots"),
    )


def mark_current(state: DataFrame) -> DataFrame:
    """Add ``is_current`` to stored ``aggregate_listing_state`` output.

    A symbol is current if it appears in the latest snapshot.
    """
    is_current = col("last_seen") == state.agg(F.max("last_seen")).scalar()
    return state.where(isnotnull("symbol")).withColumn("is_current", is_current)
