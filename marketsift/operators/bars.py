"""Deduplicate overlapping price snapshots by symbol and date, and build bar version history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from marketsift.functions import literal_array
from marketsift.functions.numeric import finite, relative_change
from marketsift.operators.ranking import latest_per_key, select_upserts
from marketsift.operators.skew import estimate_skewed_groups, hash_shard
from marketsift.sources.partitions import Partitioning
from marketsift.sources.schemas import BAR_FIELDS, PRICE_FIELDS

BAR_KEY = ("symbol", "date")
ROWS_PER_FILE = 4_000_000

# The latest snapshot takes precedence. Bar values break ties, so row order never matters.
_PRECEDENCE_COLUMNS = ("ingestion_date", *BAR_FIELDS)


def clean_price_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null date and replace NaN and infinite prices with null."""
    prices = (finite(name).alias(name) for name in PRICE_FIELDS)
    return snapshots.where(isnotnull("date")).select(
        *BAR_KEY, *prices, "volume", "ingestion_date"
    )


def get_latest_bars(snapshots: DataFrame) -> DataFrame:
    """Return the entire latest row for each bar, including its ``ingestion_date``."""
    return latest_per_key(
        clean_price_snapshots(snapshots), BAR_KEY, _PRECEDENCE_COLUMNS
    )


def conform_prices(snapshots: DataFrame) -> DataFrame:
    """Build the canonical daily price table from price snapshots."""
    return get_latest_bars(snapshots).drop("ingestion_date")


def conform_prices_for_layout(
    layout: Partitioning, snapshots: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Return the ``conform_prices`` bars with their partition column, ready to be written.

    A single shuffle by partition and symbol bucket co-locates both the versions of each bar and the
    rows of each output file. Sampling estimates the bucket count per partition and finds hot symbols
    that would overflow a bucket. Only those symbols are deduplicated beforehand, map-side.
    """
    rows = clean_price_snapshots(snapshots).withColumn(layout.name, layout.value)
    symbol = col("symbol")
    skewed_groups = estimate_skewed_groups(rows, [layout.name, "symbol"], rows_per_file)
    if hot_symbols := sorted({group[1] for group in skewed_groups if len(group) == 2}):
        deduplicated = latest_per_key(
            rows.where(symbol.isin(hot_symbols)),
            (layout.name, *BAR_KEY),
            _PRECEDENCE_COLUMNS,
        )
        rows = rows.where(symbol.isNull() | ~symbol.isin(hot_symbols)).union(
            deduplicated
        )
    bucket_counts = {
        group[0]: n_buckets
        for group, n_buckets in skewed_groups.items()
        if len(group) == 1
    }
    bucket_count_map = map_from_arrays(
        literal_array(bucket_counts, "string"),
        literal_array(bucket_counts.values(), "int"),
    )
    bucket = hash_shard(symbol, coalesce(bucket_count_map[col(layout.name)], lit(1)))
    repartitioned = rows.withColumn("bucket", bucket).repartition(layout.name, "bucket")
    # Sorting is fastest when the leading key has high cardinality.
    bars = latest_per_key(
        repartitioned, (*BAR_KEY, layout.name, "bucket"), _PRECEDENCE_COLUMNS
    )
    return bars.drop("ingestion_date", "bucket")


def detect_bar_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find the snapshot rows to upsert into a table built by ``get_latest_bars``.

    ``change_kind`` is "inserted" for a new bar, "updated" for changed values and "confirmed" for
    unchanged values. Rows superseded by the existing bar are excluded, so the upsert is idempotent.
    """
    upserts = select_upserts(
        get_latest_bars(incoming), existing, BAR_KEY, _PRECEDENCE_COLUMNS
    )
    is_unchanged = struct(*BAR_FIELDS) == col("replaced").dropFields("ingestion_date")
    change_kind = (
        when(isnull("replaced"), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    return upserts.withColumn("change_kind", change_kind).drop("replaced")


def bar_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history by collapsing consecutive identical snapshots of each bar.

    A version is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive). A snapshot
    that omits the bar does not close its version, and reverting to earlier values starts a new one.
    """
    observations = latest_per_key(
        clean_price_snapshots(snapshots), (*BAR_KEY, "ingestion_date"), BAR_FIELDS
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("ingestion_date")
    unbounded_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*BAR_FIELDS)
    version_starts = observations.withColumns(
        {
            "repeats": values.eqNullSafe(lag(values).over(bar_window)),
            "sighting_no": row_number().over(bar_window),
            "n_sightings": count("*").over(unbounded_window),
        }
    ).where(~col("repeats"))
    next_start_no = coalesce(
        lead("sighting_no").over(bar_window), col("n_sightings") + 1
    )
    return version_starts.select(
        *BAR_KEY,
        row_number().over(bar_window).alias("version_no"),
        *BAR_FIELDS,
        col("ingestion_date").alias("known_from"),
        lead("ingestion_date").over(bar_window).alias("known_until"),
        (next_start_no - col("sighting_no")).cast("int").alias("n_snapshots"),
    )


def is_valid_as_of(as_of_date: Column) -> Column:
    """Check whether a ``bar_versions`` row was the current version on the given snapshot date."""
    return (col("known_from") <= as_of_date) & (
        isnull("known_until") | (as_of_date < col("known_until"))
    )


def find_restatements(versions: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive ``bar_versions`` of a bar."""
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    with_previous = versions.withColumn(
        "old", lag(struct(*BAR_FIELDS)).over(bar_window)
    )
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            col(f"old.{name}").cast("double").alias("old_value"),
            col(name).cast("double").alias("new_value"),
            equal_null(name, f"old.{name}").alias("unchanged"),
        )
        for name in BAR_FIELDS
    )
    return (
        with_previous.where(col("version_no") > 1)
        .select(
            *BAR_KEY,
            col("known_from").alias("restated_on"),
            inline(array(*comparisons)),
        )
        .where(~col("unchanged"))
        .drop("unchanged")
        .withColumns(
            {
                "relative_change": relative_change("new_value", "old_value"),
                "age_days": datediff("restated_on", "date"),
            }
        )
    )
