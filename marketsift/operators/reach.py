"""Find the bars affected by a change, and their lookback bars, from per-period bar counts.

Feature windows are measured in bars, not days, so dates alone cannot determine a sparse symbol's
lookback range or how long a correction affects its features. Bar counts per symbol and period
determine both exactly, and are much smaller than the bars themselves.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    lit,
    when,
)

from marketsift.operators.features import symbol_window

PERIOD_KEY = ["symbol", "period"]

_MAX_FILTER_KEYS = 500_000


def bar_counts(bars: DataFrame, is_changed: Column) -> DataFrame:
    """Count bars per symbol and ``period``, and locate the first and last changed bar.

    ``first_change`` and ``last_change`` are 1-based positions in the period, or null if unchanged.
    """
    row_number = F.row_number().over(Window.partitionBy(PERIOD_KEY).orderBy("date"))
    return (
        bars.withColumn("change", when(is_changed, row_number))
        .groupBy(PERIOD_KEY)
        .agg(
            count("*").alias("n_bars"),
            F.min("change").alias("first_change"),
            F.max("change").alias("last_change"),
        )
    )


def newest_counts(counts: DataFrame) -> DataFrame:
    """Merge counts taken at different times. Bars are never deleted, so the max is the latest."""
    value_columns = [name for name in counts.columns if name not in PERIOD_KEY]
    return counts.groupBy(PERIOD_KEY).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def select_periods_near_changes(counts: DataFrame, lookback: int) -> DataFrame:
    """Select the periods with a bar at most ``lookback`` bars before or after a changed bar.

    ``counts`` must hold all ``bar_counts`` of its symbols. Periods between two distant changes are
    skipped.
    """
    oldest_first = symbol_window("period")
    newest_first = symbol_window().orderBy(desc("period"))
    end = col("end")
    start = end - col("n_bars") + 1
    return (
        counts.withColumn("end", F.sum("n_bars").over(oldest_first))
        .withColumn("behind", F.max(start + col("last_change") - 1).over(oldest_first))
        .withColumn("ahead", F.min(start + col("first_change") - 1).over(newest_first))
        .where((start - col("behind") <= lookback) | (col("ahead") - end <= lookback))
        .select(PERIOD_KEY)
    )


def select_periods_with_lookback(
    counts: DataFrame, start: Column, lookback: int
) -> DataFrame:
    """Select the periods from ``start`` onward, plus those holding the prior ``lookback`` bars.

    ``counts`` must cover every period of its symbols.
    """
    n_earlier = when(col("period") < start, col("n_bars")).otherwise(0)
    n_between = (
        F.sum(n_earlier).over(symbol_window().orderBy(desc("period"))) - n_earlier
    )
    in_range = counts.withColumn("n_between", n_between).where(
        col("n_between") < lookback
    )
    return in_range.select(PERIOD_KEY)


def read_bars_for_periods(
    keys: DataFrame,
    read: Callable[[set[str]], DataFrame],
    max_keys: int = _MAX_FILTER_KEYS,
) -> DataFrame:
    """Read the bars for materialized (symbol, period) keys, given a reader of whole periods.

    Old periods are usually needed for only a few sparse or corrected symbols. Up to ``max_keys``
    such keys are broadcast, so the other bars in those periods are dropped before any shuffle.
    """
    key_counts = sorted(
        keys.groupBy("period").count().collect(), key=lambda row: row["count"]
    )
    running_totals = accumulate(n_symbols for _, n_symbols in key_counts)
    sparse = {
        period
        for (period, _), total in zip(key_counts, running_totals)
        if total <= max_keys
    }
    broadcast_keys = broadcast(keys.where(col("period").isin(sparse)))
    bars = read({period for period, _ in key_counts} - sparse)
    bars = bars.unionByName(read(sparse).join(broadcast_keys, PERIOD_KEY, "left_semi"))
    # Join on symbol alone so the feature windows can reuse the partitioning.
    periods = keys.groupBy("symbol").agg(collect_set("period").alias("periods"))
    is_requested = array_contains("periods", col("period"))
    return bars.join(periods, "symbol").where(is_requested).select(bars.columns)


def change_impact_report(counts: DataFrame, lookback: int) -> DataFrame:
    """Flag whether each ``bar_counts`` row has a change, and is within ``lookback`` bars of one."""
    in_range = select_periods_near_changes(counts, lookback).withColumn(
        "is_in_reach", lit(True)
    )
    return counts.join(in_range, PERIOD_KEY, "left").select(
        "symbol",
        col("period").cast("date"),
        "n_bars",
        isnotnull("first_change").alias("has_change"),
        isnotnull("is_in_reach").alias("is_in_reach"),
    )


def mark_affected(bars: DataFrame, is_changed: Column, lookback: int) -> DataFrame:
    """Add ``is_affected``, true for each changed bar and the ``lookback`` bars after it.

    Expects the bars of the periods returned by ``select_periods_near_changes``.
    """
    row_number = col("_number")
    last_change = F.max(when(is_changed, row_number)).over(symbol_window())
    return (
        bars.withColumn("_number", F.row_number().over(symbol_window()))
        .withColumn(
            "is_affected", (row_number - last_change <= lookback).eqNullSafe(True)
        )
        .drop("_number")
    )
