"""Data quality checks for price completeness and validity. Run these before relying on signals."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    zeroifnull,
)

from marketsift.functions import literal_array
from marketsift.operators.bars import conform_prices
from marketsift.operators.calendars import with_day_index
from marketsift.operators.features import symbol_window


def _quality_checks() -> dict[str, Column]:
    price_cols = ("open", "high", "low", "close")
    return {
        "n_incomplete": greatest(*map(isnull, (*price_cols, "volume"))),
        "n_bad_sign": (least(*price_cols) <= 0) | (col("volume") < 0),
        "n_bad_range": (col("high") < greatest(*price_cols))
        | (col("low") > least(*price_cols)),
        "n_zero_volume": col("volume") == 0,
    }


def bar_quality(snapshots: DataFrame, universe: DataFrame) -> DataFrame:
    """Count raw rows, conformed bars and failures per check for each symbol in either input."""
    checks = _quality_checks()
    raw_counts = snapshots.groupBy("symbol").agg(
        count("*").alias("n_raw"), count_if(isnull("date")).alias("n_undated")
    )
    bar_stats = (
        conform_prices(snapshots)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
        )
    )
    members = universe.select("symbol", lit(True).alias("in_universe"))
    report = members.join(
        raw_counts.join(bar_stats, "symbol", "left"), "symbol", "full"
    )
    return report.fillna(
        {"in_universe": False}
        | dict.fromkeys(["n_raw", "n_undated", "n_bars", *checks], 0)
    )


def find_missing_bars(
    prices: DataFrame, members: DataFrame, trading_days: list[dt.date]
) -> DataFrame:
    """Find gaps of consecutive trading days with no bar, starting from each member's first bar.

    Gaps are derived from the day indexes of adjacent bars, which avoids generating a row per
    missing day. ``resumed_on`` is null if the feed is still stale. A member with no bars has a
    single gap spanning all trading days.
    """
    bars = with_day_index(prices.select("symbol", "date"), "date", trading_days)
    gap_bounds = (
        members.select("symbol")
        .join(bars, "symbol", "left")
        .select(
            "symbol",
            zeroifnull(col("day_no") + 1).alias("start"),
            lead("day_no", default=len(trading_days))
            .over(symbol_window())
            .alias("stop"),
        )
    )
    days = literal_array(trading_days, "date")
    start = col("start")
    stop = col("stop")
    return gap_bounds.where(stop > start).select(
        "symbol",
        get(days, start).alias("gap_start"),
        get(days, stop - 1).alias("gap_end"),
        (stop - start).alias("n_missing"),
        get(days, stop).alias("resumed_on"),
    )
