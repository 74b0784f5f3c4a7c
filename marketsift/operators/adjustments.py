"""Detect stock splits and their effect on signals computed from unadjusted prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    try_divide,
    when,
)

from marketsift.functions.numeric import rounded, simple_return
from marketsift.operators.features import symbol_window, lag_by_symbol
from marketsift.operators.signals import SCORE, SIGNAL_KEY, compute_signals
from marketsift.settings import DEFAULTS, Settings

# Smaller changes in the adjustment factor are treated as dividends.
MIN_SPLIT_RATIO = 1.25

_ADJUSTED_DECIMALS = 8


def _adjustment_factor() -> Column:
    return when(
        (col("close") > 0) & (col("adj_close") > 0), try_divide("adj_close", "close")
    )


def detect_split_events(prices: DataFrame) -> DataFrame:
    """Detect splits and reverse splits from jumps in the ratio of adjusted to raw close."""
    factor_changes = (
        prices.withColumn("factor", _adjustment_factor())
        .where(isnotnull("factor"))
        .select(
            "symbol",
            "date",
            lag_by_symbol("date").alias("prev_date"),
            try_divide("factor", lag_by_symbol("factor")).alias("split_ratio"),
            simple_return("close", lag_by_symbol("close")).alias("raw_return"),
            simple_return("adj_close", lag_by_symbol("adj_close")).alias(
                "adjusted_return"
            ),
        )
    )
    ratio = rounded("split_ratio")
    kind = when(ratio >= MIN_SPLIT_RATIO, "split").when(
        ratio <= 1 / MIN_SPLIT_RATIO, "reverse_split"
    )
    return factor_changes.where(kind.isNotNull()).select(
        "symbol",
        "date",
        "prev_date",
        kind.alias("kind"),
        "split_ratio",
        "raw_return",
        "adjusted_return",
    )


def adjustment_errors(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return bars that pass only on raw prices ("false_alarm") or only when adjusted ("missed")."""
    last_known_factor = last(_adjustment_factor(), ignorenulls=True).over(
        symbol_window()
    )
    is_ever_adjusted = bool_or(col("factor") != 1).over(Window.partitionBy("symbol"))
    affected_bars = (
        bars.withColumn("factor", coalesce(last_known_factor, lit(1.0)))
        .withColumn("is_ever_adjusted", is_ever_adjusted)
        .where("is_ever_adjusted")
        .drop("is_ever_adjusted")
    )
    # Carry the raw results through the second scoring pass to avoid a join.
    factor = col("factor")
    adjusted_bars = compute_signals(affected_bars, settings).select(
        "symbol",
        col("run_date").alias("date"),
        *(
            rounded(factor * col(name), _ADJUSTED_DECIMALS).alias(name)
            for name in ("high", "low", "close")
        ),
        rounded(try_divide("volume", factor), _ADJUSTED_DECIMALS).alias("volume"),
        "factor",
        col(SCORE).alias("raw_score"),
        col("passed").alias("raw_passed"),
    )
    return (
        compute_signals(adjusted_bars, settings)
        .where(col("passed") != col("raw_passed"))
        .select(
            *SIGNAL_KEY,
            when(col("raw_passed"), "false_alarm").otherwise("missed").alias("verdict"),
            "raw_score",
            col(SCORE).alias("adjusted_score"),
            "factor",
        )
    )
