"""Daily cross-sectional statistics, computed without shuffling a whole day to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from marketsift.functions import alias_columns
from marketsift.functions.numeric import rounded
from marketsift.operators import trailing
from marketsift.operators.features import symbol_window
from marketsift.operators.ranking import exact_median, with_group_position
from marketsift.operators.signals import SCORE
from marketsift.operators.universe import with_sectors
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.scratch import materialize

STRENGTH_BARS = 60
MIN_BETA_PAIRS = 20

_STRENGTH_DECIMALS = 9


def relative_strength(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Percent-rank 60-bar returns within each day and classify them as top, middle or bottom."""
    close = col("close")
    lagged_close = lag("close", STRENGTH_BARS).over(symbol_window())
    ret_60 = when((close > 0) & (lagged_close > 0), try_divide(close, lagged_close) - 1)
    returns = materialize(
        bars.select("symbol", "date", ret_60.alias("ret_60")).dropna()
    )
    rounded_returns = returns.withColumn("level", rounded("ret_60", _STRENGTH_DECIMALS))
    ranked = with_group_position(rounded_returns, ["date"], ["level", "symbol"])

    ties = (
        ranked.groupBy("date", "level")
        .agg(F.min("position").alias("shared_position"), count("*").alias("n_tied"))
        .where(col("n_tied") > 1)
    )
    n_smaller = coalesce("shared_position", "position") - 1
    rs_pct = coalesce(try_divide(n_smaller, col("group_size") - 1), lit(0.5))
    rs_class = (
        when(rs_pct >= settings.rs_top_pct, "top")
        .when(rs_pct <= settings.rs_bottom_pct, "bottom")
        .otherwise("middle")
    )
    return ranked.join(materialize(ties), ["date", "level"], "left").select(
        "symbol", "date", "ret_60", rs_pct.alias("rs_pct"), rs_class.alias("rs_class")
    )


def market_breadth(signals: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, 52-week highs/lows, median return and uptrend share."""
    breadth_inputs = materialize(
        signals.select(
            "symbol",
            "run_date",
            "ret_1d",
            "is_52w_high",
            "is_52w_low",
            "above_200_curr",
        )
    )
    daily_stats = breadth_inputs.groupBy("run_date").agg(
        count("*").alias("n_symbols"),
        count_if(col("ret_1d") > 0).alias("n_up"),
        count_if(col("ret_1d") < 0).alias("n_down"),
        count_if("is_52w_high").alias("n_highs"),
        count_if("is_52w_low").alias("n_lows"),
        avg(col("above_200_curr").cast("int")).alias("share_above_200"),
    )
    medians = exact_median(breadth_inputs, ["run_date"], "ret_1d", "median_return")
    ad_line = F.sum(col("n_up") - col("n_down")).over(Window.orderBy("run_date"))
    return daily_stats.join(medians, "run_date", "left").withColumn(
        "advance_decline_line", ad_line
    )


def sector_rollup(signals: DataFrame, universe: DataFrame) -> DataFrame:
    """Aggregate daily signals by sub-sector, sector and market; rolled-up dimensions are "ALL"."""
    # Pre-aggregate by sub-sector so the grouping sets don't triple the full input.
    sub_sectors = (
        with_sectors(signals, universe)
        .groupBy("run_date", "sector", "sub_sector")
        .agg(
            count("*").alias("n_symbols"),
            count_if("passed").alias("n_passed"),
            F.sum("ret_1d").alias("return_sum"),
            count("ret_1d").alias("n_returns"),
            F.max(SCORE).alias("max_score"),
            F.min(struct(-rounded(SCORE), "symbol")).alias("best"),
        )
    )
    grouping_sets = [
        ["run_date", "sector", "sub_sector"],
        ["run_date", "sector"],
        ["run_date"],
    ]
    aggregations = {
        "n_symbols": F.sum("n_symbols"),
        "n_passed": F.sum("n_passed"),
        "mean_return": try_divide(F.sum("return_sum"), F.sum("n_returns")),
        "max_score": F.max("max_score"),
        "top_symbol": F.min("best")["symbol"],
    }
    group_level = (
        when(isnull("sector"), "market")
        .when(isnull("sub_sector"), "sector")
        .otherwise("sub_sector")
    )
    return (
        sub_sectors.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*alias_columns(aggregations))
        .select(
            "run_date",
            group_level.alias("group_level"),
            "sector",
            "sub_sector",
            *aggregations
        )
        .fillna("ALL", ["sector", "sub_sector"])
    )


def sector_relative_moves(
    returns: DataFrame, universe: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's trailing ``beta`` to its sector and its residual return ``own_ret``."""
    symbol_returns = materialize(
        with_sectors(returns, universe).select("symbol", "run_date", "sector", "ret_1d")
    )
    sector_day_key = ["run_date", "sector"]
    medians = exact_median(symbol_returns, sector_day_key, "ret_1d", "sector_ret")
    joined = symbol_returns.join(materialize(medians), sector_day_key, "left")
    beta = trailing.slope(
        "ret_1d",
        "sector_ret",
        trailing.lookback_span(settings.ret_lookback_days),
        MIN_BETA_PAIRS,
    )
    residual_return = col("ret_1d") - col("beta") * col("sector_ret")
    return trailing.with_trailing_stats(
        joined, {"beta": beta}, order="run_date"
    ).withColumn("own_ret", residual_return)
