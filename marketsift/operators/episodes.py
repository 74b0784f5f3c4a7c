"""Per-symbol summaries of multi-bar periods: trends, anomaly streaks and weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lead,
    max_by,
    min_by,
    row_number,
    signum,
    struct,
    when,
)

from marketsift.functions.dates import week_start
from marketsift.functions.numeric import rounded, simple_return
from marketsift.operators.features import symbol_window, moving_averages, lag_by_symbol
from marketsift.operators.ranking import top_per_group
from marketsift.operators.screen import ranking_order
from marketsift.operators.signals import SCORE
from marketsift.operators.trailing import with_trailing_stats

# Both averages are equal for a symbol's first 50 bars; the tolerance prevents false crossovers.
_CROSSOVER_TOLERANCE = 1e-7


def average_crossovers(bars: DataFrame) -> DataFrame:
    """Find fast/slow moving average crossovers, with the length and return of each new trend."""
    averages = with_trailing_stats(
        bars.select("symbol", "date", "close"), moving_averages()
    )
    crossovers = (
        averages.withColumn(
            "is_above", col("sma_50") - col("sma_200") > _CROSSOVER_TOLERANCE
        )
        .withColumns(
            {
                "was_above": lag_by_symbol("is_above"),
                "bar_no": row_number().over(symbol_window()),
            }
        )
        .where(col("is_above") != col("was_above"))
    )
    return crossovers.select(
        "symbol",
        "date",
        when(col("is_above"), "up").otherwise("down").alias("direction"),
        "sma_50",
        "sma_200",
        lead("date").over(symbol_window()).alias("next_cross_date"),
        (lead("bar_no").over(symbol_window()) - col("bar_no")).alias("n_bars"),
        simple_return(lead("close").over(symbol_window()), "close").alias(
            "trend_return"
        ),
    )


def _return_over_group() -> Column:
    """Aggregate signal rows into the return from the close before the group to its last close."""
    return simple_return(max_by("close", "run_date"), min_by("close_d2", "run_date"))


def anomaly_streaks(signals: DataFrame) -> DataFrame:
    """Group each symbol's consecutive passing bars into streaks, with peak score and return."""
    window = symbol_window("run_date")
    with_streak_ids = signals.withColumns(
        {
            "streak_no": count_if(~col("passed")).over(window),
            "is_last_bar": lead("run_date").over(window).isNull(),
        }
    )
    peak = F.min(struct(-rounded(SCORE), "run_date", SCORE))
    streaks = (
        with_streak_ids.where("passed")
        .groupBy("symbol", "streak_no")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            count("*").cast("int").alias("n_bars"),
            peak["run_date"].alias("peak_date"),
            peak[SCORE].alias("peak_score"),
            _return_over_group().alias("streak_return"),
            bool_or("is_last_bar").alias("is_ongoing"),
        )
    )
    return streaks.drop("streak_no")


def weekly_recap(signals: DataFrame, stories: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each week's ``top_n`` symbols by total anomaly score, with return and news metrics."""
    weekly_signals = signals.groupBy(
        week_start("run_date").alias("week_start"), "symbol"
    ).agg(
        F.sum(SCORE).alias("week_score"),
        count("*").cast("int").alias("n_bars"),
        count_if("passed").cast("int").alias("n_passed"),
        _return_over_group().alias("week_return"),
    )
    weekly_news = stories.groupBy(
        week_start("news_date").alias("week_start"), "symbol"
    ).agg(
        count("*").alias("n_stories"),
        F.sum(signum("sentiment").cast("int")).alias("net_tone"),
    )
    return (
        top_per_group(
            weekly_signals,
            ["week_start"],
            ranking_order("week_score"),
            top_n,
            "week_rank",
        )
        .join(weekly_news, ["week_start", "symbol"], "left")
        .fillna(0, ["n_stories", "net_tone"])
        .select(
            "week_start",
            "symbol",
            "week_rank",
            "week_score",
            "n_bars",
            "n_passed",
            "week_return",
            "n_stories",
            "net_tone",
        )
    )
