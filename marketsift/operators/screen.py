"""Daily screens of top-scoring symbols, with summary metrics and price histories."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    isnull,
    row_number,
    when,
)

from marketsift.functions.numeric import rounded
from marketsift.operators.features import symbol_window
from marketsift.operators.ranking import top_per_group, with_group_position
from marketsift.operators.signals import BRIEF_COLUMNS, MEASURES, SCORE, SIGNAL_KEY

HISTORY_DAYS = 365

# Maximum number of symbols to push down as an IN filter. Larger sets rely on the join alone.
_SYMBOLS_IN_FILTER = 1_000

SCREEN_COLUMNS = (
    *SIGNAL_KEY,
    *MEASURES,
    "is_52w_high",
    "is_52w_low",
    "flag_200d_cross_up",
    "flag_200d_cross_down",
    "event_flag_count",
    SCORE,
    "signal_rank",
)


def ranking_order(score: str = SCORE) -> list[Column]:
    """Return the sort order used by all rankings: rounded score descending, then symbol."""
    return [rounded(score).desc(), col("symbol").asc()]


def rank_all(signals: DataFrame, day: str = "run_date") -> DataFrame:
    """Add a per-day ``signal_rank`` to every signal row, with no top-N limit."""
    ranked = with_group_position(signals, [day], ranking_order())
    return ranked.select(
        *signals.columns, col("position").cast("int").alias("signal_rank")
    )


def top_signals(signals: DataFrame, size: int) -> DataFrame:
    """Return each day's top ``size`` rows with their ``signal_rank``, regardless of ``passed``."""
    return top_per_group(signals, ["run_date"], ranking_order(), size, "signal_rank")


def shortlist_signals(signals: DataFrame, size: int = 10) -> DataFrame:
    """Return a shortlist of each day's top rows, even if none meets the score threshold."""
    return top_signals(signals, size).select("signal_rank", *SIGNAL_KEY, *BRIEF_COLUMNS)


def screen(signals: DataFrame, size: int) -> DataFrame:
    """Return each day's top ``size`` rows among those that meet the score threshold."""
    return top_signals(signals.where("passed"), size)


def _daily_counts(signals: DataFrame) -> DataFrame:
    return signals.groupBy("run_date").agg(
        count("*").alias("n_symbols"), count_if("passed").alias("n_passed")
    )


def screen_table(signals: DataFrame, size: int) -> DataFrame:
    """Return the screen for display. ``n_passed`` includes symbols beyond the top ``size``."""
    with_counts = screen(signals, size).join(
        broadcast(_daily_counts(signals)), "run_date"
    )
    return with_counts.select(*SCREEN_COLUMNS, "n_passed")


def overview(signals: DataFrame, size: int) -> DataFrame:
    """Return daily counts, plus the maximum score and mean absolute z-score of each screen."""
    screen_stats = (
        screen(signals, size)
        .groupBy("run_date")
        .agg(
            count("*").alias("n_listed"),
            F.max(SCORE).alias("max_score"),
            avg(F.abs("z_ret_1d")).alias("mean_abs_z"),
        )
    )
    return (
        _daily_counts(signals)
        .join(broadcast(screen_stats), "run_date", "left")
        .fillna({"n_listed": 0})
    )


def screen_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of screens, classifying each row as "entered", "left", "moved" or "kept"."""
    join_keys = ["run_date", "symbol"]
    old, new = (
        df.select(*join_keys, "signal_rank", SCORE).toDF(
            *join_keys, f"{side}_rank", f"{side}_score"
        )
        for df, side in ((before, "old"), (after, "new"))
    )
    change_kind = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .when(col("old_rank") != col("new_rank"), "moved")
        .otherwise("kept")
    )
    return old.join(new, join_keys, "full").select(
        *join_keys,
        change_kind.alias("change_kind"),
        "old_rank",
        "new_rank",
        "old_score",
        "new_score",
    )


def _apply_pushdown_filters(
    prices: DataFrame, picks: DataFrame, include_later_bars: bool
) -> DataFrame:
    """Filter prices with literal predicates, which push down to the scan unlike join conditions."""
    start, end, n_picks = picks.agg(
        F.min("run_date"), F.max("run_date"), count("*")
    ).first()
    if start is None:
        return prices.limit(0)
    prices = prices.where(col("date") >= start - dt.timedelta(days=HISTORY_DAYS))
    if not include_later_bars:
        prices = prices.where(col("date") <= end)
    if n_picks > _SYMBOLS_IN_FILTER:
        return prices
    return prices.where(col("symbol").isin([row.symbol for row in picks.collect()]))


def price_history(
    picks: DataFrame, prices: DataFrame, include_later_bars: bool = False
) -> DataFrame:
    """Return closes and volumes for the year up to each materialized pick's run date."""
    picks = picks.select(*SIGNAL_KEY)
    bars = _apply_pushdown_filters(prices, picks, include_later_bars).join(
        picks, "symbol"
    )
    bars = bars.where(col("date") >= date_sub("run_date", HISTORY_DAYS))
    if not include_later_bars:
        bars = bars.where(col("date") <= col("run_date"))
    bar_no = row_number().over(symbol_window().partitionBy(*SIGNAL_KEY))
    return bars.select(*SIGNAL_KEY, "date", "close", "volume", bar_no.alias("bar_no"))
