"""Windowed news aggregations: sliding sentiment windows and sessionized coverage bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, window
from pyspark.sql.streaming import StreamingQuery

from marketsift.functions.dates import add_hours, utc_date
from marketsift.functions.sentiment import sentiment_skew, tone_counts
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize
from marketsift.sources.tables import UpsertTable
from marketsift.streaming.feed import StreamContext
from marketsift.streaming.news import stream_distinct_articles

WINDOW_LENGTH = "72 hours"
WINDOW_SLIDE = "24 hours"
BURST_GAP_HOURS = 2
MIN_BURST_ARTICLES = 3

_WINDOWS_SCHEMA = """
    symbol string, window_start timestamp, window_end timestamp,
    n_articles bigint, n_positive bigint, n_negative bigint, skew string
"""
_BURSTS_SCHEMA = """
    symbol string, burst_start timestamp, burst_end timestamp,
    n_articles bigint, sentiment_sum bigint
"""
_SLOTS_SCHEMA = f"{_BURSTS_SCHEMA}, slot timestamp"


def _get_time_partitioned_table(
    lake: Lake, name: str, schema: str, time_col: str
) -> UpsertTable:
    return lake.upsert_table(
        f"live/{name}", schema, lake.by_period(utc_date(time_col)), "symbol", time_col
    )


def _get_windows_table(lake: Lake) -> UpsertTable:
    return _get_time_partitioned_table(
        lake, "sentiment_windows", _WINDOWS_SCHEMA, "window_start"
    )


def start_sentiment_windows(feed: StreamContext) -> StreamingQuery:
    """Count articles by symbol and sentiment in three-day windows starting every UTC midnight."""
    articles_df = stream_distinct_articles(feed).withColumn(
        "time", coalesce("published_ts", "fetched_at")
    )
    windows_df = (
        articles_df.groupBy("symbol", window("time", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(count("*").alias("n_articles"), *tone_counts())
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "skew": sentiment_skew(),
            }
        )
    )
    return feed.update(
        "sentiment_windows", windows_df, _get_windows_table(feed.lake).upsert
    )


def sentiment_windows(lake: Lake) -> DataFrame:
    """Read all non-empty sentiment windows, including those still open."""
    return _get_windows_table(lake).read()


def sessionize_slots(slots_df: DataFrame) -> DataFrame:
    """Merge each symbol's slots into sessions, splitting on gaps of ``BURST_GAP_HOURS`` or more."""
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    is_new_session = col("burst_start") >= add_hours(
        lag("burst_end").over(symbol_window), BURST_GAP_HOURS
    )
    return (
        slots_df.withColumn("after_gap", is_new_session)
        .withColumn("session_no", count_if("after_gap").over(symbol_window))
        .groupBy("symbol", "session_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_articles").alias("n_articles"),
            F.sum("sentiment_sum").alias("sentiment_sum"),
        )
        .drop("session_no")
    )


def _get_sessions_table(lake: Lake) -> UpsertTable:
    return _get_time_partitioned_table(
        lake, "news_sessions", _BURSTS_SCHEMA, "burst_end"
    )


def _spans(df: DataFrame) -> DataFrame:
    return df.groupBy("symbol").agg(
        F.min("burst_start").alias("since"), F.max("burst_end").alias("until")
    )


def _rebuild_affected_sessions(
    changed_df: DataFrame, slots_table: UpsertTable, sessions_table: UpsertTable
) -> None:
    """Recompute sessions within the session gap of the changed time range from stored slots."""
    start_date_expr = utc_date(add_hours(F.min("burst_start"), -BURST_GAP_HOURS))
    start_date = changed_df.agg(start_date_expr).first()[0]
    if start_date is None:
        return
    is_within_gap = (add_hours("burst_end", BURST_GAP_HOURS) > col("since")) & (
        add_hours("burst_start", -BURST_GAP_HOURS) < col("until")
    )
    recent_sessions_df = sessions_table.read_periods(start_date)
    stale_sessions_df = materialize(
        recent_sessions_df.join(_spans(changed_df), "symbol").where(is_within_gap)
    )
    affected_df = stale_sessions_df.select(sessions_table.columns).union(
        changed_df.select(sessions_table.columns)
    )
    date_range = affected_df.agg(start_date_expr, utc_date(F.max("burst_end"))).first()
    affected_slots_df = (
        slots_table.read_periods(*date_range)
        .join(_spans(affected_df), "symbol")
        .where(col("burst_start").between(col("since"), col("until")))
    )
    sessions_table.replace(stale_sessions_df, sessionize_slots(affected_slots_df))


def start_news_bursts(feed: StreamContext) -> StreamingQuery:
    """Maintain per-symbol sessions of articles published less than two hours apart.

    Spark's session windows must either drop late rows or re-emit every session. Instead, articles
    are pre-aggregated into tumbling windows (slots) as long as the session gap, so each slot falls
    within one session, and the slots around each change are then sessionized. A late article can
    thus merge two stored bursts, and a symbol has at most twelve slots a day regardless of volume.
    """
    slots_table = _get_time_partitioned_table(
        feed.lake, "news_slots", _SLOTS_SCHEMA, "slot"
    )
    slot_counts_df = (
        stream_distinct_articles(feed)
        .groupBy("symbol", window("published_ts", f"{BURST_GAP_HOURS} hours"))
        .agg(
            F.min("published_ts").alias("burst_start"),
            F.max("published_ts").alias("burst_end"),
            count("*").alias("n_articles"),
            F.sum("sentiment").alias("sentiment_sum"),
        )
        .withColumn("slot", col("window.start"))
    )

    def update_sessions(batch_df: DataFrame) -> None:
        changed_df = materialize(batch_df)
        slots_table.upsert(changed_df)
        _rebuild_affected_sessions(
            changed_df, slots_table, _get_sessions_table(feed.lake)
        )

    return feed.update("news_bursts", slot_counts_df, update_sessions)


def news_bursts(lake: Lake) -> DataFrame:
    """Read sessions with at least ``MIN_BURST_ARTICLES`` articles, including those still open."""
    return (
        _get_sessions_table(lake).read().where(col("n_articles") >= MIN_BURST_ARTICLES)
    )
