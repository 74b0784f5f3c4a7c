"""Batch evaluation of screen requests, each with its own date, threshold and symbol."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    nanvl,
    when,
)

from marketsift.functions.dates import parse_date
from marketsift.functions.numeric import COMPARISON_DECIMALS, rounded
from marketsift.functions.text import null_if_empty
from marketsift.operators.screen import top_signals
from marketsift.operators.signals import SCORE
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.scratch import materialize

_BAND_DECIMALS = 2


def _min_passing_score(threshold: Column) -> Column:
    """Round a threshold up to the score precision. This does not change which rows pass."""
    nearest = rounded(threshold)
    return when(nearest >= threshold, nearest).otherwise(
        rounded(nearest + 10.0**-COMPARISON_DECIMALS)
    )


def _pass_counts(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Count total and passing signals for each distinct requested day and threshold (``level``).

    Thresholds are sorted together with the day's distinct rounded scores, so a running sum gives
    the number of rows at or above each one. The sum is partitioned into narrow score bands, so the
    per-day window only processes band totals.
    """
    observed = scores.select(
        "day", rounded(SCORE).alias("level"), lit(False).alias("is_asked")
    )
    requested = requests.select("day", "level", lit(True).alias("is_asked")).where(
        isnotnull("day")
    )
    levels = (
        observed.unionByName(requested)
        .groupBy("day", "level")
        .agg(
            count_if(~col("is_asked")).alias("n_rows"),
            bool_or("is_asked").alias("is_asked"),
        )
    )
    levels = levels.withColumn(
        "band", rounded(greatest("level", lit(0.0)), _BAND_DECIMALS)
    )
    day_window = Window.partitionBy("day")
    n_rows = F.sum("n_rows")
    bands = (
        levels.groupBy("day", "band")
        .agg(n_rows.alias("n_rows"))
        .select(
            "day",
            "band",
            (n_rows.over(day_window.orderBy(desc("band"))) - col("n_rows")).alias(
                "n_higher"
            ),
            n_rows.over(day_window).alias("n_signals"),
        )
    )
    band_window = Window.partitionBy("day", "band").orderBy(desc("level"))
    return (
        levels.join(bands, ["day", "band"])
        .withColumn("n_passed", col("n_higher") + n_rows.over(band_window))
        .where("is_asked")
        .select("day", "level", "n_passed", "n_signals")
    )


def answer_requests(
    requests: DataFrame,
    signals: DataFrame,
    latest_date: dt.date | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each request's ``status``, count of passing symbols and, if "ok", the selected row.

    A blank date defaults to ``latest_date``, a missing threshold to ``settings.min_score`` and a
    missing symbol to the top-ranked one. The other statuses are "bad_date", "no_signals",
    "empty_screen" and "not_on_screen".
    """
    raw_date = null_if_empty("run_date")
    parsed_requests = requests.select(
        "request_id",
        "run_date",
        "symbol",
        when(raw_date.isNull(), lit(latest_date))
        .otherwise(parse_date(raw_date))
        .alias("day"),
        _min_passing_score(
            coalesce(nanvl("min_score", lit(None)), lit(settings.min_score))
        ).alias("level"),
    )
    scores = materialize(signals.select("run_date", "symbol", SCORE))
    counts = materialize(
        _pass_counts(parsed_requests, scores.withColumnRenamed("run_date", "day"))
    )

    # For any threshold, the screen is a prefix of the day's unfiltered top-N ranking. The top row
    # is duplicated with a null join key to match requests that do not specify a symbol.
    lookup_keys = when(col("signal_rank") == 1, array("symbol", lit(None))).otherwise(
        array("symbol")
    )
    rank_lookup = top_signals(scores, settings.screen_size).select(
        col("run_date").alias("listed_on"),
        explode(lookup_keys).alias("asked_as"),
        col("symbol").alias("picked_symbol"),
        "signal_rank",
        SCORE,
    )
    join_conditions = [
        col("day") == col("listed_on"),
        equal_null("symbol", "asked_as"),
        rounded(SCORE) >= col("level"),
    ]
    status = (
        when(isnull("day"), "bad_date")
        .when(col("n_signals") == 0, "no_signals")
        .when(col("n_passed") == 0, "empty_screen")
        .when(isnull("picked_symbol"), "not_on_screen")
        .otherwise("ok")
    )
    return (
        parsed_requests.join(counts, ["day", "level"], "left")
        .join(broadcast(rank_lookup), join_conditions, "left")
        .select(
            "request_id",
            coalesce(col("day").cast("string"), "run_date").alias("run_date_text"),
            status.alias("status"),
            "n_passed",
            "picked_symbol",
            "signal_rank",
            SCORE,
        )
    )
