"""Evaluate score thresholds, lookback windows and flags over the full price history."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    trunc,
    when,
)

from marketsift.functions.numeric import rounded, simple_return
from marketsift.operators.features import (
    PREVIOUS_BAR_COLUMNS,
    baseline_statistics,
    symbol_window,
    moving_averages,
)
from marketsift.operators.ranking import exact_median
from marketsift.operators.signals import FLAGS, SCORE, compute_signals, score_features
from marketsift.operators.trailing import with_trailing_stats
from marketsift.operators.universe import with_sectors
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.scratch import materialize

MAX_THRESHOLD_TENTHS = 100
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_QUANTILE_ACCURACY = 10_000


def _fill_missing_combinations(
    results: DataFrame, count_cols: Sequence[str], **dimensions: Sequence
) -> DataFrame:
    """Return a row for every combination of dimension values, filling missing counts with 0."""
    grid = results.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.join(results, list(dimensions), "left").fillna(0, list(count_cols))


def threshold_sweep(signals: DataFrame, screen_size: int) -> DataFrame:
    """Count the signals that would pass at each score threshold from 0.0 to 10.0.

    Each row is counted once, at the highest threshold it meets. Only the aggregated counts are
    then exploded to the lower thresholds.
    """
    level = floor(rounded(rounded(SCORE) * 10)).try_cast("int")
    levels = signals.select("symbol", "run_date", level.alias("level")).where(
        col("level") >= 0
    )
    level_counts = materialize(
        levels.groupingSets(
            [["run_date", "level"], ["symbol"]], "run_date", "level", "symbol"
        ).agg(count("*").alias("n_rows"), F.max("level").alias("highest"))
    ).withColumn("min_score_tenths", explode(sequence(lit(0), "highest")))

    # Rows from the symbol grouping set have a null run_date, so they form a separate group.
    daily_counts = level_counts.groupBy("min_score_tenths", "run_date").agg(
        F.sum(when(isnotnull("run_date"), col("n_rows")).otherwise(0)).alias(
            "n_passed"
        ),
        count("symbol").alias("n_symbols"),
    )
    totals = daily_counts.groupBy("min_score_tenths").agg(
        F.sum("n_passed").alias("n_passed"),
        F.sum("n_symbols").alias("n_symbols"),
        count("run_date").alias("n_dates"),
        count_if(col("n_passed") > screen_size).alias("n_dates_over_50"),
        F.sum(least("n_passed", lit(screen_size))).alias("n_listed"),
    )
    return _fill_missing_combinations(
        totals, totals.columns[1:], min_score_tenths=range(MAX_THRESHOLD_TENTHS + 1)
    )


def lookback_sweep(
    bars: DataFrame,
    settings: Settings = DEFAULTS,
    short_lookbacks: Sequence[int] = (20, 60, 120),
    long_lookbacks: Sequence[int] = (126, 252),
) -> DataFrame:
    """Count flags for each lookback pair, and the passing rows that also pass under ``settings``.

    Each distinct statistic is computed once, in a single pass over the price history.
    """
    trials = {
        (short, long): baseline_statistics(
            replace(
                settings,
                ret_lookback_days=short,
                vol_lookback_days=short,
                price_lookback_days=long,
            )
        )
        for short, long in product(short_lookbacks, long_lookbacks)
    }
    column_by_stat = {
        statistic: name for name, statistic in baseline_statistics(settings).items()
    }
    for statistics in trials.values():
        for statistic in statistics.values():
            column_by_stat.setdefault(statistic, f"statistic_{len(column_by_stat)}")
    required_stats = moving_averages() | {
        name: statistic for statistic, name in column_by_stat.items()
    }
    features = with_trailing_stats(
        bars.drop("open", "adj_close"), required_stats, PREVIOUS_BAR_COLUMNS
    )

    trial_features = (
        struct(
            lit(short).alias("short_lookback"),
            lit(long).alias("long_lookback"),
            *(
                col(column_by_stat[statistic]).alias(name)
                for name, statistic in statistics.items()
            ),
        )
        for (short, long), statistics in trials.items()
    )
    per_trial = score_features(features, settings).select(
        *(
            name
            for name in features.columns
            if name not in ("date", *column_by_stat.values())
        ),
        col("passed").alias("passed_as_set"),
        inline(array(*trial_features)),
    )
    count_conditions = {
        "n_large_move": col("flag_large_move"),
        "n_high_rvol": col("flag_high_rvol"),
        "n_confirmed_high": col("flag_52w_high"),
        "n_confirmed_low": col("flag_52w_low"),
        "n_passed": col("passed"),
        "n_shared": col("passed") & col("passed_as_set"),
    }
    totals = (
        score_features(per_trial, settings)
        .groupBy("short_lookback", "long_lookback")
        .agg(
            *(count_if(flag).alias(name) for name, flag in count_conditions.items()),
            avg(SCORE).alias("mean_score"),
        )
    )
    return _fill_missing_combinations(
        totals,
        list(count_conditions),
        short_lookback=short_lookbacks,
        long_lookback=long_lookbacks,
    )


def _forward_return(horizon: int) -> Column:
    close = col("close")
    future_close = lead("close", horizon).over(symbol_window())
    return when((close > 0) & (future_close > 0), simple_return(future_close, close))


def forward_returns(
    bars: DataFrame, settings: Settings = DEFAULTS, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarise forward returns by flag and horizon (in bars), with "all_bars" as the baseline."""
    return_cols = {
        f"return_{horizon}": _forward_return(horizon) for horizon in horizons
    }
    events = array(lit("all_bars"), *(when(col(flag), flag) for flag in FLAGS))
    by_horizon = map_from_arrays(lit(list(horizons)), array(*return_cols))
    event_returns = (
        materialize(
            compute_signals(bars.withColumns(return_cols), settings).select(
                "symbol", *FLAGS, *return_cols
            )
        )
        .withColumn("event_name", explode(events))
        .where(isnotnull("event_name"))
        .select(
            "symbol",
            "event_name",
            explode(by_horizon).alias("horizon", "forward_return"),
        )
    )
    group_cols = ["event_name", "horizon"]
    totals = event_returns.groupBy(*group_cols).agg(
        count("forward_return").alias("n_events"),
        count_if(col("forward_return") > 0).alias("n_up"),
        avg("forward_return").alias("mean_return"),
    )
    medians = exact_median(event_returns, group_cols, "forward_return", "median_return")
    results = totals.join(medians, group_cols, "left")
    return _fill_missing_combinations(
        results, ["n_events", "n_up"], event_name=["all_bars", *FLAGS], horizon=horizons
    )


def score_quantiles(signals: DataFrame, universe: DataFrame) -> DataFrame:
    """Estimate quantiles of the score, absolute z-score and relative volume per sector and month.

    The quantile sketches merge across tasks, with a relative rank error of at most about 1/10,000.
    """
    metrics = {"score": col(SCORE), "abs_z": F.abs("z_ret_1d"), "rvol": col("rvol_60")}
    summaries = (
        struct(
            lit(name).alias("metric"),
            count(value).alias("n_values"),
            percentile_approx(
                value, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name, value in metrics.items()
    )
    return (
        with_sectors(signals, universe)
        .groupBy("sector", trunc("run_date", "month").alias("month_start"))
        .agg(array(*summaries).alias("summaries"))
        .select("sector", "month_start", inline("summaries"))
        .where(col("n_values") > 0)
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
