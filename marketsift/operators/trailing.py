"""Trailing window statistics over each symbol's bars.

Frames are measured in bars, not days, and may be partial if the history is short. Nulls count
toward the frame size but are ignored in the aggregate, and a frame with no values yields null.

Spark's sliding windows re-aggregate the whole frame for every row, about 900 updates per bar for
the standard features. ``with_trailing_stats`` instead sorts each symbol's history in Spark and
computes the windows in NumPy, which is several times faster. ``trailing_stats_at_last_bar`` needs
only one frame per symbol, so it uses Spark's built-in aggregates.
"""

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, row_number, struct, when

from marketsift.functions import alias_columns, numeric
from marketsift.kernels import histories as kernels
from marketsift.kernels.histories import BAR_NO, Span, Statistic

ALL_PRECEDING = Span(oldest=2**31, newest=1)

_AGGREGATES = {
    kernels.mean: avg,
    kernels.deviation: numeric.deviation,
    kernels.median: F.median,
    kernels.maximum: F.max,
    kernels.minimum: F.min,
}


def last(n_bars: int) -> Span:
    """Return a frame of the last ``n_bars`` bars, including the current bar."""
    return Span(oldest=n_bars - 1, newest=0)


def before(n_bars: int) -> Span:
    """Return a frame of the ``n_bars`` bars preceding the current bar."""
    return Span(oldest=n_bars, newest=1)


def lookback_span(days: int) -> Span:
    """Return a frame of ``days - 1`` preceding bars, as lookback settings count the current bar."""
    return before(days - 1)


def mean(column: str, span: Span) -> Statistic:
    """Define a rolling mean."""
    return Statistic(kernels.mean, (column,), span)


def deviation(column: str, span: Span) -> Statistic:
    """Define a rolling population standard deviation, exactly 0 when all values are equal."""
    return Statistic(kernels.deviation, (column,), span)


def median(column: str, span: Span) -> Statistic:
    """Define an exact rolling median."""
    return Statistic(kernels.median, (column,), span)


def maximum(column: str, span: Span) -> Statistic:
    """Define a rolling maximum."""
    return Statistic(kernels.maximum, (column,), span)


def minimum(column: str, span: Span) -> Statistic:
    """Define a rolling minimum."""
    return Statistic(kernels.minimum, (column,), span)


def slope(y: str, x: str, span: Span, min_pairs: int) -> Statistic:
    """Define a rolling regression slope of ``y`` on ``x``.

    The slope is null if there are fewer than ``min_pairs`` pairs or ``x`` is constant.
    """
    return Statistic(partial(kernels.slope, min_pairs=min_pairs), (y, x), span)


def ewma(column: str, decay: float) -> Statistic:
    """Define an exponentially weighted moving average of all preceding values.

    The average is seeded with the first value. ``decay`` is the weight of the previous average.
    """
    return Statistic(
        partial(kernels.decayed_mean, decay=decay), (column,), ALL_PRECEDING
    )


def _added_column_types(
    bars: DataFrame, statistics: Mapping[str, Statistic], lagged: Mapping[str, str]
) -> dict[str, str]:
    types = dict(bars.dtypes)
    return {name: types[column] for name, column in lagged.items()} | dict.fromkeys(
        statistics, "double"
    )


def _to_ddl_schema(types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def with_trailing_stats(
    bars: DataFrame,
    statistics: Mapping[str, Statistic],
    lagged: Mapping[str, str] | None = None,
    order: str = "date",
) -> DataFrame:
    """Add a column per statistic. Bars must be unique by ``symbol`` and the date column ``order``.

    ``lagged`` maps additional output columns to the source columns to lag by one bar. Regardless of
    partition size, Python holds only one Arrow batch and the tail of one symbol's history.
    """
    lagged = lagged or {}
    added_types = _added_column_types(bars, statistics, lagged)
    stat_inputs = (
        column for statistic in statistics.values() for column in statistic.columns
    )
    inputs = struct(*dict.fromkeys([BAR_NO, order, *lagged.values(), *stat_inputs]))

    @arrow_udf(_to_ddl_schema(added_types))
    def compute_window_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernels.stream_window_fields(batches, order, statistics, lagged)

    bar_no = row_number().over(Window.partitionBy("symbol").orderBy(order))
    return (
        bars.select("symbol", *bars.drop("symbol").columns, bar_no.alias(BAR_NO))
        # Results depend on earlier rows, so mark the UDF nondeterministic to block filter pushdown.
        .withColumn("_added", compute_window_fields.asNondeterministic()(inputs))
        .withColumns({name: col("_added")[name] for name in added_types})
        .drop(BAR_NO, "_added")
    )


def trailing_stats_as_of(
    versions: DataFrame,
    statistics: Mapping[str, Statistic],
    lagged: Mapping[str, str],
    dates_as_of: Mapping[dt.date, Sequence[dt.date]],
) -> DataFrame:
    """Compute point-in-time ``with_trailing_stats`` rows from the versions known at each ``as_of``.

    ``dates_as_of`` maps each as-of date to the bar dates to return. Each version is shuffled once,
    not once per day it was valid. Python holds one Arrow batch and the rest of one symbol's versions.
    """
    replay = partial(
        kernels.replay_histories,
        dates_as_of=dates_as_of,
        statistics=statistics,
        lagged=lagged,
    )
    types = dict(versions.drop("symbol").dtypes) | _added_column_types(
        versions, statistics, lagged
    )
    schema = f"symbol string, as_of date, {_to_ddl_schema(types)}"
    return (
        versions.repartition("symbol")
        .sortWithinPartitions("symbol")
        .select("symbol", struct(*versions.drop("symbol").columns).alias("bar"))
        .mapInArrow(replay, schema)
    )


def trailing_stats_at_last_bar(
    bars: DataFrame, statistics: Mapping[str, Statistic], lagged: Mapping[str, str]
) -> DataFrame:
    """Return the ``with_trailing_stats`` row for each symbol's latest bar only."""
    max_offset = max(statistic.span.oldest for statistic in statistics.values())
    # Filtering directly on the row number would add a sort before the shuffle. That gains nothing,
    # because a symbol's bars are still spread across partitions at that point.
    offset = row_number().over(Window.partitionBy("symbol").orderBy(desc("date"))) - 1
    recent_bars = bars.withColumn("age", offset).where(col("age") <= max_offset)

    def mask_to_frame(span: Span, column: str) -> Column:
        return when(col("age").between(span.newest, span.oldest), col(column))

    aggs = {
        name: F.max(mask_to_frame(last(1), name))
        for name in bars.columns
        if name != "symbol"
    }
    aggs |= {
        name: F.max(mask_to_frame(before(1), column)) for name, column in lagged.items()
    }
    for name, (kernel, (column,), span) in statistics.items():
        aggs[name] = _AGGREGATES[kernel](mask_to_frame(span, column))
    return recent_bars.groupBy("symbol").agg(*alias_columns(aggs))
