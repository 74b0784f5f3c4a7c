"""Test rolling statistics against plain Python and native Spark window frames."""

import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    percentile,
    stddev_pop,
    when,
)

from marketsift.kernels import histories as kernels
from marketsift.operators import indicators, trailing
from tests.builders import day, collect_sorted, make_df
from tests.comparison import assert_same_rows

REFERENCE_STATISTICS = {
    trailing.mean: statistics.fmean,
    trailing.deviation: statistics.pstdev,
    trailing.median: statistics.median,
    trailing.maximum: max,
    trailing.minimum: min,
}
HISTORIES_TYPE = pa.list_(pa.struct({"date": pa.date32(), "x": pa.float64()}))


def extend(
    series: list[list[float | None]], statistic: kernels.Statistic
) -> list[list[float | None]]:
    """Compute a statistic over each symbol's values, passing them to the kernel newest first."""
    histories = [
        [{"date": day(i - 21_000), "x": x} for i, x in enumerate(values)][::-1]
        for values in series
    ]
    histories_with_stats = kernels.add_window_fields(
        pa.array(histories, HISTORIES_TYPE), "date", {"result": statistic}, {}
    )
    return [
        [row["result"] for row in history]
        for history in histories_with_stats.to_pylist()
    ]


@pytest.mark.parametrize("statistic", REFERENCE_STATISTICS)
@settings(database=None, deadline=None, derandomize=True, max_examples=60)
@given(
    series=st.lists(
        st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=12),
        min_size=1,
        max_size=4,
    ),
    span=(
        st.builds(trailing.last, st.integers(1, 5))
        | st.builds(trailing.before, st.integers(1, 5))
    ),
)
def test_statistics_respect_window_frame_and_symbol_boundaries(statistic, series, span):
    for values, results in zip(
        series, extend(series, statistic("x", span)), strict=True
    ):
        for row_index, result in enumerate(results):
            non_null_values = [
                x
                for x in values[
                    max(0, row_index - span.oldest) : row_index - span.newest + 1
                ]
                if x is not None
            ]
            assert result == (
                pytest.approx(
                    REFERENCE_STATISTICS[statistic](non_null_values), abs=1e-8
                )
                if non_null_values
                else None
            )


def test_outlier_does_not_affect_stddev_after_leaving_window():
    (stddevs,) = extend(
        [[1e15] + [0.1] * 10], trailing.deviation("x", trailing.before(7))
    )
    assert stddevs[7] > 0
    assert stddevs[8:] == [0, 0, 0]


def test_results_are_independent_of_other_symbols_in_batch():
    values, other_values = np.random.default_rng(1).lognormal(size=(2, 3000)).tolist()
    for statistic in REFERENCE_STATISTICS:
        spec = statistic("x", trailing.before(59))
        assert (
            extend([other_values[:1234], values], spec)[1] == extend([values], spec)[0]
        )


def test_ewma_matches_recurrence_over_long_history():
    rng = random.Random(2)
    values = [None] + [rng.choice([None, 0.0, rng.random()]) for _ in range(20_000)]
    expected, state = [], None
    for x in values:
        expected.append(state)
        if x is not None:
            state = x if state is None else 0.94 * state + 0.06 * x
    assert extend([[5.0], values], trailing.ewma("x", 0.94))[1] == pytest.approx(
        expected
    )


def test_outlier_clipping_iterates_until_convergence():
    nested_outliers = [0.0, 1.0] * 50 + [100.0**power for power in range(1, 41)]
    clipped, single_value_stats = kernels.clip_outliers(
        pa.array([nested_outliers, [7.0]])
    ).to_pylist()
    assert (
        clipped["n_rounds"],
        clipped["n_removed"],
        clipped["clean_mean"],
        clipped["clean_std"],
    ) == (40, 40, 0.5, 0.5)
    assert single_value_stats == {
        "n_returns": 1,
        "n_removed": 0,
        "n_rounds": 0,
        "clean_mean": 7,
        "clean_std": 0,
        "raw_std": 0,
    }


def test_per_bar_and_last_bar_stats_match_spark_window_functions(spark, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (
            f"S{length}",
            day(3 * i),
            None if i % 7 == 0 else math.sin(i),
            2**62 + i,
        )
        for length in (1, 2, 9, 10, 11, 40)
        for i in range(length)
    ]
    bars_df = make_df(
        spark, "symbol string, date date, x double, carried bigint", rows[::-1]
    )
    aggregates = dict(
        zip(
            REFERENCE_STATISTICS,
            [avg, stddev_pop, lambda x: percentile(x, 0.5), F.max, F.min],
            strict=True,
        )
    )
    specs = {
        statistic.__name__: statistic("x", trailing.before(9))
        for statistic in aggregates
    }
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    expected_df = bars_df.withColumn(
        "last", lag("carried").over(symbol_window)
    ).withColumns(
        {
            statistic.__name__: aggregate("x").over(symbol_window.rowsBetween(-9, -1))
            for statistic, aggregate in aggregates.items()
        }
    )
    assert_same_rows(
        trailing.with_trailing_stats(bars_df, specs, lagged={"last": "carried"}),
        expected_df,
    )
    last_bars_df = (
        expected_df.withColumn("next", lead("date").over(symbol_window))
        .where(isnull("next"))
        .drop("next")
    )
    assert_same_rows(
        trailing.trailing_stats_at_last_bar(bars_df, specs, {"last": "carried"}),
        last_bars_df,
    )


def make_histories_df(spark):
    rows = [
        (f"S{n}", day(day_number), float(n + day_number))
        for n in range(40)
        for day_number in range(30)
    ]
    return make_df(spark, "symbol string, date date, x double", rows)


def make_buffer_size_statistic(frame: kernels.Span) -> dict[str, kernels.Statistic]:
    """Build a statistic that reports how many bars were in memory when it was computed."""
    buffer_size = kernels.Statistic(
        lambda start, stop, x: np.full(len(start), len(x) * 1.0), ("x",), frame
    )
    return {"held": buffer_size}


def test_python_worker_buffers_at_most_one_batch_of_bars_plus_lookback(
    spark, set_option
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    stats_df = trailing.with_trailing_stats(
        make_histories_df(spark), make_buffer_size_statistic(trailing.before(9))
    )
    assert max(collect_sorted(stats_df, "held")) <= 50 + 9


def test_batch_boundaries_and_downstream_filters_do_not_truncate_lookback(
    spark, set_option
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    specs = {
        "mean": trailing.mean("x", trailing.before(9)),
        "all": trailing.ewma("x", 0.9),
    }
    stats_df = trailing.with_trailing_stats(
        make_histories_df(spark), specs, lagged={"last": "x"}
    )
    assert collect_sorted(
        stats_df.where(col("date") == day(29)), "last", "mean", "all"
    ) == [
        (n + 28, n + 24, pytest.approx(n + 28 - 9 * (1 - 0.9**28))) for n in range(40)
    ]


@pytest.mark.parametrize("batch_rows", [7, 50])
def test_as_of_stats_use_full_history_with_bounded_buffer(
    spark, set_option, batch_rows
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    versions_df = make_histories_df(spark).withColumns(
        {
            "symbol": nullif("symbol", lit("S3")),
            "known_from": col("date"),
            "known_until": lit(None).cast("date"),
        }
    )
    specs = make_buffer_size_statistic(trailing.last(1)) | {
        "mean": trailing.mean("x", trailing.before(29))
    }
    stats_df = trailing.trailing_stats_as_of(
        versions_df, specs, {}, {day(29): [day(29)]}
    )
    expected = [(n + 14, None if n == 3 else f"S{n}") for n in range(40)]
    assert collect_sorted(stats_df, "mean", "symbol") == expected
    assert max(collect_sorted(stats_df, "held")) <= batch_rows + 30


@pytest.mark.parametrize("batch_rows", [7, 50])
def test_clipping_uses_full_history_without_collect_list(spark, set_option, batch_rows):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    returns_df = make_histories_df(spark).select(
        nullif("symbol", lit("S3")).alias("symbol"),
        when(col("date") == day(29), 1e6)
        .when(col("date") > day(0), col("x"))
        .alias("ret_1d"),
    )
    baselines_df = indicators.clipped_baselines(returns_df)
    assert collect_sorted(
        baselines_df, "clean_mean", "symbol", "n_returns", "n_removed", "n_rounds"
    ) == [(n + 14.5, None if n == 3 else f"S{n}", 29, 1, 1) for n in range(40)]
    assert indicators.clipped_baselines(returns_df.where(isnull("ret_1d"))).isEmpty()
    assert (
        "collect_list"
        not in baselines_df._jdf.queryExecution().executedPlan().toString()
    )
