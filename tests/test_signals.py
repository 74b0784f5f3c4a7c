"""Tests for signals and the screen, using price series with hand-computed expected values."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from marketsift.errors import InvalidDateError, NoDataError
from marketsift.jobs.signals import backfill_signals, update_signals
from marketsift.market import Market
from marketsift.operators import screen
from marketsift.operators.calibration import threshold_sweep
from marketsift.operators.replay import featured_symbols
from marketsift.operators.signals import FLAGS, SCORE
from marketsift.operators.universe import conform_universe
from marketsift.settings import Settings
from tests.builders import make_bar, day, collect_sorted, make_df, listing, make_market
from tests.comparison import assert_same_rows

UPTREND_BARS = [
    make_bar("UP", n, 100.0 + n, volume=1000 + 100 * (n % 5)) for n in range(70)
]
SCORES_SCHEMA = (
    f"symbol string, run_date date, z_ret_1d double, {SCORE} double, passed boolean"
)


def make_price_series(symbol: str, closes: list[float]) -> list[dict]:
    return [make_bar(symbol, n, float(close)) for n, close in enumerate(closes)]


def test_uptrend_signals_match_hand_computed_values(spark):
    duplicate_listings_df = make_df(
        spark, "bronze_universe", [listing("UP", 1), listing("UP", 2)]
    )
    (row,) = (
        Market.from_snapshots(
            make_df(spark, "bronze_prices", UPTREND_BARS), duplicate_listings_df
        )
        .daily_signals()
        .collect()
    )
    z_score = 30 / math.sqrt(290)
    expected = {
        "close_d1": 169,
        "close_d2": 168,
        "volume_d1": 1400,
        "volume_d2": 1300,
        "sma_50": 144.5,
        "sma_200": 134.5,
        "close_60d_mean": 139,
        "close_60d_std": math.sqrt(290),
        "vol_60d_median": 1200,
        "high_252d_max": 169,
        "low_252d_min": 99,
        "ret_1d": 1 / 168,
        "z_ret_1d": z_score,
        "rvol_60": 7 / 6,
        "event_flag_count": 0,
        SCORE: 0.5 * z_score + 0.3 * 7 / 6,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert (row.run_date, row.is_52w_high, row.is_52w_low, row.above_200_prev) == (
        day(69),
        True,
        False,
        True,
    )


def test_rolling_windows_contain_one_bar_fewer_than_lookback(spark):
    rows = (
        make_market(spark, make_price_series("A", [1000] + [10] * 252))
        .signals()
        .orderBy("run_date")
        .collect()
    )
    assert rows[59].close_60d_mean > 10
    assert (rows[60].close_60d_mean, rows[60].close_60d_std, rows[60].z_ret_1d) == (
        10,
        0,
        None,
    )
    assert (rows[251].high_252d_max, rows[251].is_52w_high) == (1001, False)
    assert (rows[252].high_252d_max, rows[252].is_52w_high) == (11, True)
    first_row = rows[0]
    assert (
        first_row.ret_1d,
        first_row.z_ret_1d,
        first_row.rvol_60,
        first_row.is_52w_high,
        first_row[SCORE],
    ) == (None, None, None, None, 0)
    assert [first_row[flag] for flag in FLAGS] == [False] * 6


def test_sma_crossovers_are_flagged_unless_disabled(spark):
    market = make_market(spark, make_price_series("A", [10, 9, 12, 5]))
    cross_flags = ["flag_200d_cross_up", "flag_200d_cross_down"]
    assert collect_sorted(market.signals(), "run_date", *cross_flags)[2:] == [
        (day(2), True, False),
        (day(3), False, True),
    ]
    assert collect_sorted(market.daily_signals(day(2)), *cross_flags) == [(True, False)]
    market_without_crosses = replace(market, settings=Settings(detect_crosses=False))
    assert set(collect_sorted(market_without_crosses.signals(), *cross_flags)) == {
        (False, False)
    }


def test_score_terms_are_capped_and_thresholds_are_configurable(spark):
    crash_bars = [
        *make_price_series("A", [101, 99]),
        make_bar("A", 2, 91.0, volume=8000),
    ]
    result_columns = ["z_ret_1d", "rvol_60", "event_flag_count", SCORE]
    assert collect_sorted(
        make_market(spark, crash_bars).daily_signals(), *result_columns
    ) == [pytest.approx((-9, 8, 3, 4.1))]
    strict_settings = Settings(min_abs_ret_z=9, min_rvol=8.5)
    assert collect_sorted(
        make_market(spark, crash_bars, strict_settings).daily_signals(), *result_columns
    ) == [pytest.approx((-9, 8, 1, 3.7))]


def test_daily_signals_match_backfill_with_custom_lookbacks(spark, awkward_folder):
    market = Market.from_folder(
        spark,
        awkward_folder,
        Settings(price_lookback_days=30, ret_lookback_days=5, vol_lookback_days=8),
    )
    daily_df = market.daily_signals(day(272))
    backfill_df = market.signals()
    common_columns = [name for name in daily_df.columns if name in backfill_df.columns]
    assert_same_rows(
        daily_df.select(common_columns),
        backfill_df.where(col("run_date") == day(272)).select(common_columns),
    )


def test_run_date_precedence_is_argument_then_setting_then_data(spark):
    market = make_market(spark, UPTREND_BARS)
    configured_market = replace(market, settings=Settings(run_date="2025-01-05"))
    assert market.resolve_run_date() == day(69)
    assert configured_market.resolve_run_date() == day(4)
    assert configured_market.resolve_run_date("2025-01-07 16:00:00") == day(6)


def test_daily_signals_raise_on_invalid_date_or_missing_data(spark):
    market = make_market(spark, UPTREND_BARS)
    with pytest.raises(InvalidDateError):
        market.daily_signals("last Friday")
    with pytest.raises(NoDataError, match="no active symbol"):
        market.daily_signals(day(70))
    with pytest.raises(NoDataError, match="empty"):
        make_market(spark, []).daily_signals()


def test_former_members_can_be_marked_inactive(spark):
    market = make_market(
        spark,
        [
            make_bar("STAYS", 0, 1.0),
            make_bar("LEFT", 0, 1.0),
            make_bar("NEVER", 0, 1.0),
        ],
    )
    snapshots_df = make_df(
        spark, "bronze_universe", [listing("LEFT", 1), listing("STAYS", 2)]
    )
    assert collect_sorted(
        replace(market, universe=conform_universe(snapshots_df)).bars(), "symbol"
    ) == ["LEFT", "STAYS"]
    universe_df = conform_universe(snapshots_df, retire_former_members=True)
    assert collect_sorted(replace(market, universe=universe_df).bars(), "symbol") == [
        "STAYS"
    ]


def test_overview_counts_all_passing_rows_but_averages_only_top_n(spark):
    rows = [
        ("C", day(0), -4.0, 3.0, True),
        ("B", day(0), 9.0, 2.5 + 1e-9, True),
        ("A", day(0), None, 2.5, True),
    ]
    signals_df = make_df(spark, SCORES_SCHEMA, [*rows, ("A", day(1), 1.0, 1.0, False)])
    assert collect_sorted(screen.screen(signals_df, 2), "signal_rank", "symbol") == [
        (1, "C"),
        (2, "A"),
    ]
    assert collect_sorted(screen.overview(signals_df, 2)) == [
        (day(0), 3, 3, 2, 3.0, 4.0),
        (day(1), 1, 0, 0, None, None),
    ]


def test_threshold_sweep_compares_exact_tenths_and_handles_extreme_scores(spark):
    scores = {"A": 0.1 + 0.2, "B": 0.2999996, "C": 0.299999, "D": -1e18}
    signals_df = make_df(
        spark,
        SCORES_SCHEMA,
        [(s, day(0), 0.0, score, False) for s, score in scores.items()],
    )
    sweep_rows = collect_sorted(threshold_sweep(signals_df, screen_size=2))
    assert len(sweep_rows) == 101
    assert sweep_rows[2:5] == [
        (2, 3, 3, 1, 1, 2),
        (3, 2, 2, 1, 0, 2),
        (4, 0, 0, 0, 0, 0),
    ]


def test_price_history_ends_at_run_date_by_default(spark):
    prices_df = make_market(
        spark, [make_bar("A", n, 1.0) for n in (-366, -365, 0, 1)]
    ).prices
    picks_df = make_df(spark, "symbol string, run_date date", [("A", day(0))])
    assert collect_sorted(
        screen.price_history(picks_df, prices_df), "bar_no", "date"
    ) == [
        (1, day(-365)),
        (2, day(0)),
    ]
    assert collect_sorted(
        screen.price_history(picks_df, prices_df, include_later_bars=True), "date"
    )[-1] == day(1)


def test_cooldown_skips_all_blocked_symbols_and_counts_days_without_signals(spark):
    rows = [
        (symbol, day(n), 0.0, 3.0, True)
        for symbol in "ABCDEFGH"
        for n in (0, 1, 2, 3, 5)
    ]
    featured_df = featured_symbols(
        make_df(spark, SCORES_SCHEMA, rows),
        [day(n) for n in range(6)],
        per_day=2,
        cooldown_days=2,
    )
    assert (
        "".join(
            row[2]
            for row in collect_sorted(featured_df, "run_date", "feature_rank", "symbol")
        )
        == "ABCDEFABCD"
    )


def test_backfill_overwrites_only_the_requested_date_range(spark, lake):
    backfill_signals(
        make_market(
            spark,
            make_price_series("A", [1, 2, 4, 8]) + make_price_series("GONE", [1, 1]),
        ),
        lake.signals,
    )
    backfill_df = backfill_signals(
        make_market(spark, make_price_series("A", [1, 3, 9, 27])),
        lake.signals,
        day(1),
        str(day(2)),
    )
    assert collect_sorted(backfill_df, "run_date") == [day(1), day(2)]
    assert collect_sorted(lake.signals.read(), "symbol", "run_date", "ret_1d") == [
        ("A", day(0), None),
        ("A", day(1), 2.0),
        ("A", day(2), 2.0),
        ("A", day(3), 1.0),
        ("GONE", day(0), None),
    ]
    with pytest.raises(InvalidDateError):
        backfill_signals(make_market(spark, UPTREND_BARS), lake.signals, day(2), day(1))


def test_incremental_update_propagates_late_correction_and_is_idempotent(spark, lake):
    existing_bars = UPTREND_BARS + make_price_series("OTHER", [1, 2, 3])
    incoming_bars = [
        make_bar("UP", 20, 900.0, 101),
        make_bar("UP", 70, 170.0, 101),
    ]
    backfill_signals(make_market(spark, existing_bars), lake.signals)
    market = make_market(spark, existing_bars + incoming_bars)
    incoming_df = make_df(spark, "bronze_prices", incoming_bars)
    changes = collect_sorted(
        update_signals(market, lake.signals, incoming_df), "run_date", "change_kind"
    )
    assert changes == [(day(n), "revised") for n in range(20, 70)] + [(day(70), "new")]
    assert update_signals(market, lake.signals, incoming_df).isEmpty()
    assert_same_rows(lake.signals.read(), market.signals().select(lake.signals.columns))
