"""Test the boundary conditions of each rule against hand-calculated results."""

import math

import pytest
from pytest import approx

from marketsift.operators import (
    adjustments,
    bars,
    calibration,
    catalysts,
    coverage,
    cross_section,
    episodes,
    indicators,
    news,
    peers,
    quality,
    replay,
    requests,
    universe,
)
from marketsift.operators.payloads import decode_current_articles
from marketsift.settings import Settings
from tests.builders import (
    make_article,
    make_bar,
    day,
    collect_sorted,
    make_df,
    make_timestamp,
    listing,
)

SIGNALS_SCHEMA = """symbol string, run_date date, interestingness_score double, passed boolean,
    ret_1d double, z_ret_1d double, rvol_60 double, close double, close_d2 double,
    is_52w_high boolean, is_52w_low boolean, above_200_curr boolean,
    flag_200d_cross_up boolean, flag_200d_cross_down boolean"""
STORIES_SCHEMA = """article_id bigint, symbol string, news_date date, sentiment int, title string,
    site string, published_ts timestamp"""
SECTORS_SCHEMA = "symbol string, sector string, sub_sector string"


def make_signal(symbol: str, day_number: int, score: float = 0.0, **overrides) -> dict:
    row = {
        "symbol": symbol,
        "run_date": day(day_number),
        "interestingness_score": score,
    }
    return row | {"passed": score >= 2} | overrides


def make_story(
    article_id: int, day_number: int, sentiment: int = 0, **overrides
) -> dict:
    row = {"article_id": article_id, "symbol": "A", "news_date": day(day_number)}
    return row | {"sentiment": sentiment, "title": f"Story {article_id}"} | overrides


def make_price_series(symbol: str, closes: list[float]) -> list[dict]:
    return [
        make_bar(symbol, day_number, close) for day_number, close in enumerate(closes)
    ]


@pytest.fixture
def prices(spark):
    return lambda rows: bars.conform_prices(make_df(spark, "bronze_prices", rows))


def test_earnings_reaction_bar_closes_strictly_after_announcement_and_within_168_hours(
    spark,
):
    one_second = 1 / 3600
    cases = [
        (make_timestamp(10, 20 - one_second), 1.1, 1.0),
        (make_timestamp(10, 20), 0.9, 1.0),
        (make_timestamp(3, 20), -0.95, -1.0),
        (make_timestamp(3, 20 - one_second), 1.0, 0.0),
        (None, 1.0, math.nan),
        (make_timestamp(10), math.inf, 1.0),
    ]
    rows = [(n, "A", day(n), *case, day(50)) for n, case in enumerate(cases)]
    rows += [(9, "A", day(0), make_timestamp(0), 9.0, 1.0, day(49))]
    rows += [(8, "A", None, None, 1.0, 1.0, day(50))]
    surprises_df = catalysts.earnings_surprises(
        make_df(spark, "earnings_reports", rows),
        make_df(spark, SIGNALS_SCHEMA, [make_signal("A", 10), make_signal("A", 11)]),
    )
    assert collect_sorted(
        surprises_df, "report_id", "surprise", "verdict", "reaction_date"
    ) == [
        (0, approx(0.1), "beat", day(10)),
        (1, approx(-0.1), "miss", day(11)),
        (2, approx(0.05), "in_line", day(10)),
        (3, None, "unknown", None),
        (4, None, "unknown", None),
    ]


def test_request_gets_first_matching_status(spark):
    request_params = [
        ("", None, None),
        ("2025-01-02T09:00", 2.0, "B"),
        ("2025-01-02", math.nan, "C"),
        ("2025-01-02", 2.0000001, "B"),
        (None, 3.1, "A"),
        ("2025-01-05", 0.0, None),
        ("2025-02-30", 0.0, None),
    ]
    requests_df = make_df(
        spark,
        "screen_requests",
        [(n, None, *params) for n, params in enumerate(request_params)],
    )
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        [make_signal("A", 1, 3.0), make_signal("C", 1, 2.0), make_signal("B", 1, 2.0)],
    )
    assert collect_sorted(
        requests.answer_requests(
            requests_df, signals_df, day(1), Settings(screen_size=2)
        )
    ) == [
        (0, "2025-01-02", "ok", 3, "A", 1, 3.0),
        (1, "2025-01-02", "ok", 3, "B", 2, 2.0),
        (2, "2025-01-02", "not_on_screen", 3, None, None, None),
        (3, "2025-01-02", "not_on_screen", 1, None, None, None),
        (4, "2025-01-02", "empty_screen", 0, None, None, None),
        (5, "2025-01-05", "no_signals", 0, None, None, None),
        (6, "2025-02-30", "bad_date", None, None, None, None),
    ]


def test_membership_periods_track_rename_exit_and_reentry(spark):
    rows = [
        listing("A", 1),
        listing("A", 2),
        listing("A", 4, name=None),
        listing(None, 5),
    ]
    rows.append(listing("A", 9, name=None))
    periods_df = universe.membership_periods(make_df(spark, "bronze_universe", rows))
    assert collect_sorted(
        periods_df, "valid_from", "valid_to", "company_name", "opened_by", "closed_by"
    ) == [
        (day(1), day(4), "A Corp", "first_seen", "changed"),
        (day(4), day(5), None, "changed", "left"),
        (day(9), None, None, "rejoined", None),
    ]


def test_gaps_count_trading_days_starting_from_first_bar(spark, prices):
    members_df = make_df(spark, "symbol string", [("A",), ("NONE",)])
    prices_df = prices(
        [
            make_bar("A", 1, 1.0),
            make_bar("A", 7, 1.0, close=None),
            make_bar("OTHER", 0, 1.0),
        ]
    )
    assert collect_sorted(
        quality.find_missing_bars(
            prices_df, members_df, [*map(day, (0, 1, 2, 6, 7, 8))]
        )
    ) == [
        ("A", day(2), day(6), 2, day(7)),
        ("A", day(8), day(8), 1, None),
        ("NONE", day(0), day(8), 6, None),
    ]


def test_invalid_bar_is_counted_once_per_failed_quality_check(spark):
    rows = [make_bar("A", 0, 5.0)] * 2 + [
        make_bar("A", None, 5.0),
        make_bar("A", 1, 5.0, high=None, volume=0),
    ]
    rows += [
        make_bar("A", 2, 5.0, close=0.0, volume=-1),
        make_bar("A", 3, 5.0, high=4.5),
    ]
    members_df = make_df(spark, "symbol string", [("B",)])
    assert collect_sorted(
        quality.bar_quality(make_df(spark, "bronze_prices", rows), members_df)
    ) == [
        ("A", False, 6, 1, 4, day(0), day(3), 1, 1, 2, 1),
        ("B", True, 0, 0, 0, None, None, 0, 0, 0, 0),
    ]


def test_each_changed_bar_field_produces_one_restatement(spark):
    rows = [make_bar("A", 0, 5.0, n, close=-4.0, volume=0) for n in (1, 2)]
    rows += [
        make_bar("A", 0, 5.0, 7, open=None),
        make_bar("A", 0, 5.0, 7, open=None, high=0.0),
    ]
    restatements_df = bars.find_restatements(
        bars.bar_versions(make_df(spark, "bronze_prices", rows))
    )
    assert collect_sorted(restatements_df.drop("symbol", "date")) == [
        (day(7), "close", -4.0, 5.0, 2.25, 7),
        (day(7), "open", 5.0, None, None, 7),
        (day(7), "volume", 0.0, 1000.0, None, 7),
    ]


def test_split_detection_requires_25_percent_adjustment_jump(prices):
    closes = [100.0, 0.0, 80.0, 65.0, 81.25]
    rows = [
        make_bar("A", day_number, close, adj_close=40.0)
        for day_number, close in enumerate(closes)
    ]
    assert collect_sorted(adjustments.detect_split_events(prices(rows))) == [
        ("A", day(2), day(0), "split", approx(1.25), approx(-0.2), 0),
        ("A", day(4), day(3), "reverse_split", approx(0.8), approx(0.25), 0),
    ]


def test_streak_spans_calendar_gaps_and_breaks_peak_ties_by_earliest_date(spark):
    rows = [
        make_signal("A", 1, 3.0, close=11.0, close_d2=10.0),
        make_signal("A", 9, 3.0000001, close=15.0, close_d2=11.0),
        make_signal("A", 10, 1.9, close=0.0, close_d2=15.0),
        make_signal("A", 11, 2.0, close=9.0, close_d2=0.0),
    ]
    assert collect_sorted(
        episodes.anomaly_streaks(make_df(spark, SIGNALS_SCHEMA, rows))
    ) == [
        ("A", day(1), day(9), 2, day(1), 3.0, 0.5, False),
        ("A", day(11), day(11), 1, day(11), 2.0, None, True),
    ]


def test_moving_averages_can_first_cross_on_51st_bar(prices):
    crossovers_df = episodes.average_crossovers(
        prices(make_price_series("A", [10.0] * 50 + [15.0, 8.0, 6.0]))
    )
    assert collect_sorted(crossovers_df.drop("symbol")) == [
        (day(50), "up", approx(505 / 50), approx(515 / 51), day(52), 2, approx(-0.6)),
        (day(52), "down", approx(499 / 50), approx(529 / 53), None, None, None),
    ]


def test_return_zscore_of_exactly_two_is_flagged(prices):
    rows = make_price_series("A", [100.0, 110.0, 99.0, 118.8]) + make_price_series(
        "B", [100.0, 110.0, 99.0, 113.85]
    )
    zscores_df = indicators.return_zscores(prices(rows)).where(
        f"run_date >= '{day(2)}'"
    )
    assert collect_sorted(zscores_df.drop("ret_1d")) == [
        ("A", day(2), approx(0.1), 0, None, False, False),
        ("A", day(3), approx(0), approx(0.1), approx(2), True, False),
        ("B", day(2), approx(0.1), 0, None, False, False),
        ("B", day(3), approx(0), approx(0.1), approx(1.5), False, True),
    ]


def test_opening_gap_of_exactly_one_and_a_half_atr_is_included(prices):
    rows = make_price_series("A", [10.0, 10.0, 13.0, 8.5]) + make_price_series(
        "B", [10.0, 10.0, 12.99]
    )
    assert collect_sorted(indicators.opening_gaps(prices(rows))) == [
        ("A", day(2), 3.0, 2.0, 1.5, "up"),
        ("A", day(3), -4.5, 3.0, -1.5, "down"),
    ]


def test_volume_spike_requires_high_volume_and_nonzero_baseline_variance(prices):
    volumes = {"A": [90, None, 110, 120], "LOW": [90, 110, 0], "FLAT": [5, 5, 900]}
    rows = [
        make_bar(s, n, 1.0, volume=v)
        for s, history in volumes.items()
        for n, v in enumerate(history)
    ]
    assert collect_sorted(indicators.volume_spikes(prices(rows))) == [
        ("A", day(3), 120, 100, 10, 2)
    ]


def test_tied_returns_share_rank_and_single_symbol_gets_median_rank(prices):
    final_closes = {
        "A": [5.0, 5.0],
        "B": [20.0],
        "C": [20.0],
        "D": [30.0],
        "ZERO": [0.0],
    }
    rows = [
        row
        for symbol, closes in final_closes.items()
        for row in make_price_series(symbol, [10.0] * 60 + closes)
    ]
    assert collect_sorted(cross_section.relative_strength(prices(rows))) == [
        ("A", day(60), -0.5, 0, "bottom"),
        ("A", day(61), -0.5, 0.5, "middle"),
        ("B", day(60), 1, 1 / 3, "middle"),
        ("C", day(60), 1, 1 / 3, "middle"),
        ("D", day(60), 2, 1, "top"),
    ]


def test_market_breadth_ignores_nulls_and_accumulates_advance_decline_line(spark):
    rows = [
        make_signal("A", 0),
        make_signal("A", 1, ret_1d=0.5, is_52w_high=True, above_200_curr=True),
        make_signal("B", 1, ret_1d=0.0, above_200_curr=False),
        make_signal("C", 1),
        *(make_signal(symbol, 2, ret_1d=-0.1, is_52w_low=True) for symbol in "ABC"),
    ]
    assert collect_sorted(
        cross_section.market_breadth(make_df(spark, SIGNALS_SCHEMA, rows))
    ) == [
        (day(0), 1, 0, 0, 0, 0, None, None, 0),
        (day(1), 3, 1, 0, 1, 0, 0.5, 0.25, 1),
        (day(2), 3, 0, 3, 0, 3, None, -0.1, -2),
    ]


def test_rollup_aggregates_each_level_and_labels_missing_sectors_unknown(spark):
    rows = [
        make_signal("A", 0, 2.0, ret_1d=0.5),
        make_signal("B", 0, 2.0000001, ret_1d=1.0),
        make_signal("C", 0),
    ]
    sectors_df = make_df(
        spark,
        SECTORS_SCHEMA,
        [("A", "Tech", "Chips"), ("B", "Tech", ""), ("C", None, None)],
    )
    rollup_df = cross_section.sector_rollup(
        make_df(spark, SIGNALS_SCHEMA, rows), sectors_df
    )
    assert collect_sorted(rollup_df.drop("run_date")) == [
        ("market", "ALL", "ALL", 3, 2, 0.75, 2.0000001, "A"),
        ("sector", "Tech", "ALL", 2, 2, 0.75, 2.0000001, "A"),
        ("sector", "Unknown", "ALL", 1, 0, None, 0, "C"),
        ("sub_sector", "Tech", "Chips", 1, 1, 0.5, 2, "A"),
        ("sub_sector", "Tech", "Unknown", 1, 1, 1, 2.0000001, "B"),
        ("sub_sector", "Unknown", "Unknown", 1, 0, None, 0, "C"),
    ]


def test_beta_requires_twenty_prior_return_pairs(spark):
    multipliers = {"A": 3, "B": 1}
    rows = [
        make_signal(s, n, ret_1d=multiplier * n / 100)
        for s, multiplier in multipliers.items()
        for n in range(21)
    ]
    moves_df = cross_section.sector_relative_moves(
        make_df(spark, SIGNALS_SCHEMA, rows),
        make_df(spark, SECTORS_SCHEMA, [("A", "", None), ("B", None, None)]),
    )
    assert collect_sorted(
        moves_df.where(f"symbol = 'A' AND run_date >= '{day(19)}'").drop("symbol")
    ) == [
        (day(19), "Unknown", 0.57, approx(0.38), None, None),
        (day(20), "Unknown", 0.6, approx(0.4), approx(1.5), approx(0, abs=1e-9)),
    ]


def test_peer_requires_thirty_overlapping_days_and_nonzero_variance(spark):
    series_params = {
        "A": (1, 30),
        "SAME": (2, 30),
        "OPPOSITE": (-1, 30),
        "FLAT": (0, 30),
        "FEW": (1, 29),
    }
    rows = [
        make_signal(s, n, ret_1d=slope * n / 64)
        for s, (slope, days) in series_params.items()
        for n in range(days)
    ]
    rows += [make_signal("A", 30, 3.0), make_signal("SAME", 30, 1.0, ret_1d=0.25)]
    peers_df = peers.find_correlated_peers(
        make_df(spark, SIGNALS_SCHEMA, rows), [*map(day, range(31))], 50
    )
    assert collect_sorted(peers_df) == [
        ("A", "OPPOSITE", 2, 30, approx(-1), None, None),
        ("A", "SAME", 1, 30, approx(1), 0.25, 1.0),
    ]


def test_membership_uses_latest_snapshot_as_of_run_date(spark):
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        [make_signal(s, n, 3.0) for s in "AB" for n in (0, 1, 4, 5)],
    )
    snapshots_df = make_df(spark, "bronze_universe", [listing("B", 1), listing("A", 5)])
    screens_df = replay.member_only_screen(signals_df, snapshots_df, 50)
    assert collect_sorted(
        screens_df, "run_date", "symbol", "member_rank", "snapshot_date"
    ) == [
        (day(1), "B", 1, day(1)),
        (day(4), "B", 1, day(1)),
        (day(5), "A", 1, day(5)),
    ]


def test_forward_returns_measure_horizon_in_bars_and_skip_invalid_closes(prices):
    rows = make_price_series("A", [8.0, 10.0, 20.0, 10.0, 0.0, 4.0])
    summary_rows = collect_sorted(calibration.forward_returns(prices(rows)))
    assert len(summary_rows) == 21
    assert [row for row in summary_rows if row[2]] == [
        ("all_bars", 1, 3, 2, 0.25, 0.25),
        ("all_bars", 5, 1, 0, -0.5, -0.5),
        ("flag_200d_cross_up", 1, 1, 1, 1, 1),
        ("flag_large_move", 1, 1, 0, -0.5, -0.5),
    ]


def test_weekly_recap_groups_monday_through_sunday(spark):
    rows = [
        make_signal("A", 4, 1.0, close=10.0),
        make_signal("A", 5, 2.0, close=11.0, close_d2=10.0),
        make_signal("A", 11, 0.5, close=15.0, close_d2=11.0),
        make_signal("B", 6, 2.5),
    ]
    stories = [
        make_story(1, 5, 3),
        make_story(2, 11, -1),
        make_story(3, 11, -1),
        make_story(4, 12, 1),
    ]
    recap_df = episodes.weekly_recap(
        make_df(spark, SIGNALS_SCHEMA, rows), make_df(spark, STORIES_SCHEMA, stories)
    )
    assert collect_sorted(recap_df) == [
        (day(-2), "A", 1, 1.0, 1, 0, None, 0, 0),
        (day(5), "A", 1, 2.5, 2, 1, 0.5, 3, -1),
        (day(5), "B", 2, 2.5, 1, 1, None, 0, 0),
    ]


def test_story_deduplication_keeps_latest_version_and_first_fetch_date(spark):
    rows = [
        make_article(
            9,
            "A",
            "Strong",
            url="u",
            fetched_at=make_timestamp(1, 23.9),
            publisheddate="2025-01-01",
        ),
        *[
            make_article(
                2, "A", "Weak", url="u", publisheddate="soon", published_at="2025-01-01"
            )
        ]
        * 2,
        make_article(
            3,
            "A",
            None,
            url="",
            source="wire",
            published_at="2025-01-05T22:00:00-05:00",
        ),
    ]
    assert collect_sorted(
        news.conform_stories(make_df(spark, "news_articles", rows))
    ) == [
        (2, "A", "u", "Weak", None, -1, None, make_timestamp(1, 23.9), day(1), 2),
        (
            3,
            "A",
            None,
            "",
            "wire",
            0,
            make_timestamp(5, 3),
            make_timestamp(100),
            day(5),
            1,
        ),
    ]


def test_news_baseline_includes_days_without_stories_and_is_capped_at_59_days(spark):
    stories = [
        make_story(n, day_number)
        for n, day_number in enumerate([0, 0, 2, 2, 2, 60, 120])
    ]
    assert collect_sorted(
        catalysts.news_intensity(make_df(spark, STORIES_SCHEMA, stories)).drop("symbol")
    ) == [
        (day(0), 2, 0, None, None, None, False),
        (day(2), 3, 2, 1, 1, 2, True),
        (
            day(60),
            1,
            59,
            approx(3 / 59),
            approx(522**0.5 / 59),
            approx(56 / 522**0.5),
            True,
        ),
        (day(120), 1, 59, 0, 0, None, False),
    ]


def test_anomaly_joins_stories_from_same_day_and_previous_three_days(spark):
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        [make_signal("A", 5, 2.0), make_signal("A", 6), make_signal("A", 10, 2.0)],
    )
    stories = [make_story(1, 1, 1), make_story(2, 2, 5), make_story(5, 6, 1)]
    stories += [
        make_story(n, 5, sentiment, published_ts=make_timestamp(5))
        for n, sentiment in ((3, 0), (4, -1))
    ]
    assert collect_sorted(
        catalysts.news_behind_anomalies(
            signals_df, make_df(spark, STORIES_SCHEMA, stories)
        )
    ) == [
        ("A", day(5), 2.0, 3, 1, 1, "mixed", 4, "Story 4"),
        ("A", day(10), 2.0, 0, 0, 0, "no_news", None, None),
    ]


def test_story_matches_only_first_bar_within_four_days(spark):
    returns = [
        make_signal("A", 5, ret_1d=0.1),
        make_signal("A", 6),
        make_signal("A", 7, ret_1d=-0.1),
    ]
    stories = [
        make_story(1, 0, 1),
        make_story(2, 1, 1),
        make_story(3, 6, 1),
        make_story(4, 7, 3, site=""),
    ]
    stories.append(make_story(5, 7, 0, site="wire"))
    accuracy_df = catalysts.site_sentiment_accuracy(
        make_df(spark, STORIES_SCHEMA, stories), make_df(spark, SIGNALS_SCHEMA, returns)
    )
    assert collect_sorted(accuracy_df) == [
        ("unknown", 4, 2, 1, 1, approx(-1)),
        ("wire", 1, 1, 0, 0, None),
    ]


def test_phrase_counts_as_substring_match_only_without_whole_word_match(spark):
    rows = [make_article(1, "A", "Surgery")] * 2 + [
        make_article(2, "A", "Surgery", text="A SURGE.")
    ]
    rows.append(make_article(3, "A", "2surge"))
    labels_df = make_df(
        spark, "article_labels", [(1, "neutral"), (2, "positive"), (3, "Positive")]
    )
    audit_rows = collect_sorted(
        news.audit_lexicon(make_df(spark, "news_articles", rows), labels_df)
    )
    assert len(audit_rows) == 32
    assert [row for row in audit_rows if any(row[2:])] == [("surge", 1, 3, 1, 2, 1)]


def test_frequent_term_requires_four_letters_and_half_percent_share_per_sentiment(
    spark,
):
    rows = [make_article(1, "A", "Café " * 199 + "RARE few")] * 2
    rows += [make_article(2, "A", "weak " * 200 + "rare"), make_article(3, "A", None)]
    assert collect_sorted(
        coverage.frequent_headline_terms(make_df(spark, "news_articles", rows))
    ) == [
        ("negative", "weak", 200, 201),
        ("neutral", "café", 199, 200),
        ("neutral", "rare", 1, 200),
    ]
