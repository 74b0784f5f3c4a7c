"""Tests that incremental alert updates read only partitions near a change and match a rebuild."""

import random
from dataclasses import replace
from itertools import accumulate

import pytest

from marketsift.jobs.alerts import AlertBook
from marketsift.operators.reach import (
    read_bars_for_periods,
    select_periods_near_changes,
    select_periods_with_lookback,
)
from marketsift.sources.tables import UpsertTable
from tests.builders import (
    make_arrow_table,
    make_bar,
    day,
    collect_sorted,
    make_df,
    listing,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.stored_files import list_data_files, stop, unreadable

MEMBERS_SCHEMA = "symbol string, is_active boolean"


def make_random_walk_bars(symbol: str, day_numbers: range) -> list[dict]:
    rng = random.Random(symbol)
    closes = accumulate((rng.gauss(0, 1) for _ in day_numbers), initial=500.0)
    return [
        make_bar(symbol, day_number, close, volume=rng.choice([1_000, 1_200, 6_000]))
        for day_number, close in zip(day_numbers, closes)
    ]


class AlertBookHarness:
    """Runs batches through an AlertBook, recording the input rows and the bar partitions read."""

    def __init__(self, lake, monkeypatch):
        self.spark = lake.spark
        self.book = AlertBook.of(lake)
        self.fed = []
        self.opened = set()
        self.universe = make_df(self.spark, MEMBERS_SCHEMA, [("A", True), ("B", True)])
        original_read = UpsertTable.read_partitions

        def read_partitions_spy(table: UpsertTable, periods: set[str]):
            if table is self.book.bars:
                self.opened |= periods
            return original_read(table, periods)

        monkeypatch.setattr(UpsertTable, "read_partitions", read_partitions_spy)

    def feed(self, rows: list[dict]) -> list[str]:
        self.fed, self.opened = self.fed + rows, set()
        counts_df = self.book.revise(
            make_df(self.spark, "bronze_prices", rows), self.universe
        )
        self.book.counts.append(counts_df, str(len(self.fed)))
        return sorted(period[:7] for period in self.opened)

    def admit(self, symbols: str) -> None:
        self.universe = make_df(
            self.spark, MEMBERS_SCHEMA, [(s, s in symbols) for s in "AB"]
        )
        self.book.follow_members(self.universe)

    def assert_equals_a_rebuild(self) -> None:
        expected = run_reference_query(
            "stream_signal_alerts",
            bronze_prices=make_arrow_table("bronze_prices", self.fed),
            bronze_universe=make_arrow_table("bronze_universe", map(listing, "AB")),
        )
        assert_same_rows(
            self.book.alerts.read().select(expected.column_names), expected
        )


def get_month_partitions(day_numbers: range) -> list[str]:
    return sorted({f"{day(day_number):%Y-%m}" for day_number in day_numbers})


def test_batch_reads_only_partitions_within_251_bars_of_changes(lake, monkeypatch):
    harness = AlertBookHarness(lake, monkeypatch)
    harness.feed(
        make_random_walk_bars("A", range(1_000))
        + make_random_walk_bars("B", range(0, 1_000, 200))
    )
    # Days 761 and 120 each start a month, so they fall on partition boundaries.
    assert harness.feed(
        [make_bar("A", 1_000 + n, 600.0) for n in range(12)]
    ) == get_month_partitions(range(749, 1_012))
    assert harness.feed([make_bar("A", 1_012, 700.0)]) == get_month_partitions(
        range(761, 1_013)
    )

    distant_bars = [make_bar("A", 370, 9_000.0, 101), make_bar("A", 1_013, 700.0)]
    assert harness.feed(distant_bars) == get_month_partitions(
        range(119, 622)
    ) + get_month_partitions(range(762, 1_014))
    assert harness.feed([make_bar("B", 1_013, 900.0)]) == get_month_partitions(
        [*range(0, 1_000, 200), 1_013]
    )
    assert harness.feed([make_bar("UNLISTED", 5, 1.0)]) == ["2025-01"]
    harness.assert_equals_a_rebuild()


def test_unchanged_snapshot_skips_rescoring(lake, monkeypatch):
    harness = AlertBookHarness(replace(lake, period="year"), monkeypatch)
    history = make_random_walk_bars("A", range(100))
    harness.feed(history)
    monkeypatch.setattr(AlertBook, "_rescore", stop)
    with unreadable(list_data_files(harness.book.alerts.path)):
        harness.feed([row | {"ingestion_date": day(101)} for row in history])


def test_retry_updates_alerts_when_batch_failed_after_merge(lake, monkeypatch):
    harness = AlertBookHarness(replace(lake, period="year"), monkeypatch)
    harness.feed(make_random_walk_bars("A", range(0, 1_200, 2)))
    late_bars = [
        make_bar("A", 301, 9_000.0),
        make_bar("A", -400, 1.0),
        make_bar("A", 700, 0.5, 101),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(AlertBook, "_rescore", stop)
        harness.feed(late_bars)
    harness.feed(late_bars)
    harness.assert_equals_a_rebuild()


def test_replayed_batch_emits_one_notice_per_alert_change(lake, monkeypatch):
    harness = AlertBookHarness(lake, monkeypatch)
    harness.feed(
        [
            make_bar(s, n, close)
            for s in "AB"
            for n, close in enumerate([10.0, 12.0, 110.0])
        ]
    )
    updates = [
        make_bar("A", 2, 11.0, 101),
        make_bar("A", 3, 90.0),
        make_bar("B", 2, 110.0, 101, volume=1_500),
    ]
    harness.book.revise(make_df(lake.spark, "bronze_prices", updates), harness.universe)
    harness.feed(updates)
    initial_score = pytest.approx(2.5)
    revised_score = pytest.approx(2.65)
    assert collect_sorted(
        harness.book.notices.read().where("run_date = '2025-01-03'").drop("run_date")
    ) == [
        (0, "A", "raised", None, initial_score),
        (0, "B", "raised", None, initial_score),
        (1, "A", "withdrawn", initial_score, None),
        (1, "B", "revised", initial_score, revised_score),
    ]
    assert collect_sorted(harness.book.alerts.read(), "symbol", "run_date") == [
        ("A", day(3)),
        ("B", day(2)),
    ]


def test_new_member_is_backfilled_and_unchanged_membership_skips_scan(
    lake, monkeypatch
):
    harness = AlertBookHarness(replace(lake, period="year"), monkeypatch)
    harness.admit("A")
    harness.feed(
        make_random_walk_bars("A", range(400))
        + make_random_walk_bars("B", range(0, 800, 2))
    )
    harness.admit("AB")
    harness.assert_equals_a_rebuild()
    backfilled_alerts = collect_sorted(
        harness.book.alerts.read().where("symbol = 'B'"), "symbol", "run_date"
    )
    assert backfilled_alerts
    assert (
        collect_sorted(harness.book.member_notices.read(), "symbol", "run_date")
        == backfilled_alerts
    )
    with unreadable(
        list_data_files(harness.book.bars.path)
        | list_data_files(harness.book.alerts.path)
    ):
        harness.admit("AB")


def test_interrupted_membership_change_emits_notices_once_and_is_reversible(
    lake, monkeypatch
):
    harness = AlertBookHarness(lake, monkeypatch)
    original_replace = UpsertTable.replace
    harness.admit("A")
    harness.feed(
        [
            make_bar(s, n, close)
            for s in "AB"
            for n, close in enumerate([10.0, 12.0, 110.0])
        ]
    )
    for failing_replace in (stop, lambda *args: stop(original_replace(*args))):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(UpsertTable, "replace", failing_replace)
            harness.admit("B")
    assert collect_sorted(harness.book.alerts.read(), "symbol") == ["B"]

    harness.admit("A")
    assert collect_sorted(harness.book.alerts.read(), "symbol") == ["A"]
    assert collect_sorted(
        harness.book.member_notices.read(), "symbol", "change_kind"
    ) == [
        ("A", "raised"),
        ("A", "withdrawn"),
        ("B", "raised"),
        ("B", "withdrawn"),
    ]


@pytest.mark.parametrize("max_named", [0, 2, 9])
def test_selected_bars_are_independent_of_pushdown_limit(spark, max_named):
    schema = "symbol string, period string"
    bars_df = make_df(
        spark, schema, [(symbol, period) for symbol in "ABC" for period in "wxyz"]
    )
    requested_keys = [("A", "x"), ("A", "z"), ("B", "y"), ("B", "z")]
    result_df = read_bars_for_periods(
        make_df(spark, schema, requested_keys),
        lambda periods: bars_df.where(bars_df.period.isin(periods)),
        max_named,
    )
    assert collect_sorted(result_df) == requested_keys


def test_select_periods_near_changes_matches_brute_force(spark):
    rng = random.Random(60)
    lookback = 5
    counts = []
    expected = set()
    for symbol in map(str, range(300)):
        periods = sorted(rng.choices("abcdefghijklmnop", k=rng.randint(1, 40)))
        changed_indices = [i for i in range(len(periods)) if rng.random() < 0.06]
        for period in set(periods):
            row_numbers = [
                i - periods.index(period) + 1
                for i in changed_indices
                if periods[i] == period
            ]
            change_bounds = min(row_numbers, default=None), max(
                row_numbers, default=None
            )
            counts.append((symbol, period, periods.count(period), *change_bounds))
        for i in changed_indices:
            expected |= {
                (symbol, p) for p in periods[max(i - lookback, 0) : i + lookback + 1]
            }
    schema = (
        "symbol string, period string, n_bars bigint, first_change int, last_change int"
    )
    assert collect_sorted(
        select_periods_near_changes(make_df(spark, schema, counts), lookback)
    ) == sorted(expected)


def test_select_periods_with_lookback_matches_brute_force(spark):
    rng = random.Random(61)
    lookback = 5
    counts = []
    expected = set()
    for symbol in map(str, range(300)):
        start, *periods = rng.choices("abcdefghijklmnop", k=rng.randint(2, 40))
        counts += [
            (symbol, period, periods.count(period), start) for period in set(periods)
        ]
        n_earlier = sum(period < start for period in periods)
        expected |= {
            (symbol, period)
            for period in sorted(periods)[max(n_earlier - lookback, 0) :]
        }
    counts = make_df(
        spark, "symbol string, period string, n_bars bigint, start string", counts
    )
    assert collect_sorted(
        select_periods_with_lookback(counts, counts.start, lookback)
    ) == sorted(expected)
