"""Incremental jobs match a full rebuild regardless of arrival order or point of failure."""

from dataclasses import replace

import pytest

from marketsift.errors import StepError
from marketsift.jobs import catch_up as job
from marketsift.jobs import news, silver
from marketsift.jobs.bar_index import refresh_bar_counts
from marketsift.settings import Settings
from marketsift.sources.journals import Journal
from marketsift.sources.lake import Lake
from tests.builders import (
    make_article,
    make_bar,
    day,
    collect_sorted,
    make_df,
    listing,
    make_response,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.stored_files import list_data_files, unreadable

HISTORY = [
    make_bar(symbol, n, 10.0 + n % 7 + n // 100 * 9, 300)
    for symbol in "AB"
    for n in range(300)
]


@pytest.fixture
def lake(lake) -> Lake:
    """Return a lake with few partitions to keep these tests fast."""
    return replace(lake, period="year", n_parts=2)


def write_bronze_snapshots(
    lake: Lake, bars: list[dict], members: list[dict] = ()
) -> None:
    lake.bronze_prices.write(make_df(lake.spark, "bronze_prices", bars))
    if members:
        universe_df = make_df(lake.spark, "bronze_universe", members)
        lake.bronze_universe.write(universe_df.selectExpr("*", "NULL AS extra_fields"))


def assert_equals_a_rebuild(lake: Lake) -> None:
    bronze = {
        "bronze_prices": lake.bronze_prices.read().toArrow(),
        "bronze_universe": lake.bronze_universe.read().toArrow(),
    }
    for query_name, table in {
        "silver_universe": lake.silver_universe,
        "silver_price_daily": lake.silver_prices,
        "signal_backfill": lake.signals,
        "screen_backfill": lake.screens,
    }.items():
        assert_same_rows(table.read(), run_reference_query(query_name, **bronze))


def fail(*_arguments) -> None:
    raise OSError("stopped")


def test_applies_late_snapshots_future_bars_and_new_members(lake, tmp_path):
    assert collect_sorted(job.catch_up(lake).screen_changes) == []
    write_bronze_snapshots(
        lake, [*HISTORY, make_bar("A", 900, 50.0, 300)], [listing("A", 300)]
    )
    job.catch_up(lake)

    late_bars = [
        make_bar("A", 5, 99.0, 200),
        make_bar("A", -1, 99.0, 200),
        make_bar("A", 301, 70.0, 301),
    ]
    write_bronze_snapshots(lake, late_bars, [listing("B", 200)])
    assert "entered" in collect_sorted(job.catch_up(lake).screen_changes, "change_kind")
    assert_equals_a_rebuild(lake)
    assert lake.spark.table(lake.silver_prices.name).count() == 603

    files_before = set(tmp_path.rglob("*.parquet"))
    rerun = job.catch_up(lake)
    assert set(collect_sorted(rerun.screen_changes, "change_kind")) == {"kept"}
    assert rerun.revisions.isEmpty()
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_failed_run_recovers_after_snapshot_is_overwritten(lake, monkeypatch):
    write_bronze_snapshots(lake, HISTORY, [listing("A"), listing("B")])
    job.catch_up(lake)
    screens_before = collect_sorted(lake.screens.read())
    write_bronze_snapshots(
        lake, [make_bar("A", 290, 500.0, 301), make_bar("B", 400, 500.0, 301)]
    )
    with monkeypatch.context() as patch, pytest.raises(StepError) as exc_info:
        patch.setattr(job, "screen", fail)
        job.catch_up(lake)
    assert exc_info.value.step == "update screens"
    assert collect_sorted(lake.screens.read()) == screens_before

    write_bronze_snapshots(lake, [make_bar("A", 300, 30.0, 301)])
    changes = collect_sorted(
        job.catch_up(lake).revisions, "change_kind", "symbol", "run_date"
    )
    assert changes[:3] == [
        ("new", "A", day(300)),
        ("removed", "B", day(400)),
        ("revised", "A", day(290)),
    ]
    assert_equals_a_rebuild(lake)


def test_daily_update_reads_old_prices_only_for_sparse_symbols_or_after_deletes(lake):
    old_bars = [make_bar("A", n, 10.0 + n % 11, 300) for n in range(0, 730, 5)]
    sparse_bars = [make_bar("B", n, 10.0 + n % 7, 300) for n in range(0, 1_100, 90)]
    dense_bars = [make_bar("A", n, 10.0 + n % 13, 301) for n in range(730, 1_100)]
    write_bronze_snapshots(
        lake, old_bars + sparse_bars + dense_bars, [listing("A"), listing("B")]
    )
    job.catch_up(lake)

    partitions = lake.silver_prices.partitions()
    write_bronze_snapshots(lake, [make_bar("A", 1_100, 90.0, 302)])
    with unreadable(
        list_data_files(partitions["2025-01-01"])
        | list_data_files(partitions["2026-01-01"])
    ):
        assert collect_sorted(job.catch_up(lake).revisions, "run_date") == [day(1_100)]

    # Overwriting the snapshot deletes the dense year, so A's 251-bar lookback spans its full history.
    write_bronze_snapshots(lake, [make_bar("A", 1_099, 20.0, 301)])
    job.catch_up(lake)
    write_bronze_snapshots(
        lake, [make_bar("A", 1_101, 5.0, 303), make_bar("B", 1_101, 70.0, 303)]
    )
    job.catch_up(lake)
    assert_equals_a_rebuild(lake)


def test_bar_counts_refresh_after_another_job_rebuilds_prices(lake):
    def rebuild_and_count(*day_numbers: int) -> list[tuple]:
        bars = [make_bar("A", number, 1.0) for number in day_numbers]
        silver.build_prices(make_df(lake.spark, "bronze_prices", bars), lake)
        return collect_sorted(refresh_bar_counts(lake), "period", "n_bars")

    assert rebuild_and_count(0, 1, 400) == [("2025-01-01", 2), ("2026-01-01", 1)]
    assert rebuild_and_count(0, 800) == [("2025-01-01", 1), ("2027-01-01", 1)]


def test_removes_retired_member_signals_in_bucketed_lake(lake):
    lake = replace(lake, n_buckets=2)
    settings = Settings(retire_former_members=True)
    write_bronze_snapshots(
        lake,
        [make_bar("A", 0, 1.0), make_bar("B", 0, 1.0)],
        [listing("A", 1), listing("B", 1)],
    )
    job.catch_up(lake, settings)
    write_bronze_snapshots(lake, [make_bar("A", 1, 1.0, 101)], [listing("A", 2)])
    revisions = job.catch_up(lake, settings).revisions
    assert collect_sorted(revisions, "symbol", "change_kind") == [
        ("A", "new"),
        ("B", "removed"),
    ]
    assert collect_sorted(lake.signals.read(), "symbol") == ["A", "A"]


def test_price_merge_handles_late_snapshots_and_reruns(lake):
    def merge_and_collect() -> list[tuple]:
        return collect_sorted(silver.merge_new_snapshots(lake), "date", "close")

    write_bronze_snapshots(lake, [make_bar("A", 1, 5.0, 5), make_bar("A", 2, 5.0, 5)])
    assert merge_and_collect() == [(day(1), 5.0), (day(2), 5.0)]
    write_bronze_snapshots(lake, [make_bar("A", 0, 3.0, 3), make_bar("A", 1, 3.0, 3)])
    assert merge_and_collect() == [(day(0), 3.0), (day(1), 5.0), (day(2), 5.0)]
    write_bronze_snapshots(lake, [make_bar("A", 3, 4.0, 5)])
    assert merge_and_collect() == [(day(0), 3.0), (day(1), 3.0), (day(3), 4.0)]


def test_news_refresh_does_not_read_or_rewrite_existing_articles_or_stories(
    landing, lake
):
    archive = [make_article(number, "A") for number in range(200)]
    landing.deliver(news_articles=archive)
    inputs = landing.deliver(news_payloads=[make_response(1, "A", [{"url": "u"}])])
    news.bootstrap_archive(inputs, lake)
    news.refresh_news(inputs, lake)

    urls = [f"https://news.example/{number}" for number in range(190, 240)]
    response = make_response(2, "A", [{"title": "Edited", "url": url} for url in urls])
    landing.deliver(news_payloads=[response, response, make_response(3, "A", "[")])
    with unreadable(
        list_data_files(lake.articles.path)
        | list_data_files(news.story_table(lake).path)
    ):
        news.refresh_news(inputs, lake)
    files_before = list_data_files(lake.root)
    stories = news.refresh_news(inputs, lake)
    assert list_data_files(lake.root) == files_before
    assert collect_sorted(stories.groupBy("title", "n_versions").count()) == [
        ("", 1, 1),
        ("Edited", 1, 40),
        ("Edited", 2, 10),
        ("Quiet day", 1, 190),
    ]
    before_compaction = stories.toArrow()
    news.story_table(lake).fold()
    assert_same_rows(news.story_table(lake).entries(), before_compaction)


def test_news_refresh_retry_after_failed_ledger_write_creates_no_duplicates(
    landing, lake, monkeypatch
):
    inputs = landing.deliver(news_payloads=[make_response(1, "A", [{"url": "u"}])])
    with monkeypatch.context() as patch, pytest.raises(
        StepError, match="archive responses"
    ):
        patch.setattr(Journal, "append", fail)
        news.refresh_news(inputs, lake)
    landing.deliver(news_payloads=[make_response(2, "A", [{"url": "u"}])])
    assert collect_sorted(news.refresh_news(inputs, lake), "n_versions") == [2]
    assert collect_sorted(lake.articles.read(), "batch_no", "response_id") == [
        (1, 1),
        (2, 2),
    ]
