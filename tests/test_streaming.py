"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketsift.jobs import ingest
from marketsift.settings import Settings
from marketsift.sources.journals import Journal
from marketsift.sources.tables import Table
from marketsift.streaming import fetch_health, news, news_windows, prices, universe
from marketsift.streaming.feed import StreamContext
from tests.builders import (
    make_article,
    make_bar,
    day,
    collect_sorted,
    make_df,
    make_timestamp,
    listing,
    make_response,
    make_vendor_bar,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.stored_files import list_data_files, stop, unreadable

# Reference query name -> (stream start function, output reader, streaming input tables).
STREAMS = {
    "stream_price_ingest": (
        prices.start_price_ingest,
        prices.price_ingest_status,
        ["price_payloads"],
    ),
    "stream_silver_upsert": (
        prices.start_price_upserts,
        prices.merged_prices,
        ["bronze_prices"],
    ),
    "stream_signal_alerts": (prices.start_alerts, prices.alerts, ["bronze_prices"]),
    "stream_universe_state": (
        universe.start_universe_state,
        universe.universe_state,
        ["bronze_universe"],
    ),
    "stream_news_skew": (news.start_news_skew, news.news_skew, ["news_payloads"]),
    "stream_earnings_news": (
        news.start_earnings_news,
        news.earnings_news,
        ["earnings_reports", "news_articles"],
    ),
    "stream_sentiment_windows": (
        news_windows.start_sentiment_windows,
        news_windows.sentiment_windows,
        ["news_articles"],
    ),
    "stream_news_bursts": (
        news_windows.start_news_bursts,
        news_windows.news_bursts,
        ["news_articles"],
    ),
    "stream_fetch_health": (
        fetch_health.start_fetch_health,
        fetch_health.fetch_health,
        ["member_payloads", "price_payloads", "news_payloads"],
    ),
}


@pytest.fixture
def feed(landing, lake, set_option) -> StreamContext:
    set_option("spark.sql.shuffle.partitions", "2")
    return StreamContext(landing.inputs, lake)


def delete_last_commit(lake_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    (commits_dir,) = lake_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_overlapping_batches_with_replay_match_reference_query(
    feed, landing, awkward_folder, tmp_path, name
):
    start_stream, read_output, input_names = STREAMS[name]
    tables = {
        table: pq.read_table(f"{awkward_folder}/{table}.parquet")
        for table in input_names
    }
    if "bronze_universe" not in tables:
        landing.deliver(
            bronze_universe=pq.read_table(f"{awkward_folder}/bronze_universe.parquet")
        )

    landing.deliver(
        **{table: rows[: len(rows) * 3 // 5] for table, rows in tables.items()}
    )
    start_stream(feed).awaitTermination()
    delete_last_commit(tmp_path / "lake")
    landing.deliver(
        **{table: rows[len(rows) * 2 // 5 :] for table, rows in tables.items()}
    )
    restarted_query = start_stream(feed)
    restarted_query.awaitTermination()

    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]
    delivered_tables = {
        table: pq.read_table(feed.inputs.path(table)) for table in input_names
    }
    assert_same_rows(
        read_output(feed.lake),
        run_reference_query(name, awkward_folder, **delivered_tables),
    )


def test_newer_rejected_response_retracts_ingested_bars(feed, landing):
    landing.deliver(
        bronze_universe=[listing("A")],
        price_payloads=[make_response(1, "A", [make_vendor_bar(0)], minute=1)],
    )
    prices.start_price_ingest(feed).awaitTermination()
    assert collect_sorted(feed.lake.bronze_prices.read(), "date") == [day(0)]

    landing.deliver(price_payloads=[make_response(2, "A", "[", minute=2)])
    landing.deliver(
        price_payloads=[make_response(3, "A", [make_vendor_bar(1)], minute=0)]
    )
    prices.start_price_ingest(
        replace(feed, inputs=replace(feed.inputs, batch_bytes=1))
    ).awaitTermination()
    assert collect_sorted(prices.price_ingest_status(feed.lake)) == [
        ("A", day(100), 2, "bad_json", 0, None)
    ]
    assert collect_sorted(feed.lake.rejected_prices.read(), "payload") == ["["]


def test_batch_rewrites_only_affected_partitions_of_a_day(spark, feed, landing):
    symbols = [f"S{i}" for i in range(30)]
    bronze_table = feed.lake.bronze_prices
    bronze_table.write(
        make_df(
            spark,
            "bronze_prices",
            [make_bar("KEPT", 0, 1.0, 99), make_bar("REPLACED", 0, 1.0)],
        )
    )
    landing.deliver(
        bronze_universe=[listing(symbol) for symbol in symbols],
        price_payloads=[
            make_response(n, symbol, [make_vendor_bar(0)])
            for n, symbol in enumerate(symbols)
        ],
    )
    prices.start_price_ingest(feed).awaitTermination()
    files_before = set(bronze_table.read().inputFiles())
    landing.deliver(
        price_payloads=[make_response(99, "S0", [make_vendor_bar(0, 20)], minute=1)]
    )
    prices.start_price_ingest(feed).awaitTermination()
    assert len(files_before) > 5
    assert len(files_before - set(bronze_table.read().inputFiles())) == 1
    expected = dict.fromkeys(symbols, 10) | {"S0": 20, "KEPT": 1}
    assert collect_sorted(bronze_table.read(), "symbol", "close") == sorted(
        expected.items()
    )


def test_new_symbols_skip_existing_files_and_replay_writes_nothing(
    feed, landing, tmp_path
):
    def make_responses(response_ids: range) -> list[dict]:
        return [
            make_response(n, f"S{n}", [make_vendor_bar(0)] if n % 10 else "[")
            for n in response_ids
        ]

    members = [listing(f"S{i}") for i in range(200)]
    landing.deliver(bronze_universe=members, price_payloads=make_responses(range(100)))
    prices.start_price_ingest(feed).awaitTermination()
    landing.deliver(
        price_payloads=make_responses(range(100, 200)) * 2 + make_responses(range(5))
    )
    with unreadable(
        list_data_files(feed.lake.root) - list_data_files(tmp_path / "lake/live")
    ):
        prices.start_price_ingest(feed).awaitTermination()

    files_before_replay = list_data_files(feed.lake.root)
    delete_last_commit(tmp_path / "lake")
    prices.start_price_ingest(feed).awaitTermination()
    assert list_data_files(feed.lake.root) == files_before_replay
    assert collect_sorted(feed.lake.bronze_prices.read(), "symbol") == sorted(
        f"S{i}" for i in range(200) if i % 10
    )
    assert feed.lake.rejected_prices.read().count() == 20


def test_crash_during_partition_rewrite_causes_no_data_loss_or_duplicates(
    feed, landing, monkeypatch
):
    def truncate_partitions_and_fail(self, df, emptied):
        self.partitioning.overwrite(
            df.limit(0), self.path, self.partitioning.values_in(df)
        )
        stop()

    feed = replace(feed, lake=replace(feed.lake, n_parts=1))
    payloads = {"A": [make_vendor_bar(0)], "B": [make_vendor_bar(0)], "C": "["}
    initial_responses = [
        make_response(i, *request) for i, request in enumerate(payloads.items())
    ]
    landing.deliver(
        bronze_universe=list(map(listing, "ABC")), price_payloads=initial_responses
    )
    prices.start_price_ingest(feed).awaitTermination()
    late_responses = [
        make_response(n, symbol, [make_vendor_bar(0, 20)], minute=1)
        for n, symbol in enumerate("AC", 3)
    ]
    landing.deliver(price_payloads=late_responses)
    for failure_point in (
        (Table, "_write_some", truncate_partitions_and_fail),
        (Journal, "append", stop),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop"
        ):
            patch.setattr(*failure_point)
            prices.start_price_ingest(feed).awaitTermination()
    prices.start_price_ingest(feed).awaitTermination()
    stored_rows = collect_sorted(feed.lake.bronze_prices.read(), "symbol", "close")
    assert stored_rows == [("A", 20), ("B", 10), ("C", 20)]
    assert feed.lake.rejected_prices.read().isEmpty()


def test_day_compacted_by_batch_job_accepts_late_responses(feed, landing):
    landing.deliver(
        bronze_universe=list(map(listing, "ABC")),
        bronze_prices=[],
        price_payloads=[
            make_response(1, "A", [make_vendor_bar(0)]),
            make_response(2, "B", [make_vendor_bar(0)]),
        ],
    )
    prices.start_price_ingest(feed).awaitTermination()
    ingest.import_snapshots(feed.inputs, feed.lake)
    assert len(ingest.ingest_prices(feed.inputs, feed.lake).inputFiles()) == 1
    late_responses = [
        make_response(n, symbol, [make_vendor_bar(0, 20)], minute=1)
        for n, symbol in enumerate("AC", 3)
    ]
    landing.deliver(price_payloads=late_responses)
    prices.start_price_ingest(feed).awaitTermination()
    stored_rows = collect_sorted(feed.lake.bronze_prices.read(), "symbol", "close")
    assert stored_rows == [("A", 20), ("B", 10), ("C", 20)]
    assert feed.lake.rejected_prices.read().isEmpty()


def test_news_digests_are_appended_and_latest_successful_response_is_used(
    feed, landing, tmp_path
):
    articles = [
        {"title": title}
        for title in ("Record year. ", "–", "Weak but strong", "Fourth")
    ]
    landing.deliver(
        news_payloads=[
            make_response(1, "A", articles, minute=5),
            make_response(2, "B", articles),
            make_response(3, "C", articles, error="timeout"),
        ]
    )
    news.start_news_skew(feed).awaitTermination()
    landing.deliver(
        news_payloads=[
            make_response(4, "A", [{"title": "Lawsuit"}], minute=4),
            make_response(5, "A", None, minute=6, error="timeout"),
            make_response(6, "B", []),
            *(make_response(100 + n, f"S{n}", [{"title": "Probe"}]) for n in range(40)),
        ]
    )
    with unreadable(list_data_files(feed.lake.root)):
        news.start_news_skew(feed).awaitTermination()
    files_before_replay = list_data_files(feed.lake.root)
    delete_last_commit(tmp_path / "lake")
    news.start_news_skew(feed).awaitTermination()
    assert list_data_files(feed.lake.root) == files_before_replay
    assert collect_sorted(news.news_skew(feed.lake)) == [
        ("A", 1, 4, 1, 0, 3, "positive", "Record year; ; Weak but strong"),
        ("B", 6, 0, 0, 0, 0, None, None),
        ("C", None, 0, 0, 0, 0, None, None),
        *sorted((f"S{n}", 100 + n, 1, 0, 1, 0, "negative", "Probe") for n in range(40)),
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(feed, landing):
    journal = feed.lake.journal(
        "ids", "response_id bigint", lambda ids_df: ids_df.distinct()
    )
    for response_id, checkpoint in enumerate(["lost", "new"]):
        landing.deliver(news_payloads=[make_response(response_id, "A", [])])
        responses_df = feed.inputs.stream("news_payloads")
        feed.record(
            checkpoint, responses_df, journal, lambda batch_df: batch_df
        ).awaitTermination()
    assert collect_sorted(journal.read()) == [0, 1]


def test_api_calls_are_counted_per_clock_minute(feed, landing):
    landing.deliver(
        member_payloads=[make_response(1, 1, "[")],
        price_payloads=[make_response(1, "A", None, minute=0.99999, error="")],
        news_payloads=[make_response(i, "A", [], minute=1) for i in range(1_500)],
    )
    fetch_health.start_fetch_health(feed).awaitTermination()
    assert collect_sorted(fetch_health.fetch_health(feed.lake)) == [
        (make_timestamp(100, 21), 1, 1, 0, 1, 2 / 750),
        (make_timestamp(100, 21 + 1 / 60), 0, 0, 1_500, 0, 2.0),
    ]


def test_late_listing_adds_its_date_without_overwriting_company_name(feed, landing):
    landing.deliver(
        bronze_universe=[listing("A", 5, name="New")] * 2 + [listing("B", 4)]
    )
    universe.start_universe_state(feed).awaitTermination()
    assert collect_sorted(
        universe.universe_state(feed.lake).where("is_current"), "symbol"
    ) == ["A"]
    landing.deliver(bronze_universe=[listing("A", 2, name="Old"), listing(None, 6)])
    universe.start_universe_state(feed).awaitTermination()
    assert collect_sorted(universe.universe_state(feed.lake)) == [
        ("A", "New", "Tech", "Software", day(2), day(5), 2, False),
        ("B", "B Corp", "Tech", "Software", day(4), day(4), 1, False),
    ]


def test_earnings_join_articles_from_24_hours_before_to_48_hours_after(feed, landing):
    one_second = 1 / 3600
    report = {"symbol": "A", "announced_at": make_timestamp(10, 12)}
    hour_offsets = [-24 - one_second, -24, -one_second, 0, 48, 48 + one_second]
    articles = [
        make_article(
            article_id,
            "A",
            "Beats estimates",
            publisheddate=f"{make_timestamp(10, 12 + offset):%F %T}",
        )
        for article_id, offset in enumerate(hour_offsets)
    ]
    articles += [articles[3], make_article(9, "A", fetched_at=make_timestamp(10, 12))]
    landing.deliver(
        earnings_reports=[report, report | {"eps_actual": 1.0}, {"symbol": "A"}],
        news_articles=articles,
    )
    news.start_earnings_news(feed).awaitTermination()
    assert collect_sorted(
        news.earnings_news(feed.lake), "article_id", "phase", "sentiment"
    ) == [
        (1, "before", 1),
        (2, "before", 1),
        (3, "after", 1),
        (4, "after", 1),
    ]


def test_article_is_counted_once_in_each_of_three_sliding_windows(feed, landing):
    before_midnight = make_article(1, "A", "Rally", publisheddate="2025-01-11 23:59:59")
    at_midnight = make_article(
        2, "A", "Slump", publisheddate="unknown", fetched_at=make_timestamp(11)
    )
    landing.deliver(news_articles=[before_midnight, before_midnight, at_midnight])
    news_windows.start_sentiment_windows(feed).awaitTermination()
    assert collect_sorted(news_windows.sentiment_windows(feed.lake).drop("symbol")) == [
        (make_timestamp(8), make_timestamp(11), 1, 1, 0, "positive"),
        (make_timestamp(9), make_timestamp(12), 2, 1, 1, "mixed"),
        (make_timestamp(10), make_timestamp(13), 2, 1, 1, "mixed"),
        (make_timestamp(11), make_timestamp(14), 1, 0, 1, "negative"),
    ]


def test_stories_are_shuffled_by_symbol_and_shard(spark, feed, landing, as_if_large):
    landing.deliver(
        bronze_universe=[listing("A")], news_articles=[make_article(1, "A")]
    )
    query = news.start_new_stories(
        replace(feed, settings=Settings(stream_partitions=3))
    )
    query.awaitTermination()
    (join_keys,) = set(re.findall(r"Join \[(.*?)\]", query._jsq.explainInternal(False)))
    assert re.sub(r"#\d+", "", join_keys) == "symbol, shard"
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_price_correction_retracts_alert(feed, landing):
    spike_bars = [
        make_bar("A", i, price, 10) for i, price in enumerate([10.0, 12.0, 110.0])
    ]
    landing.deliver(bronze_universe=[listing("A")], bronze_prices=spike_bars)
    prices.start_alerts(feed).awaitTermination()
    assert collect_sorted(prices.alerts(feed.lake), "run_date") == [day(2)]
    landing.deliver(bronze_prices=[make_bar("A", 2, 11.0, 11)])
    prices.start_alerts(feed).awaitTermination()
    assert prices.alerts(feed.lake).isEmpty()


def test_symbol_added_to_universe_between_runs_gets_alerts_without_new_bars(
    feed, landing
):
    spike_bars = [
        make_bar("B", i, price, 10) for i, price in enumerate([10.0, 12.0, 110.0])
    ]
    landing.deliver(bronze_universe=[listing("A")], bronze_prices=spike_bars)
    prices.start_alerts(feed).awaitTermination()
    assert prices.alerts(feed.lake).isEmpty()
    landing.deliver(bronze_universe=[listing("B")])
    prices.start_alerts(feed).awaitTermination()
    assert collect_sorted(prices.alerts(feed.lake), "symbol", "run_date") == [
        ("B", day(2))
    ]


def test_late_article_merges_two_bursts(feed, landing):
    def make_articles_at(*hours: float) -> list[dict]:
        return [
            make_article(
                int(hour * 10), "A", publisheddate=f"{make_timestamp(0, hour):%F %T}"
            )
            for hour in hours
        ]

    landing.deliver(news_articles=make_articles_at(1, 1.5, 3, 5, 6.5, 8))
    news_windows.start_news_bursts(feed).awaitTermination()
    assert collect_sorted(news_windows.news_bursts(feed.lake), "burst_start") == [
        make_timestamp(0, 1),
        make_timestamp(0, 5),
    ]
    landing.deliver(news_articles=make_articles_at(4))
    news_windows.start_news_bursts(feed).awaitTermination()
    assert collect_sorted(news_windows.news_bursts(feed.lake)) == [
        ("A", make_timestamp(0, 1), make_timestamp(0, 8), 7, 0)
    ]


def test_burst_extends_into_next_month_without_reading_older_partitions(
    feed, landing, tmp_path
):
    def make_articles_at(*times: tuple) -> list[dict]:
        timestamps = [make_timestamp(*time) for time in times]
        return [
            make_article(int(ts.timestamp()), "A", publisheddate=f"{ts:%F %T}")
            for ts in timestamps
        ]

    landing.deliver(
        news_articles=make_articles_at((0, 1), (58, 20), (58, 21.5), (58, 23))
    )
    news_windows.start_news_bursts(feed).awaitTermination()
    # Temporarily corrupt the January files so that any attempt to read them fails.
    january_files = {
        path: path.read_bytes() for path in tmp_path.rglob("month=2025-01-01/*.parquet")
    }
    for path in january_files:
        path.write_bytes(b"not a table")
    landing.deliver(news_articles=make_articles_at((59, 0.5)))
    news_windows.start_news_bursts(feed).awaitTermination()
    for path, content in january_files.items():
        path.write_bytes(content)
    assert len(january_files) == 2
    assert collect_sorted(news_windows.news_bursts(feed.lake)) == [
        ("A", make_timestamp(58, 20), make_timestamp(59, 0.5), 4, 0)
    ]


def test_running_stream_never_updates_emitted_story(feed, landing):
    original_article = make_article(1, "A", "First wording")
    landing.deliver(
        bronze_universe=[listing("A")],
        news_articles=[original_article, original_article, make_article(2, "UNLISTED")],
    )
    query = news.start_new_stories(replace(feed, every="0 seconds"))
    try:
        query.processAllAvailable()
        landing.deliver(
            news_articles=[
                make_article(3, "A", "Edited wording", url=original_article["url"]),
                make_article(4, "A", None, url=""),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(news.read_new_stories(feed.lake), "story_key", "title") == [
        ("id:4", None),
        (f"url:{original_article['url']}", "First wording"),
    ]
