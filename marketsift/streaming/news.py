"""News streams for per-symbol sentiment skew, deduplicated stories and earnings coverage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from marketsift.functions.dates import add_hours, utc_date
from marketsift.operators.news import (
    COUNT_COLUMNS,
    score_articles,
    story_key,
    with_news_digest,
    with_sentiment,
)
from marketsift.operators.payloads import (
    NEWS_RESPONSE_ORDER,
    get_latest_news_responses,
    decode_articles,
)
from marketsift.operators.ranking import latest_per_key
from marketsift.operators.skew import deduplicate_stream, explode_shards, hash_shard
from marketsift.operators.universe import conform_universe
from marketsift.sources.files import read_or_empty
from marketsift.sources.journals import Journal
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize
from marketsift.streaming.feed import StreamContext

DAYS_BEFORE_EARNINGS = 1
DAYS_AFTER_EARNINGS = 2

_DIGESTS_SCHEMA = """
    symbol string, succeeded boolean, fetched_at timestamp, response_id bigint, n_articles int,
    n_positive int, n_negative int, n_neutral int, skew string, headlines string
"""
_STORIES_SCHEMA = """
    symbol string, story_key string, company_name string, sector string,
    article_id bigint, title string, sentiment int
"""
_EARNINGS_NEWS_SCHEMA = """
    symbol string, announced_at timestamp, article_id bigint, published_ts timestamp,
    phase string, sentiment int
"""


def stream_distinct_articles(feed: StreamContext) -> DataFrame:
    """Stream scored archive articles, deduplicated by ``article_id`` and without text columns."""
    scored_df = score_articles(feed.inputs.stream("news_articles"))
    projected_df = scored_df.select(
        "article_id", "symbol", "sentiment", "published_ts", "fetched_at"
    )
    return deduplicate_stream(projected_df, ["article_id"])


def _get_digest_journal(lake: Lake) -> Journal:
    select_latest = partial(
        latest_per_key, key=["symbol"], precedence=NEWS_RESPONSE_ORDER
    )
    return lake.journal("live/news_digests", _DIGESTS_SCHEMA, select_latest)


def start_news_skew(feed: StreamContext) -> StreamingQuery:
    """Maintain a digest of each symbol's latest successful news response.

    Each micro-batch appends one digest per symbol without reading existing digests. They are
    deduplicated on read or during compaction, so late-arriving responses are handled correctly.
    """

    def build_digests(batch_df: DataFrame) -> DataFrame:
        latest_df = materialize(get_latest_news_responses(batch_df))
        return with_news_digest(
            latest_df, decode_articles(latest_df, feed.settings.articles_per_symbol)
        )

    responses_df = feed.inputs.stream("news_payloads")
    return feed.record(
        "news_digests", responses_df, _get_digest_journal(feed.lake), build_digests
    )


def news_skew(lake: Lake) -> DataFrame:
    """Read each symbol's digest. Its ``response_id`` is null if all its calls failed."""
    response_id = when(col("succeeded"), col("response_id")).alias("response_id")
    return (
        _get_digest_journal(lake)
        .read()
        .select("symbol", response_id, *COUNT_COLUMNS, "skew", "headlines")
    )


def start_new_stories(feed: StreamContext) -> StreamingQuery:
    """Emit the first occurrence of each story for every listed symbol.

    Streaming joins have no automatic skew handling, so the join key is salted with a shard number.
    """
    n_shards = lit(feed.settings.stream_symbol_shards)
    companies_df = materialize(conform_universe(feed.inputs.read("bronze_universe")))
    articles_df = with_sentiment(feed.inputs.stream("news_articles")).select(
        "symbol", story_key().alias("story_key"), "article_id", "title", "sentiment"
    )
    stories_df = (
        deduplicate_stream(articles_df, ["symbol", "story_key"])
        .withColumn("shard", hash_shard("story_key", n_shards))
        .join(
            companies_df.withColumn("shard", explode_shards(n_shards)),
            ["symbol", "shard"],
        )
        .select(
            "symbol",
            "story_key",
            "company_name",
            "sector",
            "article_id",
            "title",
            "sentiment",
        )
    )
    return feed.append("stories", stories_df)


def read_new_stories(lake: Lake) -> DataFrame:
    """Read the deduplicated stories emitted so far."""
    return read_or_empty(lake.spark, lake.path("live/stories"), _STORIES_SCHEMA)


def start_earnings_news(feed: StreamContext) -> StreamingQuery:
    """Join earnings announcements to articles published around them, regardless of arrival order.

    The stream-stream join key includes the day, so a row only scans state for matching days. A
    symbol's coverage peaks on its earnings day, so the key is also salted to mitigate skew.
    """
    n_shards = lit(feed.settings.stream_symbol_shards)
    day_offsets = explode(
        lit(list(range(-DAYS_BEFORE_EARNINGS, DAYS_AFTER_EARNINGS + 1)))
    )
    announcements_df = (
        feed.inputs.stream("earnings_reports")
        .select("symbol", "announced_at")
        .dropna()
        .dropDuplicates()
        .withColumn("day", day_offsets)
        .withColumn("day", date_add(utc_date("announced_at"), "day"))
        .withColumn("shard", explode_shards(n_shards))
    )
    articles_df = stream_distinct_articles(feed).withColumns(
        {"day": utc_date("published_ts"), "shard": hash_shard("article_id", n_shards)}
    )
    published_ts = col("published_ts")
    in_earnings_window = published_ts.between(
        add_hours("announced_at", -24 * DAYS_BEFORE_EARNINGS),
        add_hours("announced_at", 24 * DAYS_AFTER_EARNINGS),
    )
    phase = when(published_ts < col("announced_at"), "before").otherwise("after")
    matched_df = (
        announcements_df.join(articles_df, ["symbol", "day", "shard"])
        .where(in_earnings_window)
        .select(
            "symbol",
            "announced_at",
            "article_id",
            "published_ts",
            phase.alias("phase"),
            "sentiment",
        )
    )
    return feed.append("earnings_news", matched_df)


def earnings_news(lake: Lake) -> DataFrame:
    """Read the matched announcement-article pairs."""
    return read_or_empty(
        lake.spark, lake.path("live/earnings_news"), _EARNINGS_NEWS_SCHEMA
    )
