"""Queries for current and archived news and its relationship to price moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from marketsift.jobs import silver
from marketsift.jobs.news import bootstrap_archive, refresh_news
from marketsift.market import Market
from marketsift.operators import (
    catalysts,
    co_mentions,
    components,
    coverage,
    episodes,
    news,
    payloads,
    spillover,
)
from marketsift.operators.stories import STORY_COLUMNS
from marketsift.operators.universe import conform_universe
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake


def _read_news_archive(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("news_articles")


def _load_stories(spark: SparkSession, folder: str) -> DataFrame:
    return news.conform_stories(_read_news_archive(spark, folder))


def decode_news(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each symbol's current news response into articles."""
    responses = Inputs(spark, folder).read("news_payloads")
    return payloads.decode_current_articles(responses, settings.articles_per_symbol)


def news_skew(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each symbol's current articles by sentiment and report the sentiment skew."""
    symbols = Inputs(spark, folder).read("news_payloads").select("symbol").distinct()
    return news.with_news_digest(symbols, decode_news(spark, folder, settings)).drop(
        "headlines"
    )


def notable_headlines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select and clean up to three current headlines per symbol."""
    headlines = news.with_headlines(decode_news(spark, folder, settings)).where(
        isnotnull("headline")
    )
    return headlines.select(
        "symbol", "headline_rank", "pos", "published_ts", "sentiment", "headline"
    )


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a lexicon-based sentiment score and label for each archived article."""
    scored = news.with_sentiment(_read_news_archive(spark, folder))
    return scored.select(
        "article_id", "symbol", "sentiment", "sentiment_label"
    ).distinct()


def silver_news(spark: SparkSession, folder: str) -> DataFrame:
    """Build the story table: one row per symbol and story, with its timestamp and sentiment."""
    return silver.build_news(_read_news_archive(spark, folder), Lake.temporary(spark))


def news_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all raw news responses into the archive and merge them into the story table."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    bootstrap_archive(inputs, lake)
    return refresh_news(inputs, lake).select(*STORY_COLUMNS)


def lexicon_phrase_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each sentiment phrase against the archive and the editors' labels."""
    return news.audit_lexicon(
        _read_news_archive(spark, folder), Inputs(spark, folder).read("article_labels")
    )


def approx_headline_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent headline terms per sentiment label as candidates for the lexicon."""
    return coverage.frequent_headline_terms(_read_news_archive(spark, folder))


def approx_distinct_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches per sector and estimate daily and 30-day distinct story counts."""
    universe = conform_universe(Inputs(spark, folder).read("bronze_universe"))
    return coverage.estimate_distinct_stories(
        silver.build_story_sketches(
            _read_news_archive(spark, folder), universe, Lake.temporary(spark)
        )
    )


def news_intensity_zscore(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag spikes in each symbol's daily story count by z-score."""
    return catalysts.news_intensity(_load_stories(spark, folder), settings)


def signal_news_window(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each historical anomaly to the news in a trailing window of a few days."""
    market = Market.from_folder(spark, folder, settings)
    return catalysts.news_behind_anomalies(
        market.signals(), _load_stories(spark, folder)
    )


def sentiment_return_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between lexicon-based sentiment and returns for each news site."""
    return catalysts.site_sentiment_accuracy(
        _load_stories(spark, folder), Market.from_folder(spark, folder).returns()
    )


def eps_surprises(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each earnings report's EPS surprise and join the first bar that could reflect it."""
    market = Market.from_folder(spark, folder, settings)
    reports = Inputs(spark, folder).read("earnings_reports")
    return catalysts.earnings_surprises(reports, market.signals(), settings)


def weekly_recap(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each week's ten most anomalous symbols, with their price moves and news."""
    market = Market.from_folder(spark, folder, settings)
    return episodes.weekly_recap(market.signals(), _load_stories(spark, folder))


def co_mentioned_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbol pairs that frequently co-occur in stories."""
    return co_mentions.find_co_mentioned_pairs(_read_news_archive(spark, folder))


def co_mention_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into connected components of the co-mention graph."""
    symbols = _read_news_archive(spark, folder).select("symbol").distinct()
    return components.label_connected_components(
        symbols, co_mentioned_symbols(spark, folder)
    )


def anomaly_spillover(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate the latest day's scores through the co-mention graph to measure exposure."""
    market = Market.from_folder(spark, folder, settings)
    return spillover.spillover(
        market.daily_signals(), co_mentioned_symbols(spark, folder)
    )
