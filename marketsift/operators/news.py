"""Article sentiment scoring, story deduplication and per-symbol digests of current news."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
    zeroifnull,
)

from marketsift.functions.dates import parse_timestamp, utc_date
from marketsift.functions.sentiment import (
    MARKET_LEXICON,
    TONES,
    Lexicon,
    article_content,
    sentiment_label,
    sentiment_score,
    sentiment_skew,
    tone_counts,
)
from marketsift.functions.text import (
    clean_headline,
    fill_template,
    concat_ordered,
    null_if_empty,
    fill_null,
)

NOTABLE_HEADLINES = 3
COUNT_COLUMNS = ("n_articles", "n_positive", "n_negative", "n_neutral")


def with_sentiment(articles: DataFrame, lexicon: Lexicon = MARKET_LEXICON) -> DataFrame:
    """Add ``sentiment`` and ``sentiment_label``, computed from the full title and text.

    Call this before any shuffle so the text, by far the widest column, can be dropped first.
    """
    return (
        articles.withColumn("_content", article_content())
        .withColumn("sentiment", sentiment_score("_content", lexicon))
        .withColumn("sentiment_label", sentiment_label("sentiment"))
        .drop("_content")
    )


def published_time() -> Column:
    """Parse the publication timestamp from whichever field the vendor populated."""
    return parse_timestamp(coalesce(null_if_empty("publisheddate"), "published_at"))


def score_articles(articles: DataFrame, lexicon: Lexicon = MARKET_LEXICON) -> DataFrame:
    """Add the sentiment columns and ``published_ts``."""
    return with_sentiment(articles, lexicon).withColumn(
        "published_ts", published_time()
    )


def article_group_key(articles: DataFrame) -> list[str]:
    """Return the grouping columns for articles: ``symbol``, plus ``run_date`` if present."""
    return [name for name in ("symbol", "run_date") if name in articles.columns]


def story_key() -> Column:
    """Build a story's per-symbol deduplication key: its URL, falling back to its article ID."""
    return coalesce(
        fill_template("url:{url}", url=null_if_empty("url")),
        fill_template("id:{article_id}"),
    )


def conform_stories(archive: DataFrame, lexicon: Lexicon = MARKET_LEXICON) -> DataFrame:
    """Deduplicate the article archive by symbol and story, keeping the latest version.

    ``news_date`` is the UTC publication date, or the first fetch date if that cannot be parsed.
    """
    version = struct(
        "fetched_at",
        "article_id",
        null_if_empty("url").alias("url"),
        fill_null("title", "").alias("title"),
        coalesce("site", "source").alias("site"),
        "sentiment",
        "published_ts",
    )
    stories = (
        score_articles(archive, lexicon)
        .groupBy("symbol", story_key())
        .agg(
            F.max(version).alias("latest"),
            F.min("fetched_at").alias("first_fetched_at"),
            count_distinct("article_id").alias("n_versions"),
        )
    )
    return stories.select(
        "latest.article_id",
        "symbol",
        *(
            f"latest.{name}"
            for name in ("url", "title", "site", "sentiment", "published_ts")
        ),
        "first_fetched_at",
        utc_date(coalesce("latest.published_ts", "first_fetched_at")).alias(
            "news_date"
        ),
        "n_versions",
    )


def stories_with_text(archive: DataFrame) -> DataFrame:
    """Return the ``conform_stories`` output with the ``text`` of each story's latest version."""
    texts = archive.select("article_id", "text").distinct()
    return conform_stories(archive).join(texts, "article_id")


def with_headlines(articles: DataFrame, lexicon: Lexicon = MARKET_LEXICON) -> DataFrame:
    """Score and rank each symbol's current articles by recency, then by absolute sentiment.

    ``headline`` is the cleaned title for top-ranked articles and null otherwise. Untitled
    articles are still ranked, so a symbol can have fewer than three headlines.
    """
    rank_window = Window.partitionBy(article_group_key(articles)).orderBy(
        desc_nulls_last("published_ts"), F.abs("sentiment").desc(), "pos"
    )
    is_notable = col("headline_rank") <= NOTABLE_HEADLINES
    return (
        score_articles(articles, lexicon)
        .withColumn("headline_rank", row_number().over(rank_window))
        .withColumn(
            "headline", when(is_notable, clean_headline(null_if_empty("title")))
        )
    )


def with_news_digest(
    df: DataFrame, articles: DataFrame, lexicon: Lexicon = MARKET_LEXICON
) -> DataFrame:
    """Add sentiment counts, ``skew`` and concatenated ``headlines`` for each symbol's current news.

    Symbols without articles are retained, with counts of 0 and a null skew.
    """
    group_key = article_group_key(articles)
    digest = (
        with_headlines(articles, lexicon)
        .groupBy(group_key)
        .agg(
            count("*").alias("n_articles"),
            *tone_counts(),
            count_if(col("sentiment") == 0).alias("n_neutral"),
            concat_ordered("headline", "headline_rank", "; ").alias("headlines"),
        )
    )
    return df.join(
        digest.withColumn("skew", sentiment_skew()), group_key, "left"
    ).select(
        *df.columns,
        *(zeroifnull(name).cast("int").alias(name) for name in COUNT_COLUMNS),
        "skew",
        "headlines",
    )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep the editor labels whose ``tone`` exactly matches one of ``TONES``."""
    return labels.where(col("tone").isin(*TONES))


def audit_lexicon(
    archive: DataFrame, labels: DataFrame, lexicon: Lexicon = MARKET_LEXICON
) -> DataFrame:
    """Count matching articles, substring-only matches and label agreement per lexicon phrase."""

    def match_phrase(phrase: str) -> Column:
        is_whole_word = col("content").rlike(f"(?<![a-z]){re.escape(phrase)}(?![a-z])")
        details = struct(
            lit(phrase).alias("phrase"), is_whole_word.alias("stands_alone")
        )
        return when(col("content").contains(phrase), details)

    matches = (
        archive.select("article_id", article_content().alias("content"))
        .select("article_id", inline(array(*map(match_phrase, lexicon.polarities))))
        .where(isnotnull("phrase"))
        .distinct()
        .join(filter_valid_labels(labels), "article_id", "left")
    )
    phrase_tone = when(col("phrase").isin(*lexicon.positive), "positive").otherwise(
        "negative"
    )
    counts = matches.groupBy("phrase").agg(
        count("*").alias("n_articles"),
        count_if(~col("stands_alone")).alias("n_inside_words"),
        count("tone").alias("n_labelled"),
        count_if(col("tone") == phrase_tone).alias("n_agreeing"),
    )
    polarities = map_from_arrays(
        lit(list(lexicon.polarities)), lit(list(lexicon.polarities.values()))
    )
    phrases = archive.sparkSession.tvf.explode(polarities).toDF("phrase", "polarity")
    return phrases.join(counts, "phrase", "left").fillna(0)
