"""Compact summaries of story volume and headline term frequency across the news archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from marketsift.functions.dates import utc_date
from marketsift.functions.text import words
from marketsift.operators.news import with_sentiment
from marketsift.operators.skew import salted_join
from marketsift.operators.universe import sector_name
from marketsift.sources.scratch import materialize

MIN_TERM_LENGTH = 4

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_SKETCH_SIZE_LOG2 = 14


def story_sketches(archive: DataFrame, universe: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the URLs fetched for each sector and day."""
    mentions = archive.where(col("url") != "").select(
        "symbol",
        utc_date("fetched_at").alias("fetch_date"),
        xxhash64("url").alias("story"),
    )
    return (
        salted_join(
            mentions, universe.select("symbol", "sector"), "symbol", "story", "left"
        )
        .groupBy(sector_name("sector").alias("sector"), "fetch_date")
        .agg(hll_sketch_agg("story", _SKETCH_SIZE_LOG2).alias("sketch"))
    )


def estimate_distinct_stories(sketches: DataFrame, n_days: int = 30) -> DataFrame:
    """Estimate each sector's daily and trailing ``n_days`` distinct story counts from sketches."""
    trailing_window = (
        Window.partitionBy("sector")
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(1 - n_days, 0)
    )
    return sketches.select(
        "sector",
        "fetch_date",
        hll_sketch_estimate("sketch").alias("stories_1d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            f"stories_{n_days}d"
        ),
    )


def frequent_headline_terms(archive: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of headline terms per sentiment label.

    Map-side aggregation keeps the shuffle about as small as a sketch would, so no approximation
    is needed and ``estimated_count`` is exact.
    """
    titles = (
        with_sentiment(archive)
        .select("article_id", "sentiment_label", "title")
        .distinct()
    )
    term_counts = materialize(
        titles.select(
            "sentiment_label", explode(words("title", MIN_TERM_LENGTH)).alias("term")
        )
        .groupBy("sentiment_label", "term")
        .agg(count("*").alias("estimated_count"))
    )
    label_totals = term_counts.groupBy("sentiment_label").agg(
        F.sum("estimated_count").alias("n_terms")
    )
    with_totals = term_counts.join(broadcast(label_totals), "sentiment_label")
    return with_totals.where(col("estimated_count") / col("n_terms") >= min_share)
