"""Lexicon-based sentiment scoring for news articles."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    contains,
    count_if,
    lit,
    lower,
    size,
    when,
)

from marketsift.functions import ColumnOrName, as_column
from marketsift.functions.text import fill_null

TONES = ("positive", "negative", "neutral")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase phrases that indicate positive or negative sentiment."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @property
    def polarities(self) -> dict[str, int]:
        """Map each phrase to its polarity, +1 or -1."""
        return dict.fromkeys(self.positive, 1) | dict.fromkeys(self.negative, -1)


# Common market news phrases that indicate positive or negative sentiment about a company.
MARKET_LEXICON = Lexicon(
    positive=(
        "beat estimates",
        "beats estimates",
        "beat earnings",
        "beats earnings",
        "raises guidance",
        "raise guidance",
        "upgraded",
        "upgrade",
        "record",
        "strong",
        "surge",
        "rally",
        "buy rating",
        "overweight",
        "positive",
    ),
    negative=(
        "misses estimates",
        "missed estimates",
        "miss earnings",
        "missed earnings",
        "cuts guidance",
        "cut guidance",
        "downgraded",
        "downgrade",
        "lawsuit",
        "probe",
        "investigation",
        "weak",
        "slump",
        "plunge",
        "sell rating",
        "underweight",
        "negative",
    ),
)


def article_content(
    title: ColumnOrName = "title", text: ColumnOrName = "text"
) -> Column:
    """Join the title and text with a space and lowercase the result for phrase matching."""
    return lower(concat_ws(" ", fill_null(title, ""), fill_null(text, "")))


def sentiment_score(content: ColumnOrName, lexicon: Lexicon = MARKET_LEXICON) -> Column:
    """Return the number of positive phrases matched minus the number of negative phrases matched.

    Uses substring matching, counts each phrase at most once and ignores negation.
    """
    content = as_column(content)

    def count_matches(phrases: tuple[str, ...]) -> Column:
        matches = array(*(contains(content, lit(phrase)) for phrase in phrases))
        return size(array_remove(matches, False))

    return count_matches(lexicon.positive) - count_matches(lexicon.negative)


def sentiment_label(score: ColumnOrName) -> Column:
    """Label a score as positive, negative or neutral based on its sign."""
    score = as_column(score)
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def tone_counts(score: ColumnOrName = "sentiment") -> list[Column]:
    """Aggregates: ``n_positive`` and ``n_negative``, counting scores above and below 0."""
    score = as_column(score)
    return [
        count_if(score > 0).alias("n_positive"),
        count_if(score < 0).alias("n_negative"),
    ]


def sentiment_skew(
    n_positive: ColumnOrName = "n_positive", n_negative: ColumnOrName = "n_negative"
) -> Column:
    """Return the dominant sentiment, or "mixed" if the counts are equal (including both zero)."""
    net_count = as_column(n_positive) - as_column(n_negative)
    return (
        when(net_count > 0, "positive")
        .when(net_count < 0, "negative")
        .otherwise("mixed")
    )
