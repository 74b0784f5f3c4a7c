"""Queries that train and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from marketsift.jobs import training
from marketsift.market import Market
from marketsift.models import themes
from marketsift.models.clusters import symbol_clusters
from marketsift.models.factors import factor_shares
from marketsift.models.joint_outliers import joint_outliers
from marketsift.models.profiles import build_return_profiles
from marketsift.models.score_weights import fit_score_weights
from marketsift.models.similar_movers import similar_movers
from marketsift.operators.news import stories_with_text
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs
from marketsift.sources.scratch import materialize, new_scratch_path


def _build_return_profiles(market: Market) -> DataFrame:
    return build_return_profiles(market.returns(), market.trading_days())


def approx_similar_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by recent returns."""
    return similar_movers(_build_return_profiles(Market.from_folder(spark, folder)))


def learned_symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols by their return profiles."""
    market = Market.from_folder(spark, folder)
    return symbol_clusters(_build_return_profiles(market), market.universe)


def learned_return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each symbol's recent return variance explained by three factors."""
    return factor_shares(_build_return_profiles(Market.from_folder(spark, folder)))


def learned_score_weights(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit per-sector score weights to predict the magnitude of the next price move."""
    market = Market.from_folder(spark, folder, settings)
    return fit_score_weights(market.bars(), market.universe, settings)


def learned_joint_outliers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each symbol's recent bars for multivariate outliers in return, volume and range."""
    market = Market.from_folder(spark, folder, settings)
    return joint_outliers(market.signals(), market.trading_days())


def learned_next_bar_anomaly(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that a symbol passes the screen on its next bar."""
    market = Market.from_folder(spark, folder, settings)
    return training.train_next_bar_model(market, new_scratch_path(spark, "next-bar"))


def learned_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment classifier on the editors' labels and apply it to the full archive."""
    inputs = Inputs(spark, folder)
    return training.train_tone_model(
        inputs.read("news_articles"),
        inputs.read("article_labels"),
        new_scratch_path(spark, "tone"),
    )


def learned_news_themes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Discover themes in the news archive and return the top themes for each screened move."""
    stories = materialize(
        stories_with_text(Inputs(spark, folder).read("news_articles"))
    )
    screened = Market.from_folder(spark, folder, settings).screen().listed
    return themes.themes_behind_moves(
        screened, stories, themes.discover_themes(stories)
    )


def news_theme_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate discovered themes against the editors' labels, which are not used in training."""
    inputs = Inputs(spark, folder)
    stories = materialize(stories_with_text(inputs.read("news_articles")))
    theme_assignments = themes.with_theme(stories, themes.discover_themes(stories))
    return themes.evaluate_themes(
        theme_assignments, inputs.read_or_empty("article_themes")
    )
