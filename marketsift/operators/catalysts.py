"""News and earnings as potential catalysts for price moves.

Stories can be heavily skewed towards one symbol, so they are never shuffled by symbol alone:
windows run over daily counts, and join keys include the date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from marketsift.functions.dates import add_hours, utc_date
from marketsift.functions.numeric import (
    correlation,
    finite,
    meets_threshold,
    relative_change,
    zscore,
)
from marketsift.functions.sentiment import sentiment_skew, tone_counts
from marketsift.functions.text import null_if_empty, fill_null
from marketsift.operators.calendars import join_next_bar
from marketsift.operators.ranking import latest_per_key
from marketsift.operators.signals import SCORE, SIGNAL_KEY
from marketsift.settings import DEFAULTS, Settings

NEWS_BASELINE_DAYS = 59
CLOSING_HOUR_UTC = 20
REACTION_DAYS = 7


def news_intensity(stories: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the z-score of each symbol's daily story count against its trailing baseline.

    Days without stories count as 0. They only affect the denominator, so they need no rows.
    """
    date_window = Window.partitionBy("symbol").orderBy(unix_date("news_date"))
    baseline_window = date_window.rangeBetween(-NEWS_BASELINE_DAYS, -1)
    days_covered = datediff("news_date", F.min("news_date").over(date_window))
    # Decimal arithmetic keeps the variance exact, so constant counts have a stddev of exactly 0.
    count = col("n_stories").cast("decimal(14,0)")
    rolling_sums = (
        stories.groupBy("symbol", "news_date")
        .agg(F.count("*").alias("n_stories"))
        .withColumns(
            {
                "n_baseline_days": least(days_covered, lit(NEWS_BASELINE_DAYS)),
                "total": zeroifnull(F.sum(count).over(baseline_window)),
                "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
            }
        )
    )
    n_days = col("n_baseline_days")
    total = col("total")
    return (
        rolling_sums.withColumn(
            "baseline_mean", try_divide(total.cast("double"), n_days)
        )
        .withColumn(
            "baseline_std",
            try_divide(sqrt(n_days * col("squares") - total * total), n_days),
        )
        .withColumn("intensity_z", zscore("n_stories", "baseline_mean", "baseline_std"))
        .withColumn(
            "flag_news_spike",
            meets_threshold("intensity_z", settings.news_intensity_z_threshold),
        )
        .drop("total", "squares")
    )


def news_behind_anomalies(
    signals: DataFrame, stories: DataFrame, news_days: int = 3
) -> DataFrame:
    """Aggregate stories for each passing signal over its run date and the preceding ``news_days``.

    The lead story is the latest, with ties broken by highest absolute sentiment, then lowest ID.
    """
    precedence = struct(
        "published_ts",
        F.abs("sentiment"),
        bitwise_not("article_id"),
        "article_id",
        "title",
    )
    count_cols = ("n_stories", "n_positive", "n_negative")
    daily_news = stories.groupBy("symbol", "news_date").agg(
        F.count("*").alias("n_stories"), *tone_counts(), F.max(precedence).alias("lead")
    )
    run_dates = array(
        *(date_add("news_date", offset) for offset in range(news_days + 1))
    )
    trailing_news = (
        daily_news.withColumn("run_date", explode(run_dates))
        .groupBy(*SIGNAL_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("lead").alias("lead"),
        )
    )
    return (
        signals.where("passed")
        .join(
            trailing_news.withColumn("skew", sentiment_skew()), list(SIGNAL_KEY), "left"
        )
        .select(
            *SIGNAL_KEY,
            SCORE,
            *(zeroifnull(name).alias(name) for name in count_cols),
            fill_null("skew", "no_news").alias("skew"),
            col("lead.article_id").alias("lead_article_id"),
            col("lead.title").alias("lead_title"),
        )
    )


def site_sentiment_accuracy(
    stories: DataFrame, returns: DataFrame, max_wait_days: int = 4
) -> DataFrame:
    """Measure per news site how often story sentiment matches the sign of the next bar's return."""
    matched = join_next_bar(stories, "news_date", returns, max_wait_days)
    agreement = signum("sentiment") * signum("ret_1d")
    return matched.groupBy(
        fill_null(null_if_empty("site"), "unknown").alias("site")
    ).agg(
        F.count("*").alias("n_stories"),
        F.count("ret_1d").alias("n_matched"),
        count_if(agreement > 0).alias("n_agree"),
        count_if(agreement < 0).alias("n_disagree"),
        correlation("sentiment", "ret_1d").alias("correlation"),
    )


def earnings_surprises(
    reports: DataFrame, signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each quarter's latest report against its EPS estimate and join the market reaction.

    The reaction is the symbol's first bar to close after the announcement, within a week.
    """
    dated_reports = reports.where(isnotnull("period_end"))
    latest_reports = latest_per_key(
        dated_reports, ["symbol", "period_end"], ["ingestion_date", "report_id"]
    )
    surprises = latest_reports.where(finite("eps_actual").isNotNull()).select(
        "symbol",
        "period_end",
        "report_id",
        relative_change("eps_actual", finite("eps_estimate")).alias("surprise"),
        utc_date(add_hours("announced_at", 24 - CLOSING_HOUR_UTC)).alias(
            "next_close_on"
        ),
    )
    surprise_label = (
        when(isnull("surprise"), "unknown")
        .when(meets_threshold("surprise", settings.eps_surprise_threshold), "beat")
        .when(
            meets_threshold(-col("surprise"), settings.eps_surprise_threshold), "miss"
        )
        .otherwise("in_line")
    )
    reactions = signals.select(*SIGNAL_KEY, "ret_1d", "rvol_60", SCORE)
    return join_next_bar(
        surprises, "next_close_on", reactions, REACTION_DAYS - 1
    ).select(
        "symbol",
        "period_end",
        "report_id",
        "surprise",
        surprise_label.alias("verdict"),
        col("run_date").alias("reaction_date"),
        "ret_1d",
        "rvol_60",
        SCORE,
    )
