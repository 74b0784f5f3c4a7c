"""Anomaly signals: measures, event flags and the score used to rank symbols."""

import datetime as dt
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, try_divide, when

from marketsift.functions.numeric import (
    capped,
    is_true,
    meets_threshold,
    rounded,
    simple_return,
    zscore,
)
from marketsift.operators.features import (
    FEATURE_COLUMNS,
    last_bar_features,
    rolling_features,
)
from marketsift.settings import DEFAULTS, Settings

# Score weights for the size of the price move, relative volume and the event flag count.
# The first two terms are capped so they cannot dominate the score.
SCORE_WEIGHTS = {"z": 0.5, "rvol": 0.3, "flags": 0.2}
Z_CAP = 4.0
RVOL_CAP = 5.0

MEASURES = ("ret_1d", "z_ret_1d", "rvol_60")
STATES = ("is_52w_high", "is_52w_low", "above_200_prev", "above_200_curr")
FLAGS = (
    "flag_200d_cross_up",
    "flag_200d_cross_down",
    "flag_large_move",
    "flag_high_rvol",
    "flag_52w_high",
    "flag_52w_low",
)
SCORE = "interestingness_score"

SIGNAL_KEY = ("symbol", "run_date")
SIGNAL_COLUMNS = (*MEASURES, *STATES, *FLAGS, "event_flag_count", SCORE)
BRIEF_COLUMNS = (*MEASURES, "event_flag_count", SCORE)

_CURRENT_BAR_ALIASES = {
    name: f"{name}_d1" for name in ("close", "open", "high", "low", "volume")
}
FULL_ROW_COLUMNS = (
    *SIGNAL_KEY,
    *_CURRENT_BAR_ALIASES.values(),
    *FEATURE_COLUMNS,
    *SIGNAL_COLUMNS,
)

_SCORE_TIE_TOLERANCE = 1e-6
_REVISION_THRESHOLD = 1e-4


def score_terms() -> dict[str, Column]:
    """Return the unweighted score terms, keyed like ``SCORE_WEIGHTS``. Missing terms are 0."""
    return {
        "z": capped(F.abs("z_ret_1d"), Z_CAP),
        "rvol": capped("rvol_60", RVOL_CAP),
        "flags": col("event_flag_count").cast("double"),
    }


def score_features(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the signal columns and ``passed`` to feature rows, and rename ``date`` to ``run_date``.

    Despite its name, ``z_ret_1d`` is the z-score of the close against earlier closes. When an input
    is missing, state columns are null and flags are false.
    """
    with_measures = features.withColumnRenamed("date", "run_date").withColumns(
        {
            "ret_1d": simple_return("close", "close_d2"),
            "z_ret_1d": zscore("close", "close_60d_mean", "close_60d_std"),
            "rvol_60": try_divide("volume", "vol_60d_median"),
            "is_52w_high": rounded("high") >= rounded("high_252d_max"),
            "is_52w_low": rounded("low") <= rounded("low_252d_min"),
            "above_200_prev": rounded("close_d2") > rounded("sma_200_d2"),
            "above_200_curr": rounded("close") > rounded("sma_200"),
        }
    )
    was_above = col("above_200_prev")
    is_above = col("above_200_curr")
    crossed_sma = (was_above != is_above) & settings.detect_crosses
    is_high_volume = meets_threshold("rvol_60", settings.min_rvol)
    with_flags = with_measures.withColumns(
        {
            "flag_200d_cross_up": is_true(crossed_sma & is_above),
            "flag_200d_cross_down": is_true(crossed_sma & was_above),
            "flag_large_move": meets_threshold(
                F.abs("z_ret_1d"), settings.min_abs_ret_z
            ),
            "flag_high_rvol": is_high_volume,
            "flag_52w_high": is_true("is_52w_high") & is_high_volume,
            "flag_52w_low": is_true("is_52w_low") & is_high_volume,
        }
    )
    weighted_terms = (
        term * SCORE_WEIGHTS[name] for name, term in score_terms().items()
    )
    return (
        with_flags.withColumn(
            "event_flag_count",
            reduce(operator.add, (col(f).cast("int") for f in FLAGS)),
        )
        .withColumn(SCORE, reduce(operator.add, weighted_terms))
        .withColumn("passed", meets_threshold(SCORE, settings.min_score))
    )


def compute_signals(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score every bar, preserving the feature columns and any columns added by the caller."""
    return score_features(
        rolling_features(bars.drop("open", "adj_close"), settings), settings
    )


def compute_signals_for_date(
    bars: DataFrame, run_date: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full signal row and ``passed`` for each symbol with a bar on exactly ``run_date``.

    Columns with the ``_d1`` suffix hold that bar's values.
    """
    features = last_bar_features(
        bars.where(col("date") <= run_date).drop("adj_close"), settings
    )
    scored = score_features(features.where(col("date") == run_date), settings)
    return scored.withColumnsRenamed(_CURRENT_BAR_ALIASES).select(
        *FULL_ROW_COLUMNS, "passed"
    )


def merge_signal_runs(runs: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named signal runs, keeping the highest-scoring row per symbol and date.

    Ties go to the first run in ``runs``. ``kept_run`` names the selected run and ``n_runs`` counts
    the runs that contain the row.
    """
    tagged_runs = (
        signals.withColumns({"kept_run": lit(name), "run_no": lit(run_no)})
        for run_no, (name, signals) in enumerate(runs.items())
    )
    key_window = Window.partitionBy(*SIGNAL_KEY)
    is_best = F.max(SCORE).over(key_window) - col(SCORE) < _SCORE_TIE_TOLERANCE
    return (
        reduce(DataFrame.unionByName, tagged_runs)
        .withColumns(
            {"is_best": is_best, "n_runs": count("*").over(key_window).cast("int")}
        )
        .withColumn(
            "winner_no", F.min(when(col("is_best"), col("run_no"))).over(key_window)
        )
        .where(col("run_no") == col("winner_no"))
        .drop("run_no", "is_best", "winner_no")
    )


def revisions(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the signal rows that are "new", "removed" or materially "revised" on recomputation."""

    def select_prefixed(signals: DataFrame, prefix: str) -> DataFrame:
        aliases = {
            SCORE: f"{prefix}_score",
            "event_flag_count": f"{prefix}_flag_count",
            "passed": f"{prefix}_passed",
        }
        return signals.select(*SIGNAL_KEY, *aliases).withColumnsRenamed(aliases)

    joined = select_prefixed(recomputed, "new").join(
        select_prefixed(stored, "old"), list(SIGNAL_KEY), "full"
    )
    score_changed = F.abs(col("new_score") - col("old_score")) > _REVISION_THRESHOLD
    flags_changed = col("new_flag_count") != col("old_flag_count")
    change_kind = (
        when(isnull("old_score"), "new")
        .when(isnull("new_score"), "removed")
        .when(score_changed | flags_changed, "revised")
    )
    return joined.where(change_kind.isNotNull()).select(
        *SIGNAL_KEY,
        change_kind.alias("change_kind"),
        "old_score",
        "new_score",
        "old_flag_count",
        "new_flag_count",
        "old_passed",
        "new_passed",
    )
