"""Predict the probability that a symbol passes the screen on its next bar, for a watch list."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    when,
)

from marketsift.functions.numeric import capped, is_true, rounded
from marketsift.operators.features import symbol_window
from marketsift.operators.signals import SCORE, SIGNAL_KEY, score_terms

TEST_DAYS = 60

_ROC_DECIMALS = 4


def _model_features() -> dict[str, Column]:
    """Build features from the current bar's signals, the previous score and the history length."""
    by_date = symbol_window("run_date")
    terms = {name: greatest(term, lit(0.0)) for name, term in score_terms().items()}
    return {
        **terms,
        # Hinge features let the linear model fit the steep part of the curve near the threshold.
        **{
            f"z_over_{knot}": greatest(terms["z"] - knot, lit(0.0))
            for knot in (1, 2, 3)
        },
        "at_extreme": is_true(col("is_52w_high") | col("is_52w_low")),
        "move": capped(F.abs("ret_1d"), 0.2),
        "last_score": greatest(lag(SCORE).over(by_date), lit(0.0)),
        "newness": 1 / row_number().over(by_date),
    }


def build_next_bar_examples(
    signals: DataFrame, trading_days: list[dt.date]
) -> DataFrame:
    """Build each signal row's features (``inputs``), label (``next_passed``) and ``data_split``.

    Rows whose next bar is in the last ``TEST_DAYS`` are "test"; a symbol's last row is "forecast".
    """
    by_date = symbol_window("run_date")
    next_date = lead("run_date").over(by_date)
    test_start = min(trading_days[-TEST_DAYS:], default=None)
    split = (
        when(next_date.isNull(), "forecast")
        .when(next_date >= lit(test_start), "test")
        .otherwise("train")
    )
    return signals.select(
        *SIGNAL_KEY,
        split.alias("data_split"),
        lead("passed").over(by_date).alias("next_passed"),
        SCORE,
        array(
            *(feature.cast("double") for feature in _model_features().values())
        ).alias("inputs"),
    )


def base_rate(examples: DataFrame) -> float:
    """Return the fraction of "train" rows whose next bar passed, or 0 if there are none."""
    training = examples.where(col("data_split") == "train")
    return training.agg(avg(col("next_passed").cast("double"))).first()[0] or 0.0


def fit_next_bar_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the "train" rows, which must contain both classes."""
    training = examples.where(col("data_split") == "train").select(
        array_to_vector("inputs").alias("features"),
        col("next_passed").cast("double").alias("label"),
    )
    return LogisticRegression(regParam=0.001, maxIter=15, tol=1e-4).fit(training)


def predict_next_bar(
    examples: DataFrame, model: LogisticRegressionModel | float
) -> DataFrame:
    """Add the ``probability`` that the next bar passes. A float model is a constant base rate."""
    if isinstance(model, float):
        return examples.withColumn("probability", lit(model))
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def next_bar_report(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Compare the model's test MSE with the base rate's, and its ROC AUC with the score's.

    AUC is computed from counts per rounded prediction (a few thousand rows) to avoid a full sort.
    """
    label = col("next_passed").cast("double")
    predictors = {
        "model": col("probability"),
        "base_rate": lit(base_rate),
        "score": col(SCORE),
    }
    predictor_map = map_from_arrays(lit(list(predictors)), array(*predictors.values()))
    bins = (
        predictions.where(col("data_split") == "test")
        .select("next_passed", explode(predictor_map).alias("predictor", "value"))
        .groupBy("predictor", rounded("value", _ROC_DECIMALS).alias("level"))
        .agg(
            F.sum(label).alias("hits"),
            F.sum(1 - label).alias("misses"),
            F.sum(F.pow(col("value") - label, 2)).alias("squared_error"),
        )
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("predictor").orderBy("level"))
        - col("misses") / 2
    )
    positives = F.sum("hits")
    negatives = F.sum("misses")
    return (
        bins.withColumn("misses_below", negatives_below)
        .groupBy("predictor")
        .agg(
            (positives + negatives).cast("bigint").alias("n_test"),
            when(
                col("predictor") != "score",
                F.sum("squared_error") / (positives + negatives),
            ).alias("mean_squared_error"),
            try_divide(
                F.sum(col("hits") * col("misses_below")), positives * negatives
            ).alias("roc_area"),
        )
    )
