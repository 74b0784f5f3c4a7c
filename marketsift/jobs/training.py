"""Training jobs. Each saves ``model``, ``predictions`` and a holdout ``report`` to a directory."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketsift.market import Market
from marketsift.models import next_bar, tone
from marketsift.sources import files
from marketsift.sources.scratch import materialize

log = logging.getLogger(__name__)

# Without usable training data, the tone model is None and the next-bar model is the base rate.
Model = LogisticRegressionModel | float | None


def load_model(run_dir: str) -> Model:
    """Load the model saved in ``run_dir`` by the latest training run."""
    spark = SparkSession.active()
    path = f"{run_dir}/model"
    if files.exists(spark, f"{path}/metadata"):
        return LogisticRegressionModel.load(path)
    return spark.read.parquet(path).first().fallback


def _save_model(model: Model, run_dir: str) -> None:
    path = f"{run_dir}/model"
    if isinstance(model, LogisticRegressionModel):
        model.write().overwrite().save(path)
    else:
        fallback = lit(model).cast("double").alias("fallback")
        SparkSession.active().range(1).select(fallback).write.parquet(
            path, mode="overwrite"
        )


def _save_predictions(predictions: DataFrame, run_dir: str) -> DataFrame:
    path = f"{run_dir}/predictions"
    predictions.write.mode("overwrite").parquet(path)
    return predictions.sparkSession.read.schema(predictions.schema).parquet(path)


def _save_report(report: DataFrame, run_dir: str) -> None:
    path = f"{run_dir}/report"
    report.write.mode("overwrite").json(path)
    for line in report.sparkSession.read.text(path).collect():
        log.info("held-out result: %s", line.value)


def train_tone_model(archive: DataFrame, labels: DataFrame, run_dir: str) -> DataFrame:
    """Train a tone classifier on the editors' labels and predict every archived article's tone."""
    splits = materialize(tone.assign_data_splits(archive, labels))
    model = tone.fit_tone_model(archive, splits)
    _save_model(model, run_dir)
    predictions = _save_predictions(
        splits.join(tone.predict_tone(archive, model), "article_id"), run_dir
    )
    _save_report(tone.tone_report(predictions), run_dir)
    return predictions


def train_next_bar_model(market: Market, run_dir: str) -> DataFrame:
    """Train a classifier and predict, for each bar, the probability that the next bar passes.

    If the training data lacks either class, no model is fitted and every bar gets the base rate.
    """
    examples = materialize(
        next_bar.build_next_bar_examples(market.signals(), market.trading_days())
    )
    base_rate = next_bar.base_rate(examples)
    model = next_bar.fit_next_bar_model(examples) if 0 < base_rate < 1 else base_rate
    _save_model(model, run_dir)
    predictions = next_bar.predict_next_bar(examples, model)
    predictions = _save_predictions(predictions.drop("inputs"), run_dir)
    _save_report(next_bar.next_bar_report(predictions, base_rate), run_dir)
    return predictions
