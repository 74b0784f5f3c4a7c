"""Article tone classifier trained on editor labels to capture negation that keyword lists miss."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    mode,
    upper,
    when,
)

from marketsift.functions.dates import add_hours
from marketsift.functions.sentiment import TONES
from marketsift.functions.text import words
from marketsift.operators.news import filter_valid_labels, with_sentiment
from marketsift.sources.scratch import materialize

TEST_DAYS = 30

_N_FEATURES = 2**16


def assign_data_splits(archive: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``data_split`` and editor-labelled ``tone`` for each article ID.

    The latest labelled articles are held out as "test", since the model will score future news.
    """
    test_cutoff = archive.agg(add_hours(F.max("fetched_at"), -24 * TEST_DAYS)).scalar()
    split = (
        when(isnull("tone"), "unlabelled")
        .when(col("fetched_at") > test_cutoff, "test")
        .otherwise("train")
    )
    return (
        archive.groupBy("article_id")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .join(filter_valid_labels(labels), "article_id", "left")
        .select("article_id", split.alias("data_split"), "tone")
    )


def _with_features(articles: DataFrame) -> DataFrame:
    """Hash the unigrams and bigrams of the full title and text, plus the keyword sentiment label."""
    tokens = with_sentiment(articles)
    for column in ("title", "text"):
        # Uppercasing first also case-folds letters such as "ß" that lowercasing alone does not.
        tokens = tokens.withColumn(f"{column}_words", words(upper(column)))
        tokens = NGram(
            n=2, inputCol=f"{column}_words", outputCol=f"{column}_pairs"
        ).transform(tokens)
    keyword_feature = array(concat(lit("keywords:"), "sentiment_label"))
    terms = concat(
        "title_words", "title_pairs", "text_words", "text_pairs", keyword_feature
    )
    hashing_tf = HashingTF(
        numFeatures=_N_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(tokens.withColumn("terms", terms))


def fit_tone_model(
    archive: DataFrame, splits: DataFrame
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the "train" split, or return None if it is empty."""
    train_labels = splits.where(col("data_split") == "train")
    if train_labels.isEmpty():
        return None
    texts = archive.select("article_id", "title", "text").dropDuplicates(["article_id"])
    label = array_position(lit(list(TONES)), col("tone")) - 1
    training_data = _with_features(texts.join(train_labels, "article_id")).select(
        "features", label.alias("label")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, elasticNetParam=0.5, maxIter=20
    )
    return estimator.fit(materialize(training_data))


def predict_tone(
    archive: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return ``keyword_tone`` and ``predicted_tone`` for each article ID.

    Without a model, the prediction falls back to the keyword tone. Articles are scored before
    deduplication, so only the predictions are shuffled.
    """
    keyword_tone = col("sentiment_label")
    if model is None:
        scored = with_sentiment(archive)
        predicted_tone = keyword_tone
    else:
        scored = model.transform(_with_features(archive))
        predicted_tone = get(lit(list(TONES)), col("prediction").cast("int"))
    return scored.select(
        "article_id",
        keyword_tone.alias("keyword_tone"),
        predicted_tone.alias("predicted_tone"),
    ).distinct()


def tone_report(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for the keyword and majority-class baselines."""
    split = col("data_split")
    majority_tone = (
        predictions.where(split == "train")
        .agg(mode("tone", deterministic=True))
        .scalar()
    )
    tone_by_method = {
        "model": col("predicted_tone"),
        "keyword": col("keyword_tone"),
        "majority": majority_tone,
    }
    correct = predictions.where(split == "test").select(
        *(
            (predicted == col("tone")).cast("int").alias(name)
            for name, predicted in tone_by_method.items()
        )
    )
    return correct.agg(
        count("*").alias("n_test"),
        *(avg(name).alias(f"{name}_accuracy") for name in tone_by_method),
    )
