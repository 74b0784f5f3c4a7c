"""Language identification by calibrated logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample with FTRL and elastic-net penalties, with a fifth of that sample held out for temperature
scaling. Each language has weights only for the n-grams in its own sampled texts, so the sample
size also bounds the model size, regardless of the number of languages. The model is broadcast to
avoid a shuffle at prediction time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from marketsift.llm.examples import SampleLimits, document_frequencies, draw_sample
from marketsift.llm.kernels.arrays import iter_text_slices, struct_array
from marketsift.llm.kernels.classifiers import TextClassifier, TfIdf
from marketsift.llm.kernels.logistic import Ftrl, fit_temperature
from marketsift.llm.kernels.ngrams import CharNgrams, SparseRows
from marketsift.llm.tasks import MEBIBYTE, apply_text_udf, broadcast_value

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class LanguageIdTrainingConfig:
    """Feature, optimiser and sample size settings for training the language classifier."""

    ngrams: CharNgrams = CharNgrams(orders=(1, 2, 3), bits=18)
    optimiser: Ftrl = Ftrl(
        learning_rate=2.0, l1=0.02, l2=0.01, epochs=2, only_pairs_seen=True
    )
    sample: SampleLimits = SampleLimits(max_bytes=16 * MEBIBYTE)


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}").eqNullSafe(True)


def fit_language_id_model(
    docs: DataFrame, config: LanguageIdTrainingConfig = LanguageIdTrainingConfig()
) -> TextClassifier | None:
    """Train on documents that have a ``lang`` and contain a letter. Return ``None`` if none do."""
    examples = docs.where(isnotnull("lang") & _has_letter()).select(
        "text", col("lang").cast("string").alias("label")
    )
    sample = draw_sample(examples, config.sample)
    if sample is None:
        return None
    doc_freqs, n_texts = document_frequencies(
        examples.withColumn("label", lit(0)), config.ngrams, n_labels=1
    )
    idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs)).ravel().astype(np.float32)
    tf_idf = TfIdf(config.ngrams, idf)

    features = SparseRows.stack(
        tf_idf(sample.texts[row_slice]) for row_slice in iter_text_slices(sample.texts)
    )
    rank_in_label = (
        np.arange(len(features)) - np.searchsorted(sample.codes, sample.codes) + 1
    )
    is_held_out = rank_in_label % _CALIBRATION_FOLDS == 0
    train_indices = np.flatnonzero(~is_held_out)
    calibration_indices = np.flatnonzero(is_held_out)
    linear_model = config.optimiser.fit(
        features.take(train_indices),
        (len(idf), len(sample.labels)),
        sample.codes[train_indices],
        np.ones(len(train_indices)),
    )
    targets = sample.codes[calibration_indices, None] == np.arange(len(sample.labels))
    temperature = fit_temperature(
        linear_model.logits(features.take(calibration_indices)),
        targets,
        sample.importance[calibration_indices],
    )
    return TextClassifier(sample.labels, tf_idf, linear_model, temperature)


def _predict_language(docs: DataFrame, model: TextClassifier | None) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model is None:
        return undetermined
    broadcast_model = broadcast_value(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = broadcast_model.value.probabilities(texts)
        predicted_labels = pa.array(broadcast_model.value.labels).take(
            probabilities.argmax(axis=1)
        )
        return struct_array(lang_pred=predicted_labels, score=probabilities.max(axis=1))

    prediction = apply_text_udf("text", predict, "lang_pred string, score double")
    return when(_has_letter(), prediction).otherwise(undetermined)


def identify_language(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each text, and its probability ``score``.

    Predictions use only the text, without truncation. Texts that are null or contain no letters get
    ``und`` and a score of 0, as do all texts if ``model`` is ``None``. Ties go to the language code
    that sorts first. Returns one row per input row, including duplicates, so empty input gives
    empty output. Existing columns with the same names are overwritten.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_confidence(
    docs: DataFrame, model: TextClassifier | None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language confidence is at least ``min_score``, unchanged.

    If ``model`` is ``None``, only texts that are null or contain no letters are dropped.
    """
    if model is None:
        return docs.where(_has_letter())
    return docs.where(
        _has_letter() & (_predict_language(docs, model)["score"] >= min_score)
    )
