"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

This is the classifier of Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss.
The ratios are computed over all examples, and the weights are fitted on a bounded sample. The model
has a fixed size and is broadcast, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketsift.llm.examples import SampleLimits, document_frequencies, draw_sample
from marketsift.llm.kernels.arrays import iter_text_slices
from marketsift.llm.kernels.classifiers import LogCountRatios, TextClassifier
from marketsift.llm.kernels.logistic import Ftrl
from marketsift.llm.kernels.ngrams import CharNgrams, SparseRows
from marketsift.llm.tasks import apply_text_udf, broadcast_value

_COLUMNS_PER_BATCH = 65_536


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Feature, optimiser and sample size settings for training the toxicity classifier.

    Ratios with an absolute value below ``min_ratio`` are zeroed. The rest get full weight if their
    G statistic reaches ``min_evidence``, and are shrunk smoothly otherwise. This lets the model
    learn a rare insult without the thousands of rare n-grams in a long text outweighing it.
    """

    ngrams: CharNgrams = CharNgrams(orders=(3, 4, 5, 6, 7, 8), bits=22)
    min_ratio: float = 1.0
    min_evidence: float = 15.0
    optimiser: Ftrl = Ftrl(learning_rate=0.1, l1=2.0, l2=1.0)
    sample: SampleLimits = SampleLimits()


def _g_statistic(doc_freqs: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """Compute each n-gram column's G statistic for independence from the label."""
    total = 0
    for observed in (doc_freqs, n_texts - doc_freqs):
        expected = observed.sum(axis=0) * n_texts / n_texts.sum()
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        total += 2 * (observed * np.log(ratio)).sum(axis=0)
    return total


def _log_count_ratios(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> np.ndarray:
    doc_freqs, n_texts = document_frequencies(examples, config.ngrams, n_labels=2)
    ratios = np.zeros(doc_freqs.shape[1], np.float32)
    if not n_texts.all():
        return ratios
    # Small datasets cannot reach a high G statistic, so cap the threshold at half the maximum.
    g_threshold = min(
        config.min_evidence, _g_statistic(n_texts * [[0], [1]], n_texts).item() / 2
    )
    for start in range(0, len(ratios), _COLUMNS_PER_BATCH):
        columns = slice(start, start + _COLUMNS_PER_BATCH)
        clean_rate, toxic_rate = doc_freqs[:, columns] / n_texts + 1 / n_texts.sum()
        ratio = np.log(toxic_rate / clean_rate)
        g_stat = _g_statistic(doc_freqs[:, columns], n_texts)
        # G / 2 is a log-likelihood ratio, so this is the fraction of the required odds reached.
        shrinkage = np.exp(np.minimum(g_stat - g_threshold, 0) / 2)
        ratios[columns] = ratio * shrinkage * (abs(ratio) >= config.min_ratio)
    return ratios


def fit_toxicity(
    examples: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> TextClassifier | None:
    """Train on ``text`` with a ``label`` of 1 (toxic) or 0. Return None if no such rows exist."""
    examples = examples.select("text", col("label").cast("int")).where(
        col("label").isin(0, 1)
    )
    sample = draw_sample(examples, config.sample)
    if sample is None:
        return None
    vectorizer = LogCountRatios(config.ngrams, _log_count_ratios(examples, config))
    features = SparseRows.stack(
        vectorizer(sample.texts[row_slice])
        for row_slice in iter_text_slices(sample.texts)
    )
    labels = np.array(sample.labels)[sample.codes]
    linear_model = config.optimiser.fit(
        features, (len(vectorizer.ratios), 2), labels, sample.importance
    )
    return TextClassifier([0, 1], vectorizer, linear_model)


def score_toxicity(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Add ``score``, the probability that the full, untruncated text is toxic.

    Only ``text`` is used. Null or empty text scores the same as text with no informative n-grams.
    If ``model`` is None, every score is 0. Each input row, including duplicates, produces one
    output row, so empty input produces empty output. Any existing ``score`` column is overwritten.
    """
    if model is None:
        return docs.withColumn("score", lit(0.0))
    broadcast_model = broadcast_value(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts)[:, 1])

    return docs.withColumn("score", apply_text_udf("text", score_batch, "double"))
