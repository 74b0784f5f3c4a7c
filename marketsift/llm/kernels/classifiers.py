"""Executor-side feature extraction and inference for the two linear text classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketsift.llm.kernels.logistic import LinearModel, softmax
from marketsift.llm.kernels.ngrams import CharNgrams, SparseRows


@dataclass(frozen=True)
class TfIdf:
    """L2-normalized TF-IDF features over n-grams, with sublinear term frequency scaling."""

    ngrams: CharNgrams
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        counts = self.ngrams.count(texts)
        weights = (1 + np.log(counts.values)) * self.idf[counts.columns]
        return counts.with_values(weights).normalised()


@dataclass(frozen=True)
class LogCountRatios:
    """Binary n-gram presence features scaled by naive Bayes log-count ratios."""

    ngrams: CharNgrams
    ratios: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        counts = self.ngrams.count(texts)
        return counts.with_values(self.ratios[counts.columns])


@dataclass(frozen=True)
class TextClassifier:
    """A linear classifier that predicts ``labels`` from features of the full text."""

    labels: list
    features: TfIdf | LogCountRatios
    linear: LinearModel
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per text and one column per label."""
        return softmax(self.linear.logits(self.features(texts)) / self.temperature)
