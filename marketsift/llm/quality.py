"""Text quality scoring with a small byte-level convolutional network over full texts.

The network is fitted on a bounded sample of labelled texts. It has a few thousand weights and is
serialized with the task closure, so scoring needs no shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketsift.llm.examples import SampleLimits, draw_sample
from marketsift.llm.kernels.convnet import ConvNet, ConvTrainingConfig
from marketsift.llm.tasks import apply_text_udf


def fit_quality(
    examples: DataFrame,
    config: ConvTrainingConfig = ConvTrainingConfig(),
    sample_limits: SampleLimits = SampleLimits(),
) -> ConvNet:
    """Train on texts with a ``label`` of 1 (good) or 0. With no examples, all scores are 0.5."""
    examples = examples.select("text", col("label").cast("int")).where(
        col("label").isin(0, 1)
    )
    sample = draw_sample(examples, sample_limits)
    if sample is None:
        return config.initial()
    labels = pa.array(sample.labels).to_numpy()[sample.codes]
    return config.fit(sample.texts, labels, sample.importance)


def score_quality(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, computed without truncation.

    The text is the only feature, and null is scored as an empty string. Returns one row per input
    row, including duplicates, so an empty input stays empty. An existing ``score`` is overwritten.
    """
    score = apply_text_udf(
        "text", lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score)
