"""Labelled training examples for the classifiers: DataFrames of ``text`` and ``label``."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from marketsift.functions import literal_array
from marketsift.llm.kernels.arrays import iter_text_slices
from marketsift.llm.kernels.ngrams import CharNgrams
from marketsift.llm.kernels.sums import BLOCKS_SCHEMA, to_blocks
from marketsift.llm.membership import might_contain_key
from marketsift.llm.tasks import MEBIBYTE, sum_partial_arrays
from marketsift.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a classifier's training sample.

    Both limits are split evenly across labels so that rare labels are represented, and each label
    gets at least one example. Texts are never truncated; one over ``max_text_bytes`` is sampled only
    if it is the shortest for its label. Labels and their proportions come from texts of all lengths.
    """

    max_rows: int = 20_000
    max_bytes: int = 24 * MEBIBYTE
    max_text_bytes: int = MEBIBYTE // 8


@dataclass(frozen=True)
class Sample:
    """Distinct ``texts`` sorted by label, with ``codes`` indexing into ``labels``.

    ``importance`` holds sample weights with mean 1 that restore the original label distribution.
    """

    labels: list
    codes: np.ndarray
    texts: pa.Array
    importance: np.ndarray


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Materialize the texts labelled 0 or 1 in ``label_col``, once per distinct label.

    Usually few documents are labelled, so prefiltering by id keeps the rest out of the join.
    """
    binary_labels = labels.where(col(label_col).cast("double").isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    return materialize(
        docs.select("doc_id", col("text").cast("string"))
        .where(might_contain_key(binary_labels, ["doc_id"]))
        .join(binary_labels.distinct(), "doc_id")
        .select("text", "label")
    )


def draw_sample(examples: DataFrame, limits: SampleLimits) -> Sample | None:
    """Collect a stratified sample within ``limits``, or return None if there are no examples.

    Sampling is by text hash, so duplicates count once and row order does not matter.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    examples = examples.select(
        "label",
        text.alias("text"),
        octet_length(text).alias("size"),
        (pmod(xxhash64(text), 2**53) / 2**53).alias("draw"),
    ).where(isnotnull("label"))
    is_short = col("size") <= limits.max_text_bytes
    label_stats = sorted(
        examples.groupBy("label")
        .agg(
            approx_count_distinct("draw").alias("n_texts"),
            approx_count_distinct(when(is_short, col("draw"))).alias("n_short"),
            avg(when(is_short, col("size"))).alias("mean_size"),
            F.min(struct("size", "draw"))["draw"].alias("shortest"),
        )
        .collect()
    )
    if not label_stats:
        return None

    max_rows, max_bytes = (
        max(n // len(label_stats), 1) for n in (limits.max_rows, limits.max_bytes)
    )
    # Prefilter the scan to about twice the quota; the windows below enforce the exact limits.
    fractions = {
        row.label: (2 * min(max_rows, max_bytes / (row.mean_size + 1)) + 20)
        / row.n_short
        for row in label_stats
        if row.n_short
    }
    fallback_hashes = {
        row.label: row.shortest for row in label_stats if not row.n_short
    }
    labels = [row.label for row in label_stats]

    def lookup_by_label(mapping: dict) -> Column:
        keys = literal_array(mapping, examples.schema["label"].dataType.simpleString())
        return map_from_arrays(keys, literal_array(mapping.values(), "double"))[
            col("label")
        ]

    text_hash = col("draw")
    label_window = Window.partitionBy("label").orderBy("draw")
    sampled = (
        examples.where(
            (is_short & (text_hash < lookup_by_label(fractions)))
            | (text_hash == lookup_by_label(fallback_hashes))
        )
        .distinct()
        .withColumn("number", row_number().over(label_window))
        .withColumn(
            "fits",
            (F.sum("size").over(label_window) <= max_bytes) | (col("number") == 1),
        )
        .where((col("number") <= max_rows) & col("fits"))
        .toArrow()
        .sort_by([("label", "ascending"), ("number", "ascending")])
    )
    label_to_code = {label: code for code, label in enumerate(labels)}
    codes = np.array([label_to_code[label] for label in sampled["label"].to_pylist()])
    sample_weights = (
        np.array([row.n_texts for row in label_stats])[codes]
        / np.bincount(codes)[codes]
    )
    texts = sampled["text"].combine_chunks()
    return Sample(labels, codes, texts, sample_weights / sample_weights.mean())


def document_frequencies(
    examples: DataFrame, ngrams: CharNgrams, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram document frequencies and total document counts for each zero-based label.

    Each task pre-aggregates into one count matrix, so shuffle size does not grow with text length.
    """
    shape = (n_labels, 2**ngrams.bits + 1)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int32)
        for batch in batches:
            labels = batch["label"].to_numpy()
            counts[:, -1] += np.bincount(labels, minlength=n_labels)
            for row_slice in iter_text_slices(batch["text"]):
                ngram_counts = ngrams.count(batch["text"][row_slice])
                flat_indices = (
                    np.repeat(
                        labels[row_slice] * shape[1], np.diff(ngram_counts.offsets)
                    )
                    + ngram_counts.columns
                )
                np.add.at(counts.ravel(), flat_indices, np.int32(1))
        yield from to_blocks(TaskContext.get().partitionId(), counts)

    texts = examples.select(col("text").cast("string"), "label")
    counts = sum_partial_arrays(texts.mapInArrow(count_partition, BLOCKS_SCHEMA), shape)
    return counts[:, :-1], counts[:, -1:]
