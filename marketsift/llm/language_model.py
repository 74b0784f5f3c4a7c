"""Score texts with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended. The model
(see ``kernels.maxent``) predicts each token from the previous two words. Every training word,
however rare or long, has its own softmax index; out-of-vocabulary (OOV) words share one.

Texts are tokenized once and materialized as shards, each encoded with its own local vocabulary.
Exact word counts are kept in a table that is never collected or broadcast. Each shard's vocabulary
is joined to it, so even the most frequent word contributes only one row per shard. Training uses
iterative parameter mixing (McDonald et al., 2010) in a single pass over all tokens: at each step,
tasks run gradient descent on their shards from the broadcast weights, and Spark averages the
updates. Rows are assigned to training shards by hash, so the model does not depend on input
partitioning or task retries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from marketsift.llm.kernels import vocabularies
from marketsift.llm.kernels.arrays import (
    lengths_to_offsets,
    release_memory,
    row_sums,
    shards,
    unpacked,
)
from marketsift.llm.kernels.maxent import (
    END,
    SHARD_SCHEMA,
    MaxEnt,
    Tokens,
    encode_shard,
    mean_changes,
)
from marketsift.llm.kernels.sums import BLOCKS_SCHEMA, read_blocks, to_blocks
from marketsift.llm.kernels.word_classes import build_class_hierarchy
from marketsift.llm.tasks import (
    MEBIBYTE,
    collect_block_sums,
    release_driver_memory,
    broadcast_value,
)
from marketsift.operators.skew import hash_shard
from marketsift.sources.scratch import materialize, materialize_bucketed

_SLICES_PER_COUNT = 1024
_ROWS_PER_BLOCK = 512
_WORDS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class MaxEntTrainingConfig:
    """Model size and training hyperparameters.

    Each word class has ``width`` members, and the weight table has ``2 ** bits`` rows. Weights are
    averaged ``steps`` times, over shards of about ``shard_bytes``.
    """

    width: int = 32
    bits: int = 18
    learning_rate: float = 0.3
    steps: int = 4
    shard_bytes: int = 16 * MEBIBYTE


@dataclass(frozen=True)
class LanguageModel:
    """Model weights, vocabulary (``word``, ``code``, ``count``, ``place``) and corpus totals."""

    maxent: MaxEnt
    words: DataFrame
    unseen_place: int
    n_tokens: int
    n_distinct: int


def _shard_schema(docs: DataFrame) -> str:
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    return f"shard bigint, doc_ids array<{id_type}>, {SHARD_SCHEMA}"


def _build_training_shards(
    docs: DataFrame, is_held_out: Column, config: MaxEntTrainingConfig
) -> DataFrame:
    """Materialize tokenized shards, each tagged with its training ``step`` (null if held out)."""
    text = col("text").cast("string")
    held_out = is_held_out.eqNullSafe(True).alias("held_out")
    hashed_df = docs.select(
        "doc_id", text, xxhash64("doc_id", text).alias("draw"), held_out
    )
    text_size = zeroifnull(octet_length("text")) + 1
    bytes_by_split = dict(hashed_df.groupBy("held_out").agg(F.sum(text_size)).collect())
    shards_per_step = (
        bytes_by_split.get(False, 0) // (config.steps * config.shard_bytes) + 1
    )
    train_shard_id = pmod("draw", lit(config.steps * shards_per_step))
    held_out_shard_id = -1 - pmod(
        "draw", lit(bytes_by_split.get(True, 0) // config.shard_bytes + 1)
    )

    def encode(shard_rows: pa.Table) -> pa.Table:
        doc_ids, texts = (
            c.combine_chunks() for c in shard_rows.sort_by("draw").columns[:2]
        )
        shard = encode_shard(
            texts, shard=shard_rows["shard"][0].as_py(), doc_ids=doc_ids
        )
        release_memory()
        return pa.table(shard)

    encoded_df = (
        hashed_df.withColumn(
            "shard", when(col("held_out"), held_out_shard_id).otherwise(train_shard_id)
        )
        .groupBy("shard")
        .applyInArrow(encode, _shard_schema(docs))
    )
    step = when(col("shard") >= 0, col("shard") % config.steps)
    return materialize_bucketed(encoded_df.withColumn("step", step), "shard")


def _assign_word_indices(counts_df: DataFrame, start_indices: pa.Table) -> DataFrame:
    """Number words of equal count consecutively from their start index, salting to avoid skew."""
    salted_df = counts_df.withColumn(
        "slice", hash_shard("word", lit(_SLICES_PER_COUNT))
    )
    slice_offset = F.sum("size").over(
        Window.partitionBy("count").orderBy("slice")
    ) - col("size")
    starts_df = (
        salted_df.groupBy("count", "slice")
        .agg(F.count("*").alias("size"))
        .join(broadcast(counts_df.sparkSession.createDataFrame(start_indices)), "count")
        .select("count", "slice", (col("first_place") + slice_offset).alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("count", "slice").orderBy("word")
    )
    return materialize(
        salted_df.join(starts_df.hint("shuffle_hash"), ["count", "slice"]).select(
            "word", "code", "count", (col("start") + row_number - 1).alias("place")
        )
    )


def _group_words_by_bucket(
    shards_df: DataFrame, vocab_size: int = 0
) -> tuple[GroupedData, int]:
    """Group the shards' words into buckets sized to also fit ``vocab_size`` vocabulary entries."""
    n_words = shards_df.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = (n_words + vocab_size) // _WORDS_PER_BUCKET + 1

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                vocabularies.partition_words(row, n_buckets)
                for row in batch.to_struct_array()
            )

    words_df = shards_df.select("shard", "words", "codes", "counts")
    return (
        words_df.mapInArrow(partition_batches, vocabularies.BLOCKS).groupBy("bucket"),
        n_buckets,
    )


def _join_vocabulary(shards_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Join each shard to its words' softmax indices (``places``) and training ``counts``."""
    (grouped_words, n_buckets), oov_index = (
        _group_words_by_bucket(shards_df, model.n_distinct),
        model.unseen_place,
    )
    vocabulary_df = model.words.withColumn(
        "bucket", shiftright(col("code") * n_buckets, 32)
    )

    def look_up_bucket(blocks: pa.Table, vocabulary: pa.Table) -> pa.Table:
        return vocabularies.look_up_words(blocks, vocabulary, oov_index)

    lookup_df = (
        grouped_words.cogroup(vocabulary_df.groupBy("bucket"))
        .applyInArrow(look_up_bucket, vocabularies.BUCKET_LOOKUP_SCHEMA)
        .groupBy("shard")
        .applyInArrow(vocabularies.gather_answers, vocabularies.SHARD_LOOKUP_SCHEMA)
    )
    lookup_df = materialize_bucketed(lookup_df, "shard").hint("merge")
    return shards_df.drop("words", "counts").join(lookup_df, "shard")


def _train_and_average(
    model: MaxEnt, shards_df: DataFrame, learning_rate: float
) -> None:
    """Train a copy of the model on each shard, then apply the averaged updates in place."""
    broadcast_model, (n_rows, width) = (
        broadcast_value(shards_df.sparkSession, model),
        model.weights.shape,
    )

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        update = np.zeros((n_rows, width + 1), np.float32)
        n_shards = 0
        release_memory()
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            base_model = broadcast_model.value
            base_model.add_change(
                update, base_model.trained_on(Tokens.of(shard), learning_rate)
            )
            n_shards += 1
            release_memory()
        if n_shards:
            partition_id = TaskContext.get().partitionId()
            yield from to_blocks(partition_id, update, _ROWS_PER_BLOCK * (width + 1))

    updates_df = shards_df.select("tokens", "codes", "places").mapInArrow(
        train, BLOCKS_SCHEMA
    )
    mean_updates = collect_block_sums(updates_df, partial(mean_changes, width=width))
    broadcast_model.destroy()
    for start, block in read_blocks(mean_updates, np.float32):
        model.move(start, block)


def _fit(
    shards_df: DataFrame, config: MaxEntTrainingConfig
) -> tuple[LanguageModel, DataFrame]:
    """Fit the vocabulary and weights on training shards, and join all shards to the vocabulary."""
    spark = shards_df.sparkSession
    train_df = shards_df.where(isnotnull("step"))
    counts_df = _group_words_by_bucket(train_df)[0].applyInArrow(
        vocabularies.count_words, vocabularies.COUNTS_SCHEMA
    )
    counts_df = materialize(counts_df)
    if counts_df.isEmpty():
        # The end token needs an index even when the training set is empty.
        counts_df = spark.createDataFrame(
            pa.table({"word": [END], "code": [0], "count": [0]})
        )
    # Safe to collect: distinct counts are few, since their sum is at most the number of tokens.
    count_histogram = dict(
        sorted(counts_df.groupBy("count").agg(F.count("*")).collect())
    )
    groups = [(count + 1, size) for count, size in count_histogram.items()]
    classes, (oov_index, *start_indices) = build_class_hierarchy(
        [(1, 1), *groups], config.width
    )

    n_rows = 2**config.bits
    model = LanguageModel(
        MaxEnt(classes, np.zeros((n_rows, config.width), np.float32), np.zeros(n_rows)),
        _assign_word_indices(
            counts_df,
            pa.table({"count": list(count_histogram), "first_place": start_indices}),
        ),
        oov_index,
        n_tokens=sum(count * size for count, size in count_histogram.items()),
        n_distinct=sum(size for count, size in count_histogram.items() if count),
    )
    indexed_df = _join_vocabulary(shards_df, model)
    for step in range(config.steps):
        _train_and_average(
            model.maxent, indexed_df.where(col("step") == step), config.learning_rate
        )
        release_driver_memory(spark)
    return model, indexed_df


def _scores(indexed_df: DataFrame, model: LanguageModel) -> DataFrame:
    id_type = indexed_df.schema["doc_ids"].dataType.elementType.simpleString()
    broadcast_model = broadcast_value(indexed_df.sparkSession, model.maxent)
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)

    def score_shard(shard: pa.StructScalar) -> pa.RecordBatch:
        tokens = Tokens.of(shard)
        counts = unpacked(shard["counts"]).astype(np.int64)
        offsets = lengths_to_offsets(shard["lengths"].values.to_numpy())
        columns = {
            "doc_id": shard["doc_ids"].values,
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(np.sign(counts).take(tokens.words), offsets),
            "base_score": row_sums(
                (np.log10(counts + 1) - log_total).take(tokens.words), offsets
            ),
            "score": row_sums(broadcast_model.value.log_probabilities(tokens), offsets),
        }
        return pa.record_batch(columns)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(score_shard, batch.to_struct_array())
            release_memory()

    return indexed_df.mapInArrow(
        score,
        f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double",
    )


def fit_language_model(
    docs: DataFrame, config: MaxEntTrainingConfig = MaxEntTrainingConfig()
) -> LanguageModel:
    """Fit a language model on every token of every row. A null text has only an end token."""
    return _fit(_build_training_shards(docs, lit(False), config), config)[0]


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    shard_bytes: int = MaxEntTrainingConfig.shard_bytes,
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probabilities of its text, without truncation.

    ``score`` comes from the model, and ``base_score`` is a unigram baseline with add-one smoothing.
    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. Null
    texts are treated as empty. A model trained on no texts has no known tokens but still produces
    finite scores. Returns one row per input row, including duplicates, so empty input gives empty
    output. Other input columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard_rows in enumerate(
            shards(batches, shard_bytes), first_shard_id
        ):
            yield encode_shard(
                shard_rows["text"], shard=shard_id, doc_ids=shard_rows["doc_id"]
            )
            release_memory()

    # Shard IDs are safe under task retries because they are only read after materialization.
    texts_df = docs.select("doc_id", col("text").cast("string"))
    shards_df = materialize_bucketed(
        texts_df.mapInArrow(encode, _shard_schema(docs)), "shard"
    )
    return _scores(_join_vocabulary(shards_df, model), model)


def fit_and_score(
    docs: DataFrame,
    is_held_out: Column,
    config: MaxEntTrainingConfig = MaxEntTrainingConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on all rows except those where ``is_held_out`` is true, then score every row.

    Equivalent to ``fit_language_model`` followed by ``score_texts``, including for edge cases and
    empty input, but each text is tokenized, materialized and looked up once instead of twice.
    """
    model, indexed_df = _fit(_build_training_shards(docs, is_held_out, config), config)
    return model, _scores(indexed_df, model)
