"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Each task builds FM-indexes of bounded size from its documents (see ``kernels.fm_index``). These
shards are materialized once and never shuffled. Interval extension enumerates a shard's phrases,
one word longer at each step, along with their counts and their left and right extensions. Spark
then aggregates these across shards.

Most phrases are rare, but a single shard cannot determine global frequency. Counts are therefore
first aggregated by hash, one phrase length at a time, and each shard receives a mask of its
potentially frequent phrases. Only those are extended and eventually decoded to strings. Hash
collisions can only cause false positives, which the final aggregation by phrase text removes, so
all counts are exact. No phrase list is broadcast, and even the most frequent phrase contributes
only one count per shard.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    when,
)

from marketsift.errors import InvalidSettingsError
from marketsift.llm.kernels.arrays import release_memory, shards
from marketsift.llm.kernels.fm_index import (
    BREAKS,
    SHARD_SCHEMA,
    FmIndex,
    Phrases,
    build_shard,
)
from marketsift.llm.kernels.tallies import (
    PHRASE_BLOCKS_SCHEMA,
    TALLIES_SCHEMA,
    TOTALS_SCHEMA,
    FREQUENCY_MASKS_SCHEMA,
    partition_phrases,
    partition_tallies,
    build_frequency_masks,
    read_frequency_masks,
    sum_phrase_counts,
)
from marketsift.llm.language_id import UNDETERMINED
from marketsift.llm.tasks import MEBIBYTE
from marketsift.operators.ranking import with_group_position
from marketsift.operators.skew import salted_join
from marketsift.sources.files import create_empty_df
from marketsift.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_cleanup,
)

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Phrase mining thresholds and performance settings.

    A frequent phrase has at most ``max_words`` words and at least ``min_count`` occurrences. It is
    absorbed by a longer frequent phrase that has at least ``absorbing_percent`` of its count.

    Each index shard covers about ``shard_bytes`` of text, and there is one aggregation bucket per
    ``bucket_words`` words of text. These two sizes affect performance but never the result.
    """

    max_words: int = 5
    min_count: int = 100
    absorbing_percent: int = 100
    shard_bytes: int = 8 * MEBIBYTE
    bucket_words: int = 1_000_000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise InvalidSettingsError(
                "a phrase needs room for two words, and one occurrence"
            )


def _index(docs: DataFrame, mining: PhraseMiningConfig) -> DataFrame:
    """Materialize the FM-index, one row per shard. Shard ids are read only after materialization."""
    shard_bytes = mining.shard_bytes
    depth = mining.max_words - 1

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(shards(batches, shard_bytes), first_shard_id):
            yield build_shard(shard, shard_id, depth)
            release_memory()

    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    # Split texts larger than a shard at delimiters that no phrase can span.
    text = col("text").cast("string")
    segments = when(
        octet_length(text) > shard_bytes, split(text, f"[{BREAKS.decode()}]")
    )
    texts = docs.select(lang, explode(segments.otherwise(array(text))).alias("text"))
    return materialize_bucketed(
        texts.mapInArrow(index_partition, SHARD_SCHEMA), "shard"
    )


def _group_phrases_by_bucket(
    index: DataFrame,
    masks: DataFrame,
    n_buckets: int,
    lengths: range,
    max_masked_length: int,
    partition_fn: Callable[[FmIndex, Phrases], pa.Table],
    output_schema: str,
) -> GroupedData:
    """Partition each shard's phrases of the given ``lengths`` and group the rows by bucket.

    Phrases of up to ``max_masked_length`` words are enumerated only if they pass the frequency masks.
    """

    def process_shard(shard_table: pa.Table, shard_masks: pa.Table) -> pa.Table:
        shard = FmIndex(shard_table.to_struct_array()[0])

        def prune_infrequent(phrases: Phrases) -> Phrases:
            if len(phrases.words) > max_masked_length:
                return phrases
            level_masks = shard_masks.filter(
                pc.equal(shard_masks["length"], len(phrases.words))
            )
            return phrases.where(
                read_frequency_masks(level_masks, shard.hashes(phrases), n_buckets)
            )

        levels = islice(
            shard.walk(prune_infrequent), lengths.start - 1, lengths.stop - 1
        )
        return pa.concat_tables(partition_fn(shard, phrases) for phrases in levels)

    def process_and_release(shard_table: pa.Table, shard_masks: pa.Table) -> pa.Table:
        rows = process_shard(shard_table, shard_masks)
        release_memory()
        return rows

    cogrouped = index.groupBy("shard").cogroup(masks.groupBy("shard"))
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = cogrouped.applyInArrow(process_and_release, output_schema)
    return bucketed.repartitionById(min(n_buckets, n_partitions), "bucket").groupBy(
        "bucket"
    )


def _phrase_counts(
    index: DataFrame, n_buckets: int, mining: PhraseMiningConfig
) -> DataFrame:
    """Sum the counts of the frequent phrases over all shards."""
    min_count = mining.min_count
    masks = create_empty_df(index.sparkSession, FREQUENCY_MASKS_SCHEMA)

    def emit_tallies(shard: FmIndex, phrases: Phrases) -> pa.Table:
        hashes = shard.hashes(phrases)
        counts = phrases.counts.clip(max=min_count)
        return partition_tallies(
            shard.number, len(phrases.words), hashes, counts, n_buckets
        )

    def emit_phrases(shard: FmIndex, phrases: Phrases) -> pa.Table:
        hashes = shard.hashes(phrases)
        return partition_phrases(
            *shard.spell(phrases), hashes, phrases.counts, n_buckets
        )

    # Count unigrams and bigrams in one pass: a large corpus is nearly all frequent words, so
    # pruning unigrams first would save little.
    for lengths in [
        range(1, 3),
        *(range(n, n + 1) for n in range(3, mining.max_words)),
    ]:
        tallies = _group_phrases_by_bucket(
            index,
            masks,
            n_buckets,
            lengths,
            lengths.start - 1,
            emit_tallies,
            TALLIES_SCHEMA,
        )
        new_masks = tallies.applyInArrow(
            lambda bucket: build_frequency_masks(bucket, min_count),
            FREQUENCY_MASKS_SCHEMA,
        )
        masks = masks.union(materialize(new_masks))
    all_lengths = range(1, mining.max_words + 1)
    phrase_blocks = _group_phrases_by_bucket(
        index,
        masks,
        n_buckets,
        all_lengths,
        lengths[-1],
        emit_phrases,
        PHRASE_BLOCKS_SCHEMA,
    )
    return phrase_blocks.applyInArrow(
        lambda bucket: sum_phrase_counts(bucket, min_count), TOTALS_SCHEMA
    )


def _frequent_phrases(docs: DataFrame, mining: PhraseMiningConfig) -> DataFrame:
    index = _index(docs, mining)
    totals = index.select(
        inline(arrays_zip("langs", "n_words")).alias("lang", "n_words")
    )
    totals = materialize(
        totals.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
    )
    n_buckets = (
        totals.agg(F.sum("lang_words")).first()[0] or 0
    ) // mining.bucket_words + 1
    phrases = materialize(_phrase_counts(index, n_buckets, mining))

    n_spaces = regexp_count("phrase", lit(" "))
    on_left = col("on_left")
    base_phrase = call_function(
        "substring_index",
        "phrase",
        lit(" "),
        when(on_left, -n_spaces).otherwise(n_spaces),
    )
    extensions = (
        phrases.where(n_spaces > 0)
        .withColumn("on_left", explode(lit([True, False])))
        .groupBy("lang", base_phrase.alias("phrase"))
        .agg(
            count_if(on_left).alias("n_left"),
            count_if(~on_left).alias("n_right"),
            F.max("count").alias("longer_count"),
        )
    )
    phrase_stats = phrases.join(extensions, _PHRASE_KEY, "left").fillna(
        0, ["n_left", "n_right"]
    )
    return salted_join(materialize(phrase_stats), totals, "lang", "phrase")


def frequent_phrases(
    docs: DataFrame, mining: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang`` with its ``count``, including single words.

    Texts are never truncated. They are ASCII-lowercased, split into segments at ``.,;:!?`` and line
    breaks, and split into words at spaces and tabs. Phrases cannot span segments, and occurrences
    may overlap. ``n_left`` and ``n_right`` count the words that extend a phrase to another frequent
    phrase, and ``longer_count`` is the highest count among those extensions, or null if there are
    none. ``lang_words`` is the total word count for the language.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are each counted.
    Other columns are ignored, and empty input gives empty output.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _frequent_phrases(docs, mining)
    )


def association_score(
    count: Column, left: Column, right: Column, n_words: Column
) -> Column:
    """Return the lift (observed count / expected count if independent) times 1000, rounded down."""
    count = count.cast("decimal(38,0)")
    left = left.cast("decimal(38,0)")
    return call_function("div", 1000 * count * n_words, left * right)


def collocations(
    docs: DataFrame, mining: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Score the multi-word ``frequent_phrases`` that are not absorbed by a longer phrase.

    A phrase takes the minimum score over all its two-way splits, with ties going to the leftmost.
    ``left_count`` and ``right_count`` are the counts of the two parts, and ``score`` is the exact
    integer quotient of 1000 * ``count`` * ``lang_words`` divided by their product.
    """
    phrases = frequent_phrases(docs, mining)
    count = col("count")
    # Counts never increase as a phrase grows, so checking one-word extensions is sufficient.
    is_absorbed = (
        100 * col("longer_count") >= mining.absorbing_percent * count
    ).eqNullSafe(True)
    candidates = phrases.where(col("phrase").contains(" ") & ~is_absorbed)

    words = split("phrase", " ")
    cut = col("cut")
    is_left = col("is_left")
    part = when(is_left, F.slice(words, 1, cut)).otherwise(
        F.slice(words, cut + 1, size(words))
    )
    parts = (
        candidates.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
        .withColumn("is_left", explode(lit([True, False])))
        .withColumn("part", struct("lang", array_join(part, " ").alias("phrase")))
    )
    counts = phrases.select(
        struct(*_PHRASE_KEY).alias("part"), count.alias("part_count")
    )
    splits = (
        salted_join(parts, counts, "part", "phrase")
        .groupBy(*phrases.columns, "cut")
        .agg(
            max_by("part_count", is_left).alias("left_count"),
            min_by("part_count", is_left).alias("right_count"),
        )
    )
    score = association_score(
        count, col("left_count"), col("right_count"), col("lang_words")
    )
    weakest_split = F.min(
        struct(score.alias("score"), cut, "left_count", "right_count")
    )
    scored = splits.groupBy(phrases.columns).agg(weakest_split.alias("weakest"))
    return scored.select(*phrases.columns, "weakest.*")


def top_collocations(
    docs: DataFrame,
    per_language: int = 2_000,
    mining: PhraseMiningConfig = PhraseMiningConfig(),
) -> DataFrame:
    """Return the top-scoring ``collocations`` for each language, with a one-based ``rank``.

    Ties are broken by descending count, then by phrase in UTF-8 byte order.
    """
    # Phrases may be heavily skewed toward one language, so rank in slices instead of with a window.
    order = [desc("score"), desc("count"), "phrase"]
    ranked = with_group_position(
        materialize(collocations(docs, mining)), ["lang"], order
    )
    top_ranked = ranked.where(col("position") <= per_language)
    return top_ranked.withColumnRenamed("position", "rank").drop("group_size")
