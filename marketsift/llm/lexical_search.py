"""Ranked keyword search with BM25, in exact integer arithmetic.

The index is partitioned by document: each task builds and materializes an inverted index of its
input, in shards of bounded size. Neither indexing nor searching shuffles texts or postings, so even
a term that occurs in every document causes no skew. Only term weights need corpus-wide statistics,
which are aggregated from the shard vocabularies.

Queries are broadcast in blocks of bounded size. Each shard evaluates them term at a time, rarest
first (see ``kernels.postings``), and returns its local top ``k`` for Spark to merge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from marketsift.errors import InvalidSettingsError
from marketsift.llm.kernels.arrays import (
    list_array,
    release_memory,
    run_offsets,
    shards,
)
from marketsift.llm.kernels.postings import (
    HITS_SCHEMA,
    SHARD_SCHEMA,
    QueryBlock,
    Bm25Saturation,
    build_inverted_index,
)
from marketsift.llm.kernels.words import WITHOUT_PUNCTUATION, split_words
from marketsift.llm.tasks import MEBIBYTE, apply_text_udf, broadcast_value
from marketsift.operators.ranking import top_per_group
from marketsift.operators.skew import hash_shard
from marketsift.sources.files import create_empty_df
from marketsift.sources.scratch import materialize

_BYTES_PER_TERM = 32
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized ``shards``, one per row, with the non-empty document and total term counts."""

    shards: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, shards: DataFrame) -> "LexicalIndex":
        """Create an index from saved shards. Union the shards of several corpora to index all."""
        length = col("length")
        lengths = shards.select(explode("lengths").alias("length"))
        totals = lengths.agg(count_if(length > 0), zeroifnull(F.sum(length)))
        return cls(shards, *totals.first())


@dataclass(frozen=True)
class RankingConfig:
    """Number of results per query, the BM25 parameters k1 and b, and the query block size."""

    k: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_bytes: int = 16 * MEBIBYTE

    def __post_init__(self):
        if self.k < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InvalidSettingsError(
                "k must be positive, k1 not negative, and b a percentage"
            )


def build_index(docs: DataFrame, shard_bytes: int = 16 * MEBIBYTE) -> LexicalIndex:
    """Index the full ``text`` of every row under its integer ``doc_id``.

    Texts are split on ASCII punctuation, control characters and spaces, with A to Z lower-cased. A
    null or empty text has no terms and never matches. Duplicate rows count as separate documents.
    A text larger than ``shard_bytes`` gets its own shard. Other columns are ignored, and the input
    may be empty.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            yield build_inverted_index(shard)
            release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return LexicalIndex.of(materialize(texts.mapInArrow(index_partition, SHARD_SCHEMA)))


def _weight_query_terms(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return query terms with a positive total ``weight``, and their document frequency ``df``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WITHOUT_PUNCTUATION)
        return list_array(words.offsets, words.strings())

    terms = explode(apply_text_udf("text", tokenize, "array<string>")).alias("term")
    query_terms = materialize(
        queries.select("query", terms).groupBy("query", "term").count()
    )
    vocabulary = inline(arrays_zip("terms", "n_postings")).alias("term", "n_postings")
    doc_freqs = (
        index.shards.select(vocabulary)
        .join(materialize(query_terms.select("term").distinct()), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_postings").alias("df"))
    )
    weight = floor(1000 * log((2 * index.n_docs + 2) / (2 * col("df") + 1))) * col(
        "count"
    )
    weighted_terms = query_terms.join(materialize(doc_freqs), "term").withColumn(
        "weight", weight
    )
    return weighted_terms.where(col("weight") > 0).drop("count")


def _iter_query_blocks(terms: DataFrame, block_bytes: int) -> Iterator[QueryBlock]:
    """Collect queries to the driver in blocks that exceed ``block_bytes`` by at most one query."""
    terms = materialize(
        terms.withColumn("size", octet_length("term") + _BYTES_PER_TERM)
    )
    n_tasks = (terms.agg(F.sum("size")).first()[0] or 0) // (
        _BLOCKS_PER_TASK * block_bytes
    ) + 1
    task_window = Window.partitionBy("task").orderBy("query")
    preceding_window = task_window.rangeBetween(Window.unboundedPreceding, -1)
    block_index = floor(zeroifnull(F.sum("size").over(preceding_window)) / block_bytes)
    terms = materialize(
        terms.withColumn("task", hash_shard("query", lit(n_tasks))).withColumn(
            "block", block_index * n_tasks + col("task")
        )
    )
    for (block_id,) in terms.select("block").distinct().collect():
        rows = terms.where(col("block") == block_id).select(
            "query", "term", "df", "weight"
        )
        rows = rows.toArrow().sort_by([("query", "ascending"), ("df", "ascending")])
        query_ids = rows["query"].to_numpy()
        offsets = run_offsets(query_ids)
        vocabulary = rows["term"].combine_chunks().dictionary_encode()
        yield QueryBlock(
            query_ids[offsets[:-1]],
            offsets,
            vocabulary.dictionary,
            np.asarray(vocabulary.indices),
            rows["weight"].to_numpy(),
        )


def _search_block(
    index: LexicalIndex, block: QueryBlock, config: RankingConfig
) -> DataFrame:
    saturation = Bm25Saturation(
        config.k1_tenths, config.b_percent, index.n_docs, index.n_terms
    )
    broadcast_block = broadcast_value(index.shards.sparkSession, block)
    k = config.k

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return broadcast_block.value.search(batches, saturation, k)

    order = [desc("score"), asc_nulls_last("doc_id")]
    hits = index.shards.mapInArrow(search_partition, HITS_SCHEMA)
    top_hits = materialize(top_per_group(hits, ["query"], order, k, "rank"))
    broadcast_block.destroy()
    return top_hits


def search(
    index: LexicalIndex, queries: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A query is a distinct pair of nullable ``item_id`` and full ``text``. Each occurrence of a query
    term adds its weight (in thousandths) times its impact (in millionths) to the score. Only
    positive scores are returned, so a query with no indexed terms yields no rows, as does an empty
    input. Ties are broken by ascending ``doc_id``, nulls last. Other columns are ignored.
    """
    # The generated ids are safe under task retries because they are materialized before use.
    queries = materialize(
        queries.select("item_id", col("text").cast("string"))
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    blocks = _iter_query_blocks(_weight_query_terms(index, queries), config.block_bytes)
    empty_df = create_empty_df(queries.sparkSession, f"{HITS_SCHEMA}, rank int")
    hits = reduce(
        DataFrame.union, (_search_block(index, b, config) for b in blocks), empty_df
    )
    return hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")
