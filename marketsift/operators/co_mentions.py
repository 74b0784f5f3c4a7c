"""Find pairs of symbols that are repeatedly mentioned in the same news stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, least, struct

from marketsift.operators.skew import (
    explode_shards,
    hash_shard,
    shard_count,
    with_key_aggregates,
)
from marketsift.sources.scratch import materialize

MIN_SHARED_URLS = 2
SYMBOLS_PER_BLOCK = 1_000


def _count_shared_urls(mentions: DataFrame, block_size: int) -> DataFrame:
    """Count shared URLs per symbol pair, sharding URLs with many symbols into blocks."""
    n_blocks = shard_count("n_symbols", block_size)
    sharded = mentions.select(
        "url", hash_shard("symbol", n_blocks).alias("block"), col("holder").alias("a")
    )
    replicated = mentions.select(
        "url", explode_shards(n_blocks).alias("block"), col("holder").alias("b")
    )
    return (
        sharded.join(replicated.hint("shuffle_merge"), ["url", "block"])
        .where(col("a.symbol") < col("b.symbol"))
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
    )


def find_co_mentioned_pairs(
    archive: DataFrame, block_size: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Find the pairs of symbols that share at least two URLs, with their Jaccard similarity.

    This is an exact overlap join with a prefix filter. URLs are ordered by frequency (the number of
    symbols they mention), and each symbol's most frequent URL is excluded from its prefix. Symbols
    that share two URLs still match on the rarer one, while a market summary that mentions every
    symbol generates no candidates. The excluded URLs are then checked for candidate pairs only.
    """
    mentions = materialize(
        archive.where(col("url") != "").select("symbol", "url").distinct()
    )
    with_counts = materialize(
        with_key_aggregates(mentions, "url", "symbol", n_symbols=count("*"))
    )
    sort_key = struct("n_symbols", "url")
    prefix_mentions = materialize(
        with_key_aggregates(
            with_counts, "symbol", "url", n_urls=count("*"), widest=F.max(sort_key)
        )
        .where((col("n_symbols") > 1) & (sort_key < col("widest")))
        .select(
            "url",
            "n_symbols",
            "symbol",
            struct("widest", "symbol", "n_urls").alias("holder"),
        )
    )

    # Only the rarer of the two excluded URLs can be shared, as its symbol has no more frequent URL.
    candidates = _count_shared_urls(prefix_mentions, block_size).select(
        col("a.symbol").alias("symbol_a"),
        col("b.symbol").alias("symbol_b"),
        "n_shared",
        col("a.n_urls").alias("n_urls_a"),
        col("b.n_urls").alias("n_urls_b"),
        least("a", "b")["widest"]["url"].alias("url"),
        greatest("a", "b")["symbol"].alias("symbol"),
    )
    shared_mentions = with_counts.where(col("n_symbols") > 1)
    n_shared = col("n_shared")
    return (
        candidates.join(shared_mentions, ["symbol", "url"], "left")
        .withColumn("n_shared", n_shared + isnotnull("n_symbols").cast("int"))
        .where(n_shared >= MIN_SHARED_URLS)
        .withColumn(
            "jaccard", n_shared / (col("n_urls_a") + col("n_urls_b") - n_shared)
        )
        .drop(*shared_mentions.columns)
    )
