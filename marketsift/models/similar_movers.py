"""Approximate nearest neighbour search over return profiles with locality-sensitive hashing (LSH).

Each hash table buckets profiles using random hyperplanes (Charikar, 2002), and profiles that share
a bucket are compared exactly. A hyperplane is added each time the number of candidates doubles,
which keeps bucket sizes stable. The collision probability of two profiles depends on their
similarity, so each symbol probes more tables until a peer as similar as its k-th best would likely
have been found. Each symbol stops independently, and those with close peers stop early.

A larger market needs more tables, so profiles are not shuffled once per bucket. Instead, they are
partitioned into a grid of blocks with their bucket lists, and one shuffle covers all tables in a
pass.
"""

import logging
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    shiftright,
)

from marketsift.kernels import matrices
from marketsift.operators.ranking import top_per_group
from marketsift.operators.skew import MAX_BROADCAST_KEYS, explode_shards, hash_shard
from marketsift.sources.files import create_empty_df
from marketsift.sources.scratch import materialize

log = logging.getLogger(__name__)

_INITIAL_HASH_TABLES = 4
_MAX_TABLES_PER_PASS = 64
_MIN_BLOCKS = 3


@dataclass(frozen=True)
class PeerSearchConfig:
    """The number of peers to find, the target recall, and the target bucket and block sizes."""

    n_peers: int = 5
    target_recall: float = 0.85
    bucket_rows: int = 64
    candidates_per_block: int = 131_072
    seekers_per_block: int = 131_072


def _select_top_peers(matches: DataFrame, n_peers: int) -> DataFrame:
    deduplicated = matches.groupBy("symbol", "peer_symbol").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_group(
        deduplicated,
        ["symbol"],
        [desc("similarity"), "peer_symbol"],
        n_peers,
        "peer_rank",
    )


def _assign_lsh_buckets(df: DataFrame, tables: range, n_planes: int) -> DataFrame:
    """Return one row per profile and hash table, with the profile's ``bucket`` in that table."""

    @arrow_udf("array<bigint>")
    def compute_buckets(profiles: pa.Array) -> pa.Array:
        return matrices.hyperplane_buckets(profiles, tables, n_planes)

    bucketed = materialize(df.withColumn("bucket", compute_buckets("profile")))
    return bucketed.withColumn("bucket", explode("bucket"))


def _filter_to_probed_buckets(index: DataFrame, seekers: DataFrame) -> DataFrame:
    """Prune the index to the buckets probed by the queries (``seekers``) before the shuffle.

    Skipped if there are too many buckets to broadcast, since few rows would then be pruned.
    """
    probed_buckets = materialize(seekers.select("bucket").distinct())
    if probed_buckets.count() > MAX_BROADCAST_KEYS:
        return index
    return index.join(broadcast(probed_buckets), "bucket", "left_semi")


def _count_blocks(df: DataFrame, symbols_per_block: int) -> int:
    n_symbols = df.select("symbol").distinct().count()
    return max(math.ceil(n_symbols / symbols_per_block), min(n_symbols, _MIN_BLOCKS), 1)


def _replicate_to_block_pairs(
    df: DataFrame, n_blocks: int, n_partners: int
) -> DataFrame:
    """Partition profiles and their ``buckets`` into blocks, replicated per ``partner`` block."""
    schema = f"{df.drop('bucket').schema.toDDL()}, buckets array<bigint>"
    return (
        df.mapInArrow(matrices.list_buckets, schema)
        .withColumn("block", hash_shard("symbol", lit(n_blocks)))
        .withColumn("partner", explode_shards(lit(n_partners)))
    )


def _search_buckets(
    seekers: DataFrame, index: DataFrame, search: PeerSearchConfig
) -> DataFrame:
    """Compare queries with the candidates in the same bucket, within each pair of blocks."""
    n_query_blocks = _count_blocks(seekers, search.seekers_per_block)
    n_index_blocks = _count_blocks(index, search.candidates_per_block)
    log.info(
        "comparing %d blocks of seekers with %d of candidates",
        n_query_blocks,
        n_index_blocks,
    )
    queries = _replicate_to_block_pairs(
        seekers.select(*index.columns, "to_beat"), n_query_blocks, n_index_blocks
    )
    candidates = _replicate_to_block_pairs(index, n_index_blocks, n_query_blocks)
    n_peers = search.n_peers
    return (
        queries.groupBy("block", "partner")
        .cogroup(candidates.groupBy("partner", "block"))
        .applyInArrow(
            lambda left, right: matrices.find_top_matches(left, right, n_peers),
            matrices.MATCH_SCHEMA,
        )
    )


def _required_hash_tables(n_planes: int, recall: float) -> Column:
    """Return the number of hash tables needed to reach ``recall`` at a given ``similarity``."""
    similarity = least(greatest("similarity", lit(0.0)), lit(1 - 1e-9))
    collision_probability = F.pow(1 - acos(similarity) / math.pi, n_planes)
    return math.log(1 - recall) / log1p(-collision_probability)


def similar_movers(
    profiles: DataFrame, search: PeerSearchConfig = PeerSearchConfig()
) -> DataFrame:
    """Return each symbol's approximate nearest neighbours with their exact similarity."""
    # Stale feeds produce many identical profiles; n_peers + 1 of each are enough as candidates.
    candidates = materialize(
        top_per_group(
            profiles, ["profile"], ["symbol"], search.n_peers + 1, "copy"
        ).drop("copy")
    )
    n_planes = max(candidates.count() // search.bucket_rows, 1).bit_length()
    peers = _select_top_peers(
        create_empty_df(profiles.sparkSession, matrices.MATCH_SCHEMA), search.n_peers
    )

    def refine_peers(seekers: DataFrame, tables: range) -> DataFrame:
        index = _filter_to_probed_buckets(
            _assign_lsh_buckets(candidates, tables, n_planes), seekers
        )
        matches = _search_buckets(seekers, index, search)
        return materialize(
            _select_top_peers(peers.drop("peer_rank").union(matches), search.n_peers)
        )

    unmatched = profiles.withColumn("to_beat", lit(None).cast("double"))
    queries, tables = unmatched.withColumn("n_tables", lit(math.inf)), range(
        _INITIAL_HASH_TABLES
    )
    while tables:
        should_probe = shiftright("bucket", n_planes) < col("n_tables")
        peers = refine_peers(
            _assign_lsh_buckets(queries, tables, n_planes).where(should_probe), tables
        )
        kth_peers = peers.where(col("peer_rank") == search.n_peers)
        required_tables = _required_hash_tables(n_planes, search.target_recall).alias(
            "n_tables"
        )
        queries = (
            profiles.join(kth_peers, "symbol", "left")
            .select(
                "symbol", "profile", col("similarity").alias("to_beat"), required_tables
            )
            .where(col("n_tables") > tables.stop)
        )
        max_required = math.ceil(queries.agg(F.max("n_tables")).first()[0] or 0)
        n_probed = tables.stop
        tables = range(
            n_probed, min(max_required, 3 * n_probed, n_probed + _MAX_TABLES_PER_PASS)
        )

    # Symbols anticorrelated with nearly all others find too few peers, so they probe every bucket.
    incomplete = materialize(unmatched.join(kth_peers, "symbol", "left_anti"))
    if not incomplete.isEmpty():
        all_buckets = explode(sequence(lit(0).cast("bigint"), lit(2**n_planes - 1)))
        peers = refine_peers(incomplete.withColumn("bucket", all_buckets), range(1))
    return peers.select("symbol", "peer_rank", "peer_symbol", "similarity")
