"""Sharding and salting for skewed keys that have too many rows for one task.

Adaptive query execution does not split skewed window partitions or joins against an aggregate, so
those cases are handled here.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketsift.functions import ColumnOrName, as_column, alias_columns
from marketsift.kernels.copies import first_per_key

ROWS_PER_SHARD = 250_000
SALT = "_salt"

# Each key is a few numeric columns, so a broadcast of this many keys stays around 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

_SAMPLES_PER_SHARD = 200
_MAX_SKEWED_GROUPS = 20_000


def shard_count(n_rows: ColumnOrName, rows_per_shard: int = ROWS_PER_SHARD) -> Column:
    """Return the number of shards for a key with ``n_rows`` rows."""
    return greatest(ceil(as_column(n_rows) / rows_per_shard), lit(1)).cast("int")


def hash_shard(shard_by: ColumnOrName, n_shards: ColumnOrName) -> Column:
    """Assign a row to a shard by hash, so the assignment is deterministic across task retries."""
    return pmod(xxhash64(shard_by), n_shards).cast("int")


def explode_shards(n_shards: ColumnOrName) -> Column:
    """Return a generator column that replicates a row to every shard of its key."""
    return explode(sequence(lit(0), as_column(n_shards) - 1))


def hash_or_explode_shards(
    replicate: Column, shard_by: ColumnOrName, n_shards: ColumnOrName
) -> Column:
    """Return a generator column of a row's hash shard, or all its key's shards if ``replicate``."""
    shards = sequence(lit(0), as_column(n_shards) - 1)
    return explode(
        when(replicate, shards).otherwise(array(hash_shard(shard_by, n_shards)))
    )


def estimate_skewed_groups(
    df: DataFrame, keys: list[str], rows_per_shard: int
) -> dict[tuple, int]:
    """Estimate shard counts from a sample, for the largest groups that need more than one shard.

    Groups are formed for every prefix of ``keys``, which must not be null. The result is
    approximate, so use it for planning only.
    """
    sampled = df.select(keys).sample(
        min(_SAMPLES_PER_SHARD / rows_per_shard, 1.0), seed=0
    )
    sizes = sampled.rollup(keys).agg(
        shard_count(count("*"), _SAMPLES_PER_SHARD).alias("_shards")
    )
    skewed = (
        sizes.where(col("_shards") > 1)
        .orderBy(desc("_shards"))
        .take(_MAX_SKEWED_GROUPS)
    )
    return {tuple(key for key in group if key is not None): n for *group, n in skewed}


def with_lookup_join_hint(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a hash join hint to a table of numeric keys, to avoid sorting the wide side of the join.

    If the keys are small enough to broadcast, the wide side is not shuffled either.
    """
    return keys.hint("broadcast" if n_keys <= MAX_BROADCAST_KEYS else "shuffle_hash")


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by key.

    Streaming ``dropDuplicates`` has no partial aggregation and would send all duplicates of a hot
    key to one task, so each task deduplicates its own rows before the shuffle.
    """
    return stream.mapInArrow(
        partial(first_per_key, key=key), stream.schema
    ).dropDuplicates(key)


def with_salt(df: DataFrame, salt_by: ColumnOrName) -> DataFrame:
    """Add a ``SALT`` column for distributing each key's rows across all shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, hash_shard(salt_by, lit(n_partitions)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table (inner or left), salting the join key to avoid skew.

    The salt is a hash of ``salt_by``. Lookup rows are replicated only for the salts present for
    their key, so rare keys add no overhead and hot keys need not be known in advance. ``df`` is
    read twice and should be materialized.
    """
    salted = with_salt(df, salt_by)
    salted_lookup = salted.select(key, SALT).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, SALT], how).drop(SALT)


def with_key_aggregates(
    df: DataFrame, key: str, salt_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's non-null key, like a window but salted to avoid skew."""
    aggregated = df.groupBy(key).agg(*alias_columns(aggregates))
    return salted_join(df, aggregated, key, salt_by).select(*df.columns, *aggregates)
