"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Partitions then exchange runs in binomial rounds: in
each round, the group of partner partitions grows by a factor, and every partner merges the group's
entries for a narrower digest range. Each range thus has its own merge tree, the load stays balanced
and no partition holds the full dataset. Every merge aggregates to one entry per text, with the
minimum id and the row count, so heavily duplicated texts do not cause skew.

Different digests imply different texts, but equal digests may be hash collisions. The merge
therefore runs twice: first on digests only, then on the rows that share a digest, with their texts
included for byte-by-byte comparison. Texts without duplicates are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, inline, isnotnull, isnull, lit

from marketsift.errors import InvalidSettingsError
from marketsift.llm.documents import KEY, key_columns, pack_with_key
from marketsift.llm.kernels.arrays import struct_array
from marketsift.llm.kernels.digest_runs import (
    RUNS_SCHEMA,
    sha256_digests,
    merge_and_partition,
    build_sorted_run,
)
from marketsift.llm.membership import might_contain_key
from marketsift.llm.tasks import apply_text_udf
from marketsift.operators.skew import salted_join
from marketsift.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class ExactDedupConfig:
    """Settings for text comparison, canonical row selection and merge tuning.

    ``fold_case`` lowercases ASCII letters before comparison. ``fan_in`` is the number of partitions
    that exchange runs per round, and ``digest_bytes`` is the length of the SHA-256 prefix used as
    the digest. Neither ``fan_in`` nor ``digest_bytes`` affects the resulting groups.
    """

    fold_case: bool = False
    keep_largest_id: bool = False
    fan_in: int = 8
    digest_bytes: int = 32

    def __post_init__(self):
        if self.fan_in < 2 or not 1 <= self.digest_bytes <= 32:
            raise InvalidSettingsError(
                "a merge takes two runs or more, and a digest 1 to 32 bytes"
            )


def merge_group_sizes(n_partitions: int, fan_in: int) -> list[int]:
    """Return the partition group size for each merge round; the last covers all partitions."""
    sizes = [1]
    while sizes[-1] < n_partitions:
        sizes.append(sizes[-1] * min(fan_in, math.ceil(n_partitions / sizes[-1])))
    return sizes[1:]


def tree_merge(df: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate materialized rows by ``sha`` and ``text`` into the minimum ``first`` and a count."""

    def merge_partition(
        batches: Iterable[pa.RecordBatch], is_sorted: bool, n_partners: int
    ) -> Iterator[pa.RecordBatch]:
        if is_sorted:
            runs = (run.values for batch in batches for run in batch["run"])
        else:
            runs = (
                build_sorted_run(batch.to_struct_array())
                for batch in batches
                if len(batch)
            )
        return merge_and_partition(runs, TaskContext.get().partitionId(), n_partners)

    # Scan splits may change as executors are added or removed. Round one absorbs extra partitions.
    n_partitions = max(df.rdd.getNumPartitions(), 2)
    level = df.select("sha", "text", "first", lit(1).cast("bigint").alias("size"))
    is_sorted = False
    for n_partners in merge_group_sizes(n_partitions, fan_in):
        routed = level.mapInArrow(
            partial(merge_partition, is_sorted=is_sorted, n_partners=n_partners),
            RUNS_SCHEMA,
        )
        n_receivers = math.ceil(n_partitions / n_partners) * n_partners
        level, is_sorted = (
            routed.repartitionById(n_receivers, col("receiver").cast("int")),
            True,
        )
    merged = level.mapInArrow(
        partial(merge_partition, is_sorted=is_sorted, n_partners=1), RUNS_SCHEMA
    )
    return merged.select(inline("run"))


def _materialize_digests(
    docs: DataFrame, config: ExactDedupConfig, with_texts: bool
) -> DataFrame:
    """Materialize each row's key, id, digest and normalized text (empty unless ``with_texts``)."""
    fold_case = config.fold_case
    digest_bytes = config.digest_bytes

    def compute_digests(texts: pa.Array) -> pa.Array:
        texts = (
            (pc.ascii_lower(texts) if fold_case else texts)
            .cast(pa.binary())
            .fill_null(b"")
        )
        output_texts = texts if with_texts else pa.repeat(b"", len(texts))
        return struct_array(sha=sha256_digests(texts, digest_bytes), text=output_texts)

    entry = apply_text_udf("text", compute_digests, "sha binary, text binary").alias(
        "entry"
    )
    sort_key = _id_sort_key(col("doc_id").cast("bigint"), config).alias("first")
    hashed = docs.select(*key_columns(), "doc_id", sort_key, entry)
    return materialize(hashed.select(*KEY, "doc_id", "first", "entry.*"))


def _id_sort_key(id_col: Column, config: ExactDedupConfig) -> Column:
    """Map ids so that the canonical id sorts first. The mapping is its own inverse."""
    return bitwise_not(id_col) if config.keep_largest_id else id_col


def _assign_groups(docs: DataFrame, config: ExactDedupConfig) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``sha``, with its group's ``keep_id`` and size."""
    entries = _materialize_digests(docs, config, with_texts=False)
    duplicate_digests = materialize(
        tree_merge(entries, config.fan_in).where(col("size") > 1)
    )
    with_counts = materialize(
        salted_join(
            entries, duplicate_digests.select("sha", "size"), "sha", "doc", "left"
        )
    )
    singletons = with_counts.where(isnull("size")).withColumn("size", lit(1))

    candidates = materialize(with_counts.where(isnotnull("size")).select(KEY))
    texts = docs.select(*key_columns(), "doc_id", "text").where(
        might_contain_key(candidates, KEY)
    )
    entries = _materialize_digests(
        texts.join(candidates.hint("merge"), KEY, "left_semi"), config, with_texts=True
    )
    groups = materialize(tree_merge(entries, config.fan_in)).withColumnRenamed(
        "text", "group_text"
    )
    verified = salted_join(entries.drop("first"), groups, "sha", "doc")
    verified = verified.where(col("text") == col("group_text")).drop("group_text")

    keep_id = _id_sort_key(col("first"), config).alias("keep_id")
    members = singletons.unionByName(verified)
    return members.select(
        *KEY, "doc_id", "sha", keep_id, col("size").alias("group_size")
    )


def _is_canonical() -> Column:
    return col("doc_id").cast("bigint").eqNullSafe(col("keep_id"))


def exact_duplicate_groups(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return each row's integer ``doc_id`` and duplicate group, comparing full texts of any length.

    ``keep_id`` is the canonical id, ``group_size`` is the group's row count, ``kept`` flags rows
    with the canonical id, and ``sha`` is the digest of the normalized text. Null text is treated as
    empty. A null id is canonical only if its group has no other id. Each input row yields one
    output row, so all repeats of the canonical row are flagged. Other columns are ignored, and
    empty input returns no rows.
    """
    members = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_groups(docs, config)
    )
    return members.select(
        "doc_id", "keep_id", "group_size", _is_canonical().alias("kept"), "sha"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Keep exactly one row per group in ``exact_duplicate_groups``, preserving all columns."""
    members = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_groups(docs, config)
    )
    duplicates = members.where(col("group_size") > 1)
    # Most rows have no duplicates and bypass the shuffle.
    keyed = pack_with_key(docs)
    is_candidate = might_contain_key(duplicates, KEY)
    deduplicated = (
        keyed.where(is_candidate)
        .join(duplicates.where(~_is_canonical()), KEY, "left_anti")
        .dropDuplicates(KEY)
    )
    return deduplicated.unionByName(keyed.where(~is_candidate)).select("row.*")
