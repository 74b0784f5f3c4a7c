"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into two segments. If two fingerprints differ in at most r bits, the upper
segments differ in at most r // 2 or the lower ones in at most (r - 1) // 2. Each fingerprint
therefore enumerates those small Hamming balls, looks up the candidates indexed under each value and
verifies the full distance. Fingerprints are deduplicated first. Oversized buckets are not joined
directly but reindexed recursively on the remaining free bits, which bounds the candidates per probe
without missing any match.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
)

from marketsift.functions import literal_array
from marketsift.llm.documents import KEY, key_columns, pack_with_key
from marketsift.llm.kernels.fingerprints import simhash_fingerprints
from marketsift.llm.tasks import apply_text_udf
from marketsift.operators.components import find_component_roots
from marketsift.operators.skew import salted_join, with_key_aggregates
from marketsift.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 64

_BUCKET_KEY = ["value", "free_from"]


def _shift_left(value: Column, n_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), n_bits)


def _unsigned_sort_key(col_name: str) -> Column:
    return col(col_name).bitwiseXOR(lit(-(2**63)))


def _assign_bucket(df: DataFrame, bits_col: str, width: int) -> DataFrame:
    """Compute the bucket key by fixing the upper (0) or lower (1) ``segment`` of the free bits.

    The key is the ``value`` of the fixed bits and the offset, ``free_from``, of the free bits.
    """
    free_from = col("free_from") + col("segment") * width
    fixed_mask = bitwise_not(_shift_left(lit(2**width - 1), free_from))
    return df.withColumns(
        {"value": col(bits_col).bitwiseAND(fixed_mask), "free_from": free_from}
    )


def _index_entries(entries: DataFrame, width: int) -> DataFrame:
    segments = entries.withColumn("segment", explode(array(lit(0), lit(1))))
    return _assign_bucket(segments, "other", width).select("other", *_BUCKET_KEY)


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each ``probe`` by flipping bits in one segment, within its remaining distance."""
    flip_masks = (
        {"segment": segment, "n_flips": n_flips, "flips": sum(1 << bit for bit in bits)}
        for segment in (0, 1)
        for n_flips in range((max_distance - segment) // 2 + 1)
        for bits in combinations(range(width), n_flips)
    )
    flips = inline(
        literal_array(flip_masks, "struct<segment: int, n_flips: int, flips: bigint>")
    )
    remaining_distance = max_distance - bit_count(
        col("probe").bitwiseXOR(col("fingerprint"))
    )
    bit_offset = col("free_from") + (1 - col("segment")) * width
    expanded_probes = (
        probes.select("fingerprint", "probe", "free_from", flips)
        .where(2 * col("n_flips") + col("segment") <= remaining_distance)
        .withColumn(
            "probe", col("probe").bitwiseXOR(_shift_left(col("flips"), bit_offset))
        )
    )
    # Each pair is found from its larger fingerprint, so skip buckets of larger fingerprints.
    return (
        _assign_bucket(expanded_probes, "probe", width)
        .where(_unsigned_sort_key("value") < _unsigned_sort_key("fingerprint"))
        .select("fingerprint", "probe", *_BUCKET_KEY)
    )


def find_similar_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Pair each distinct ``fingerprint`` with every smaller ``other`` within ``max_distance`` bits.

    ``bucket_rows`` caps the candidates per probe. It affects performance but not the result.
    """
    if max_distance < 0 or bucket_rows < 2:
        raise ValueError(
            "the distance must not be negative, and a bucket must hold two rows"
        )
    fingerprints = materialize(df.select("fingerprint").distinct()).withColumn(
        "free_from", lit(0)
    )
    entries = fingerprints.withColumnRenamed("fingerprint", "other")
    probes = fingerprints.withColumn("probe", col("fingerprint"))
    is_match = (_unsigned_sort_key("other") < _unsigned_sort_key("fingerprint")) & (
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= max_distance
    )

    def find_pairs(probes: DataFrame, entries: DataFrame, width: int) -> DataFrame:
        probes = _expand_hamming_balls(probes, width, max_distance)
        entries = _index_entries(entries, width)
        oversized_buckets = materialize(
            entries.groupBy(_BUCKET_KEY)
            .count()
            .where(col("count") > bucket_rows)
            .select(_BUCKET_KEY)
        )
        candidates = materialize(
            entries.join(oversized_buckets, _BUCKET_KEY, "left_anti")
        )

        def match_probes(probe_df: DataFrame) -> DataFrame:
            return (
                probe_df.join(candidates, _BUCKET_KEY)
                .where(is_match)
                .select("fingerprint", "other")
            )

        if oversized_buckets.isEmpty():
            return match_probes(probes)
        # Exclude probes of oversized buckets: they would match nothing here and skew the join.
        pairs = match_probes(
            materialize(probes.join(oversized_buckets, _BUCKET_KEY, "left_anti"))
        )
        remaining = (
            materialize(side.join(oversized_buckets, _BUCKET_KEY, "left_semi"))
            for side in (probes, entries)
        )
        return pairs.union(find_pairs(*remaining, width // 2))

    return find_pairs(probes, entries, 32).distinct()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, and the representative fingerprint of its ``group``."""
    fingerprint = apply_text_udf(
        "text", lambda texts: simhash_fingerprints(texts, shingle_words), "bigint"
    )

    def build_groups() -> DataFrame:
        fingerprints = materialize(
            docs.select("doc_id", *key_columns(), fingerprint.alias("fingerprint"))
        )
        roots = find_component_roots(
            find_similar_fingerprints(fingerprints, max_distance)
        )
        return salted_join(
            fingerprints,
            roots.toDF("fingerprint", "parent"),
            "fingerprint",
            "doc",
            "left",
        ).withColumn("group", coalesce("parent", "fingerprint"))

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    The fingerprint covers all shingles of the full text, with A to Z lower-cased. A text shorter
    than ``shingle_words`` is a single shingle, and a text that is null or has no words has
    fingerprint 0. ``component_id`` is the smallest non-null id in the connected component, where
    edges join fingerprints that differ in at most ``max_distance`` bits. Returns one row per input
    row, including duplicates, so an empty input stays empty. Other columns are ignored.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return with_key_aggregates(
        members, "group", "doc", component_id=F.min("doc_id")
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, unchanged.

    Texts that are null or have no words form one group. A row with a null id is kept only if all
    ids in its group are null. Identical rows are deduplicated, and an empty input stays empty.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    min_keys = (
        members.groupBy("group").agg(F.min(struct(*KEY)).alias("key")).select("key.*")
    )
    representatives = pack_with_key(docs).join(materialize(min_keys), KEY, "left_semi")
    return representatives.dropDuplicates(KEY).select("row.*")
