"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, and each window is represented as a set of
(shingle, offset) pairs. Shingles are ordered by ascending corpus frequency. Any document span that
meets the containment threshold must include one of the first few, the window's prefix, so only
those are joined. Candidate pairs must pass a length filter (the document is long enough) and a
positional filter (the window fits at the shingle's position), and are then verified by exact word
comparison (based on Xiao et al., 2008).

The corpus is scanned once and never shuffled: a Bloom filter of bounded size limits the scan output
to excerpts around candidate benchmark shingles. The benchmark can be arbitrarily large.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    translate,
)

from marketsift.functions import literal_array
from marketsift.llm.documents import KEY, key_columns, pack_with_key
from marketsift.llm.kernels.excerpts import (
    EXCERPTS_SCHEMA,
    find_excerpts,
    hash_shingles,
)
from marketsift.llm.membership import MAX_FILTER_BYTES, broadcast_membership_filter
from marketsift.llm.tasks import apply_text_udf
from marketsift.operators.skew import salted_join
from marketsift.sources.scratch import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapSearchConfig:
    """Settings for matching benchmark windows of ``window`` words against documents.

    A document span of the same length matches if it contains at least ``min_containment`` of the
    window's shingles at the same offsets. A value of 1 requires an exact match; lower values
    tolerate word substitutions. ``filter_bytes`` caps the size of the broadcast Bloom filter, and
    affects performance but never the result.
    """

    window: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0
    filter_bytes: int = MAX_FILTER_BYTES


def _join_words(words_col: str, offset: Column, length: Column) -> Column:
    return array_join(F.slice(words_col, offset + 1, length), " ")


def _offsets(length: Column, total_length: Column) -> Column:
    return sequence(lit(0), total_length - length)


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    text = translate(
        col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    length = least(F.size("words"), lit(window))
    return (
        benchmark.select(
            "item_id", regexp_extract_all(text, lit(_WORD), 0).alias("words")
        )
        .where(F.size("words") > 0)
        .withColumn("skipped", explode(_offsets(length, F.size("words"))))
        .select("item_id", _join_words("words", col("skipped"), length).alias("window"))
        .distinct()
    )


def _window_shingles(item_windows: DataFrame, config: OverlapSearchConfig) -> DataFrame:
    """Explode distinct windows into shingles. A window shorter than a shingle is used whole."""
    length, span = col("length"), col("span")
    min_overlap = ceil(F.round((length - span + 1) * config.min_containment, 9))
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumn("length", F.size("words"))
        .withColumn("span", least(length, lit(config.shingle_words)))
        .withColumn("needed", min_overlap)
        .withColumn("offset", explode(_offsets(span, length)))
        .withColumn("shingle", _join_words("words", col("offset"), span))
    )


def _find_shingle_occurrences(
    scanned: DataFrame, shingle_sizes: list[int], window: int
) -> DataFrame:
    """Return one row per candidate benchmark shingle in a document, with its context words."""
    hit_offset = col("at")
    n_preceding = least(col("at"), lit(window - 1))
    return (
        scanned.select(*KEY, "n_words", inline("excerpts"))
        .withColumn("words", split("text", " "))
        .withColumn("at", explode("hits"))
        .select(
            *KEY,
            "n_words",
            (col("origin") + hit_offset).alias("position"),
            n_preceding.alias("lead"),
            F.slice("words", hit_offset - n_preceding + 1, n_preceding + window).alias(
                "context"
            ),
        )
        .withColumn("span", explode(literal_array(shingle_sizes, "int")))
        .where(col("position") + col("span") <= col("n_words"))
        .withColumn("shingle", _join_words("context", col("lead"), col("span")))
        .drop("span")
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select just enough of each window's rarest shingles that every match must contain one."""
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    n_shingles = col("length") - col("span") + 1
    return (
        shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rarity", row_number().over(rarest_first))
        .where((col("rarity") <= n_shingles - col("needed") + 1) & isnotnull("count"))
        .drop("rarity", "count")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    length, span = col("length"), col("span")
    start = col("position") - col("offset")
    length_filter = length <= col("n_words")
    position_filter = start.between(0, col("n_words") - length)
    window_start = greatest(col("lead") - col("offset"), lit(0))

    def shingle_matches(offset: Column) -> Column:
        return F.slice("context", window_start + offset + 1, span) == F.slice(
            "words", offset + 1, span
        )

    return (
        candidates.where(length_filter & position_filter)
        .where(
            F.size(F.filter(_offsets(span, length), shingle_matches)) >= col("needed")
        )
        .select(*KEY, "window", start.alias("start"), (start + length).alias("stop"))
    )


def _find_overlaps(
    docs: DataFrame, item_windows: DataFrame, config: OverlapSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document's key and word count, and all window matches."""
    if not 0 < config.min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    shingles = materialize(_window_shingles(item_windows, config))
    shingle_sizes = [size for (size,) in shingles.select("span").distinct().collect()]
    bloom_filter = broadcast_membership_filter(
        shingles.select("shingle").distinct(),
        apply_text_udf("shingle", hash_shingles, "bigint"),
        config.filter_bytes,
    )
    window = config.window
    scan = apply_text_udf(
        "text",
        lambda texts: find_excerpts(texts, bloom_filter.value, shingle_sizes, window),
        EXCERPTS_SCHEMA,
    )
    scanned = materialize(
        docs.select("doc_id", *key_columns(), scan.alias("scan")).select(
            "doc_id", *KEY, "scan.*"
        )
    )
    occurrences = _find_shingle_occurrences(scanned, shingle_sizes, window)
    prefixes = materialize(_select_prefix_shingles(shingles, occurrences))
    matches = _verify_candidates(salted_join(occurrences, prefixes, "shingle", "doc"))
    return scanned.drop("excerpts"), materialize(matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Report the spans of each document that match a window of a benchmark item.

    Text is ASCII-lowercased and split into words at non-alphanumeric ASCII characters. An item
    shorter than a window forms a single window; an item without words matches nothing. Each row
    of ``docs``, including duplicates, produces ``doc_id``, ``n_words`` and:

    - ``hit_spans``: the matches, as zero-based word ranges with an exclusive ``stop``;
    - ``n_hit``: the number of words they cover;
    - ``item_ids``: the sorted, distinct ids of matched items. Items with a null id still produce
      hits but are not listed.

    Null text has zero words. Duplicate items count once, and other columns are ignored. Empty
    ``docs`` produces no rows, and an empty benchmark produces no hits.
    """
    item_windows = materialize(_item_windows(benchmark, config.window))
    doc_lengths, matches = _find_overlaps(docs, item_windows, config)
    doc_hits = (
        salted_join(matches, item_windows, "window", "doc")
        .groupBy(KEY)
        .agg(
            sort_array(collect_set(struct("start", "stop"))).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )

    def update_coverage(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        n_new_words = max_stop - greatest(acc["reach"], span["start"])
        return struct(
            (acc["n_hit"] + n_new_words).alias("n_hit"), max_stop.alias("reach")
        )

    initial_state = struct(
        *(lit(0).cast("bigint").alias(name) for name in ("n_hit", "reach"))
    )
    return (
        doc_lengths.join(doc_hits, KEY, "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn(
            "n_hit", aggregate("hit_spans", initial_state, update_coverage)["n_hit"]
        )
        .select("doc_id", "n_words", "n_hit", "hit_spans", "item_ids")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Drop rows that match any benchmark window and return the rest unchanged.

    Each row is evaluated on its own text, even if its id is null or duplicated. Rows with null text
    and duplicates of clean rows are kept. An empty benchmark removes nothing, and empty input gives
    empty output.
    """
    _, matches = _find_overlaps(docs, _item_windows(benchmark, config.window), config)
    contaminated_keys = materialize(matches.select(KEY).distinct())
    return pack_with_key(docs).join(contaminated_keys, KEY, "left_anti").select("row.*")
