"""Cross-document substring deduplication using suffix automata.

Reference passages are partitioned into shards, a suffix automaton is built for each shard, and
documents are streamed through the automata to compute matching statistics. Every maximal match
with an earlier document that is at least one window long is removed.

Matching all text against every shard would be quadratic, so text is routed only to shards where it
can match. Each window has an anchor, the minimum hash of its shingles, so equal windows have equal
anchors. The first document containing an anchor is its *owner*: its windows become the reference,
and those of later documents are matched against the owner's shard. Windows whose anchor occurs in
only one document are skipped. The few that share an anchor with its owner but do not match are
rerouted by the hash of the full window until none remain. Hashes are used only for routing; the
automata compare the actual words, so the result is exact.

The hottest shards are broadcast, up to a size budget, so frequently repeated passages are matched
map-side. The remaining shards are shuffled with their documents, and replicated if a single task
would otherwise have too much text to match.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from marketsift.llm.documents import KEY, key_columns, pack_with_key, unpack
from marketsift.llm.kernels.automata import MAX_BYTES_PER_WORD
from marketsift.llm.kernels.passages import (
    anchor_runs,
    build_automaton,
    cut_runs,
    match_passages,
    match_by_shard,
    pack_automaton,
)
from marketsift.llm.membership import might_contain_key
from marketsift.llm.tasks import MEBIBYTE, run_step, broadcast_value
from marketsift.operators.skew import (
    SALT,
    hash_or_explode_shards,
    hash_shard,
    shard_count,
    with_salt,
)
from marketsift.sources.scratch import materialize, materialize_with_cleanup

_PASSAGE_KEY = [*KEY, "origin"]
_PASSAGE_KEY_SCHEMA = "doc bigint, digest bigint, origin bigint"
_ANCHOR_RUNS_SCHEMA = (
    f"{_PASSAGE_KEY_SCHEMA}, first bigint, n_windows bigint, anchor bigint"
)
_ROUTED_SCHEMA = (
    f"{_PASSAGE_KEY_SCHEMA}, n_words bigint, text string, owner bigint, section int"
)
_MATCHED_SCHEMA = (
    f"{_PASSAGE_KEY_SCHEMA}, n_words bigint, text string, repeated boolean"
)


@dataclass(frozen=True)
class SubstringSearchConfig:
    """The ``window`` length in words, plus tuning options that affect only performance.

    ``shard_bytes`` is the mean automaton size, and ``broadcast_bytes`` limits the total size of
    the automata broadcast per pass. Each replica of a shuffled shard processes about
    ``words_per_copy`` words. Long documents are split across shards every ``section_words`` words.
    """

    window: int = 50
    shard_bytes: int = 8 * MEBIBYTE
    broadcast_bytes: int = 64 * MEBIBYTE
    words_per_copy: int = 2_000_000
    section_words: int = 65_536


def _find_shared_anchor_runs(
    passages: DataFrame, search: SubstringSearchConfig, anchor_words: int
) -> DataFrame:
    """Return each passage's ``runs`` of windows whose anchor also occurs in another document.

    An anchor's ``section`` is the highest section index at which it occurs in any document.
    """
    find_runs = partial(anchor_runs, window=search.window, anchor_words=anchor_words)
    runs = with_salt(
        materialize(passages.mapInArrow(find_runs, _ANCHOR_RUNS_SCHEMA)), "doc"
    )
    section = ((col("origin") + col("first")) / search.section_words).cast("int")
    aggregations = {
        "owner": (F.min, "doc"),
        "last": (F.max, "doc"),
        "section": (F.max, section),
    }
    # Pre-aggregate and join back on the salted key to avoid skew from hot anchors.
    anchor_window = Window.partitionBy("anchor")
    owners = (
        runs.groupBy("anchor", SALT)
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(anchor_window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
        .where(col("owner") < col("last"))
    )
    run = struct("first", "n_windows", "owner", "section")
    return (
        runs.join(owners, ["anchor", SALT])
        .groupBy(_PASSAGE_KEY)
        .agg(sort_array(collect_set(run)).alias("runs"))
    )


def _route_passages(
    passages: DataFrame, search: SubstringSearchConfig, anchor_words: int
) -> DataFrame:
    """Return candidate duplicate segments, each with the ``owner`` document to match against."""
    runs = materialize_with_cleanup(
        passages.sparkSession,
        lambda: _find_shared_anchor_runs(passages, search, anchor_words),
    )
    extract_runs = partial(cut_runs, window=search.window)
    # The shuffle also separates filtering from extraction, so no task needs two Python workers.
    candidates = passages.where(might_contain_key(runs, _PASSAGE_KEY)).join(
        runs.hint("merge"), _PASSAGE_KEY
    )
    return candidates.mapInArrow(extract_runs, _ROUTED_SCHEMA)


def _match_by_broadcast(routed: DataFrame, window: int) -> DataFrame:
    def build_shard_automaton(references: pa.Table) -> pa.Table:
        automaton = pack_automaton(build_automaton(references))
        return pa.table({"shard": references["shard"][:1], "automaton": [automaton]})

    automata = (
        routed.where("is_reference")
        .groupBy("shard")
        .applyInArrow(build_shard_automaton, "shard int, automaton binary")
    )
    broadcast_automata = broadcast_value(routed.sparkSession, automata.toArrow())
    return routed.where(~col("is_reference")).mapInArrow(
        lambda batches: match_by_shard(batches, broadcast_automata.value, window),
        _MATCHED_SCHEMA,
    )


def _match_by_shuffle(
    routed: DataFrame, replica_counts: DataFrame, window: int
) -> DataFrame:
    def match_shard(rows: pa.Table) -> pa.Table:
        automaton = build_automaton(rows.filter(pc.field("is_reference")))
        query_batches = rows.filter(~pc.field("is_reference")).to_batches()
        matched = list(match_passages(query_batches, automaton, window))
        return pa.Table.from_batches(matched) if matched else pa.table({})

    # Few shards need replicas. Materializing them gives Spark their size, avoiding a shuffle join.
    return (
        routed.join(
            materialize(replica_counts.where(col("n_copies") > 1)), "shard", "left"
        )
        .fillna({"n_copies": 1})
        .withColumn(
            "copy", hash_or_explode_shards(col("is_reference"), "doc", "n_copies")
        )
        .groupBy("shard", "copy")
        .applyInArrow(match_shard, _MATCHED_SCHEMA)
    )


def _match_passages(routed: DataFrame, search: SubstringSearchConfig) -> DataFrame:
    """Match each routed passage against the automaton of its owner's shard."""
    is_reference = col("doc") == col("owner")
    estimated_bytes = octet_length("text") + MAX_BYTES_PER_WORD * (col("n_words") + 1)
    reference_bytes = coalesce(
        F.sum(when(is_reference, estimated_bytes)), lit(0)
    ).alias("size")
    query_words = F.sum(when(~is_reference, col("n_words"))).alias("demand")

    n_shards = routed.agg(reference_bytes).first()["size"] // search.shard_bytes + 1
    shard_key = struct("owner", "section")
    routed = routed.withColumns(
        {"shard": hash_shard(shard_key, lit(n_shards)), "is_reference": is_reference}
    )
    shard_stats = materialize(routed.groupBy("shard").agg(reference_bytes, query_words))
    hot_shards = shard_stats.orderBy(desc("demand"), "shard").take(
        2 * math.ceil(search.broadcast_bytes / search.shard_bytes)
    )
    cumulative_bytes = accumulate(row["size"] for row in hot_shards)
    is_broadcast = col("shard").isin(
        [
            row["shard"]
            for row, total in zip(hot_shards, cumulative_bytes)
            if total <= search.broadcast_bytes
        ]
    )
    matched = _match_by_broadcast(routed.where(is_broadcast), search.window)
    replica_counts = shard_stats.where(~is_broadcast).select(
        "shard", shard_count("demand", search.words_per_copy).alias("n_copies")
    )
    if replica_counts.isEmpty():
        return matched
    return matched.union(
        _match_by_shuffle(routed.where(~is_broadcast), replica_counts, search.window)
    )


def _find_repeated_spans(docs: DataFrame, search: SubstringSearchConfig) -> DataFrame:
    """Return each document's sorted word ``spans`` that are covered by duplicate windows."""
    passages = docs.select(
        *key_columns(),
        lit(0).cast("bigint").alias("origin"),
        col("text").cast("string"),
    )
    spark = docs.sparkSession
    anchor_words = math.ceil(search.window / 2)
    duplicates = []
    while True:
        routed = run_step(
            spark, partial(_route_passages, passages, search, anchor_words)
        )
        matched = run_step(spark, partial(_match_passages, routed, search))
        duplicates.append(matched.where("repeated"))
        passages = matched.where(~col("repeated")).select(*_PASSAGE_KEY, "text")
        anchor_words = search.window
        if passages.isEmpty():
            break
    start = col("origin")
    span = struct(start.alias("start"), (start + col("n_words")).alias("stop"))
    return (
        reduce(DataFrame.union, duplicates)
        .groupBy(KEY)
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def remove_repeated_passages(
    docs: DataFrame, search: SubstringSearchConfig = SubstringSearchConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. Each input row, including duplicates, produces one output row with these
    columns, which overwrite any existing columns of the same name:

    - ``n_words`` and ``n_removed``;
    - ``removed_spans``: zero-based word index ranges (``stop`` is exclusive), which may overlap;
    - ``kept_text``: the text without the removed words and their trailing whitespace.

    Null text has no words and stays null. Repeats within a document, or between rows that share
    an id, are kept. A row with a null id is ordered after all others. Empty input produces empty
    output.
    """
    deduplicated = _remove_repeated_spans(docs, search)
    return unpack(
        deduplicated,
        **{name: col(name) for name in deduplicated.columns if name != "row"},
    )


def drop_repeated_passages(
    docs: DataFrame, search: SubstringSearchConfig = SubstringSearchConfig()
) -> DataFrame:
    """Deduplicate ``text``, keeping the input columns. Drop documents with every word removed."""
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return unpack(
        _remove_repeated_spans(docs, search).where(should_keep), text=col("kept_text")
    )


def _remove_repeated_spans(docs: DataFrame, search: SubstringSearchConfig) -> DataFrame:
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeated_spans(docs, search)
    )
    text = col("row.text").cast("string")
    n_words = size("words")
    words = regexp_extract_all(coalesce(text, lit("")), lit(r"\S+\s*"), 0)
    kept_segments = zip_with(
        array_prepend("spans.stop", 0),
        array_append("spans.start", n_words.cast("bigint")),
        lambda start, stop: F.slice("words", start + 1, greatest(stop - start, lit(0))),
    )
    leading_whitespace = regexp_extract(text, r"\A\s*", 0)
    # Most documents have no duplicate spans and bypass the shuffle.
    rows = pack_with_key(docs)
    might_have_spans = might_contain_key(spans, KEY)
    # explode() evaluates each array once, even if later filters and projections reuse it.
    return (
        rows.where(might_have_spans)
        .join(spans, KEY, "left")
        .unionByName(rows.where(~might_have_spans), allowMissingColumns=True)
        .withColumn("spans", coalesce("spans", array()))
        .withColumn("words", explode(array(words)))
        .withColumn("kept", explode(array(flatten(kept_segments))))
        .select(
            "row",
            n_words.cast("bigint").alias("n_words"),
            (n_words - size("kept")).cast("bigint").alias("n_removed"),
            col("spans").alias("removed_spans"),
            concat(leading_whitespace, array_join("kept", "")).alias("kept_text"),
        )
    )
