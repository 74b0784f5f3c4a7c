"""Tests for exact deduplication, using in-memory grouping by full text as the reference."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark import RDD

from marketsift.errors import InvalidSettingsError
from marketsift.llm import queries, sql
from marketsift.llm.exact_dedup import (
    ExactDedupConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
    merge_group_sizes,
    tree_merge,
)
from marketsift.llm.kernels.arrays import struct_array
from marketsift.llm.kernels.digest_runs import (
    sha256_digests,
    merge_and_partition,
    build_sorted_run,
)
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def brute_force_duplicate_groups(
    rows: list[tuple], config: ExactDedupConfig
) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        text_bytes = (text or "").encode()
        groups[text_bytes.lower() if config.fold_case else text_bytes].append(doc_id)
    select_id = max if config.keep_largest_id else min
    result = []
    for doc_ids in groups.values():
        canonical_id = select_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        result += [
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id)
            for doc_id in doc_ids
        ]
    return sort_rows(result)


def collect_duplicate_groups(docs_df, config: ExactDedupConfig) -> list[tuple]:
    return collect_sorted(exact_duplicate_groups(docs_df, config).drop("sha"))


def test_sample_documents_match_reference_sql(spark, sample_folder):
    table = queries.read_table(spark, sample_folder, "documents").toArrow()
    expected = run_sql(sql.EXACT_COPIES, documents=table)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_copies(spark, sample_folder), expected)


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(30)
    rows = [
        (doc_id, generate_text(rng, 1))
        for doc_id in rng.sample(range(-5_000, 5_000), 3_000)
    ]
    config = ExactDedupConfig(fan_in=2, digest_bytes=1)
    assert len({text for _, text in rows}) > 4 * 256
    assert collect_duplicate_groups(
        make_documents_df(spark, rows).repartition(7), config
    ) == brute_force_duplicate_groups(rows, config)


@pytest.mark.parametrize(
    "match",
    [ExactDedupConfig(), ExactDedupConfig(fold_case=True, keep_largest_id=True)],
)
def test_edge_cases_match_brute_force(spark, match):
    long_text = generate_text(random.Random(31), 1_000_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE"),
        (21, "one "),
        (22, "ä"),
        (23, "Ä"),
        (23, "other"),
    ]
    rows += [(None, "one"), (None, "only without id"), (24, "repeated")] * 2
    rows += [
        (30, long_text),
        (31, long_text),
        (32, f"{long_text}."),
        (-(2**63), "edge"),
        (2**63 - 1, "edge"),
    ]
    assert collect_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows)), match
    ) == brute_force_duplicate_groups(rows, match)


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "a"),
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (5, None),
        (4, ""),
        (None, "b"),
        (None, "b"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text", "digest") == [
        (None, "b", "own"),
        (1, "a", "own"),
        (2, "A", "own"),
        (4, "", "own"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_duplicate_groups(make_documents_df(spark, []), ExactDedupConfig()) == []
    )


@pytest.mark.parametrize(
    "fan_in, partners", [(2, [2, 4, 8, 16]), (4, [4, 12]), (16, [11])]
)
def test_tree_merge_sorts_globally_and_uses_all_partitions(spark, fan_in, partners):
    input_df = spark.range(0, 3_000, numPartitions=11).selectExpr(
        "unhex(md5(string(if(id % 3 = 0, 0, id % 500)))) sha",
        "binary('') text",
        "id first",
    )
    merged_df = tree_merge(input_df, fan_in)
    assert merge_group_sizes(11, fan_in) == partners
    assert get_executed_plan(merged_df).count("Exchange") == len(partners)
    table = merged_df.selectExpr("*", "spark_partition_id() partition").toArrow()
    assert table["sha"].to_pylist() == sorted(table["sha"].to_pylist())
    assert len(table["partition"].unique()) == partners[-1]
    expected_df = (
        input_df.groupBy("sha")
        .agg({"first": "min"})
        .join(input_df.groupBy("sha").count(), "sha")
    )
    assert_same_rows(
        table.select(["sha", "first", "size"]), expected_df.toDF("sha", "first", "size")
    )


@pytest.mark.parametrize("planned", [1, 3])
def test_tree_merge_handles_more_partitions_than_planned(spark, monkeypatch, planned):
    monkeypatch.setattr(RDD, "getNumPartitions", lambda _: planned)
    input_df = spark.range(0, 70, numPartitions=7).selectExpr(
        "unhex(md5(string(id % 10))) sha", "binary('') text", "id first"
    )
    assert collect_sorted(tree_merge(input_df, 2), "first", "size") == [
        (i, 7) for i in range(10)
    ]


def test_partition_emits_one_entry_per_distinct_text():
    texts = pa.array([b"copy"] * 10_000 + [b"a", b"b"])
    agg_columns = {
        "first": pa.array(range(len(texts))),
        "size": pa.repeat(1, len(texts)),
    }
    entries = struct_array(sha=sha256_digests(texts, 32), text=texts, **agg_columns)
    batches = merge_and_partition(
        [build_sorted_run(entries[5:]), build_sorted_run(entries[:5])], 9, n_partners=4
    )
    output_rows = [row for batch in batches for row in batch.to_pylist()]
    assert {row["receiver"] for row in output_rows} <= {8, 9, 10, 11}
    assert Counter(
        (e["text"], e["first"], e["size"]) for row in output_rows for e in row["run"]
    ) == {(b"copy", 0, 10_000): 1, (b"a", 10_000, 1): 1, (b"b", 10_001, 1): 1}


def test_rejects_fan_in_of_one():
    with pytest.raises(InvalidSettingsError):
        ExactDedupConfig(fan_in=1)
