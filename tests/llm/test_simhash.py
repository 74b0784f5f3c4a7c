"""Tests for SimHash fingerprints, pairs and near-duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from marketsift.llm import queries
from marketsift.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import collect_sorted, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)


def compute_reference_simhash(text: str | None) -> int:
    words = words_of(text, lower=True)
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    group_doc_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return sort_rows(
        (row[0], fp, min(ids, default=None))
        for row, fp, ids in zip(rows, fingerprints, group_doc_ids)
    )


def test_sample_document_groups_match_brute_force(spark, sample_folder):
    rows = collect_sorted(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_simhash_groups(rows)
    ]
    assert collect_sorted(queries.simhash_groups(spark, sample_folder)) == expected


@pytest.mark.parametrize(("max_distance", "bucket_rows"), [(2, 4), (3, 40)])
def test_finds_all_similar_pairs_in_skewed_buckets(spark, max_distance, bucket_rows):
    rng, fingerprints = random.Random(3), set()
    for centre in (0, 2**63, rng.getrandbits(64)):
        for bits in (range(64), range(6), range(56, 64), range(26, 38)):
            flips = (rng.sample(bits, rng.randint(0, 3)) for _ in range(50))
            fingerprints |= {
                centre ^ sum(1 << bit for bit in flipped) for flipped in flips
            }
    signed_df = make_df(
        spark, "fingerprint bigint", [((fp ^ 2**63) - 2**63,) for fp in fingerprints]
    )
    pairs_df = find_similar_fingerprints(
        signed_df.union(signed_df), max_distance, bucket_rows
    )
    assert sorted(
        (low % 2**64, high % 2**64) for high, low in collect_sorted(pairs_df)
    ) == [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]


def test_edge_case_groups_match_brute_force(spark):
    long_text = generate_text(random.Random(4), 60_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text.upper()} more"]),
        (3, "one"),
        (3, "another"),
    ]
    rows += [(None, "ONE"), (None, "alone"), (None, "also alone"), (-5, "two words")]
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    actual = sort_rows(
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in collect_sorted(groups_df)
    )
    assert actual == brute_force_simhash_groups(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    rows = [(doc_id, "the hot copy") for doc_id in range(5, 500)]
    rows += [
        (5, "the hot copy"),
        (None, "THE hot  copy"),
        (None, "alone"),
        (1, None),
        (2, ""),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text", "doc") == [
        (None, "alone", "own"),
        (1, None, "own"),
        (5, "the hot copy", "own"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted(find_near_duplicate_groups(make_documents_df(spark, []))) == []
    )
