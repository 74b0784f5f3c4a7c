"""Tests for BM25 search, using brute-force scoring of all query-document pairs as the reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.llm import queries, sql
from marketsift.llm.kernels.postings import Accumulators, PostingList, Bm25Saturation
from marketsift.llm.lexical_search import (
    LexicalIndex,
    RankingConfig,
    build_index,
    search,
)
from tests.builders import collect_sorted, make_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(
    rows: list[tuple], items: list[tuple], config: RankingConfig
) -> list[tuple]:
    docs = [(doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))]
    n_terms = sum(t.total() for _, t in docs)
    doc_freq = Counter(term for _, t in docs for term in t)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        b = config.b_percent
        norm = 100 - b + b * doc_terms.total() * len(docs) // n_terms
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            * (
                10**9
                * doc_terms[term]
                // (1000 * doc_terms[term] + config.k1_tenths * norm)
            )
            for term in query_terms.keys() & doc_terms.keys()
        )

    result = []
    for item_id, text in set(items):
        query_terms = count_terms(text)
        scored = sorted(
            (-score(query_terms, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, terms in docs
        )
        top_hits = [
            (doc_id, -neg_score)
            for neg_score, *_, doc_id in scored[: config.k]
            if neg_score
        ]
        result += [(item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return sort_rows(result)


def test_sample_items_match_reference_sql(spark, sample_folder):
    names = ("documents", "benchmark")
    tables = {
        name: queries.read_table(spark, sample_folder, name).toArrow() for name in names
    }
    expected = run_sql(sql.BENCHMARK_SEARCH, **tables)
    assert expected.num_rows == 20 * tables["benchmark"].num_rows
    assert_same_rows(queries.benchmark_search(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "shard_bytes, ranking",
    [
        (2_000, RankingConfig(k=5, block_bytes=4_000)),
        (10**8, RankingConfig(k=3, k1_tenths=20, b_percent=75)),
    ],
)
def test_top_k_is_exact_with_id_tiebreak_for_any_shard_and_block_size(
    spark, shard_bytes, ranking
):
    rng = random.Random(40)
    duplicate_text = generate_text(rng, 12)
    texts = [f"all {generate_text(rng, rng.randint(0, 80))}" for _ in range(300)] + [
        duplicate_text
    ] * 150
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    items = list(
        enumerate(
            [duplicate_text, "all", *(generate_text(rng, n) for n in range(1, 24))]
        )
    )
    index = build_index(make_documents_df(spark, rows), shard_bytes)
    result_df = search(index, make_df(spark, ITEMS_SCHEMA, items), ranking)
    assert collect_sorted(result_df) == brute_force_search(rows, items, ranking)


def test_edge_cases_match_brute_force(spark):
    long_text = f"{generate_text(random.Random(41), 300_000)} needle"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, "one"),
        (21, "one"),
        (21, "one"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "NEEDLE,needle"),
        (20, "one"),
        (20, "one"),
        (21, long_text),
    ]
    items += [(22, "unheard"), (23, "äöü")]
    docs_df, items_df = map(
        with_clashing_columns,
        (make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)),
    )
    actual = collect_sorted(search(build_index(docs_df, 1_000), items_df))
    assert actual == brute_force_search(rows, items, RankingConfig())
    assert [
        doc_id for item_id, _, doc_id, _ in actual if item_id in (None, 20, 22, 23)
    ] == [20, 3, 21, 21, None]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_input_without_terms_returns_no_rows(spark, rows, items):
    assert (
        collect_sorted(
            search(
                build_index(make_documents_df(spark, rows)),
                make_df(spark, ITEMS_SCHEMA, items),
            )
        )
        == []
    )


def test_appended_indexes_are_searched_as_single_index(spark, tmp_path):
    rng = random.Random(42)
    rows = [(doc_id, generate_text(rng, 30)) for doc_id in range(60)]
    items = [(1, generate_text(rng, 9))]
    for batch in (rows[:25], rows[25:]):
        build_index(make_documents_df(spark, batch)).shards.write.parquet(
            str(tmp_path), mode="append"
        )
    result_df = search(
        LexicalIndex.of(spark.read.parquet(str(tmp_path))),
        make_df(spark, ITEMS_SCHEMA, items),
    )
    assert collect_sorted(result_df) == brute_force_search(rows, items, RankingConfig())


def make_posting_list(impacts: dict[int, int]) -> PostingList:
    doc_ids = sorted(impacts)
    return PostingList(
        np.array(doc_ids),
        np.array([impacts[d] for d in doc_ids]),
        max(impacts.values()),
    )


def test_common_term_creates_no_accumulators_but_affects_ranking():
    rare = {7: 100, 8: 99, 9: 98}
    common = dict.fromkeys(range(1_000), 1) | {9: 5}
    accumulators = Accumulators(1_000, k=2, threshold=1)
    accumulators.add_terms(
        [(1, make_posting_list(rare)), (1, make_posting_list(common))]
    )
    assert np.flatnonzero(accumulators.was_created).tolist() == [7, 8, 9]
    assert [array.tolist() for array in accumulators.best()] == [[9, 7], [103, 101]]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 3), min_size=1), max_size=6
    ),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_ties(term_impacts, k):
    accumulators = Accumulators(12, k, threshold=1)
    accumulators.add_terms(
        [(1, make_posting_list(impacts)) for impacts in term_impacts]
    )
    totals = sum(map(Counter, term_impacts), Counter())
    expected = sorted(totals.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert list(zip(*accumulators.best(), strict=True)) == expected


def test_length_norms_are_exact_beyond_64_bits():
    saturation = Bm25Saturation(12, 25, n_docs=10**12, n_terms=3 * 10**15)
    assert saturation.norms(np.array([10**9])).tolist() == [
        75 + 25 * 10**21 // (3 * 10**15)
    ]
