"""Tests for benchmark decontamination, using a brute-force window search as the reference."""

import math
import random
import re

import pytest

from marketsift.llm import queries, sql
from marketsift.llm.decontamination import OverlapSearchConfig, find_contamination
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


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], config: OverlapSearchConfig
) -> list[tuple]:
    def sliding_windows(words: list, length: int) -> list[list]:
        return [
            words[start : start + length] for start in range(len(words) - length + 1)
        ]

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def meets_min_containment(candidate: list, window: list) -> bool:
        size = min(len(window), config.shingle_words)
        matches = [
            a == b
            for a, b in zip(
                sliding_windows(candidate, size),
                sliding_windows(window, size),
                strict=True,
            )
        ]
        return sum(matches) >= math.ceil(config.min_containment * len(matches))

    windows = [
        (item_id, window)
        for item_id, text in items
        if (words := tokenize(text))
        for window in sliding_windows(words, min(len(words), config.window))
    ]
    result = []
    for doc_id, text in rows:
        hits = [
            (item_id, start + offset)
            for item_id, window in windows
            for start, candidate in enumerate(
                sliding_windows(tokenize(text), len(window))
            )
            if meets_min_containment(candidate, window)
            for offset in range(len(window))
        ]
        matched_ids = sorted({item_id for item_id, _ in hits} - {None})
        result.append(
            (
                doc_id,
                len(tokenize(text)),
                len({position for _, position in hits}),
                matched_ids,
            )
        )
    return sort_rows(result)


def collect_contamination(
    spark, rows: list[tuple], items: list[tuple], config: OverlapSearchConfig
) -> list[tuple]:
    input_dfs = map(
        with_clashing_columns,
        (make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)),
    )
    return collect_sorted(find_contamination(*input_dfs, config).drop("hit_spans"))


def test_sample_documents_match_reference_sql(spark, sample_folder):
    tables = {
        name: queries.read_table(spark, sample_folder, name).toArrow()
        for name in ("documents", "benchmark")
    }
    expected = run_sql(sql.BENCHMARK_OVERLAP, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "search",
    [
        OverlapSearchConfig(6, 3),
        OverlapSearchConfig(6, 3, filter_bytes=8),
        OverlapSearchConfig(8, 2, 0.7),
    ],
    ids=["exact", "saturated filter", "tolerant"],
)
def test_dense_overlaps_match_brute_force(spark, search):
    rng = random.Random(7)

    def generate_random_text(lengths: range) -> str:
        words = rng.choices(["a", "A", "b", "é", "7"], k=rng.choice(lengths))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    rows = [(doc_id, generate_random_text(range(50))) for doc_id in range(50)]
    items = [(item_id, generate_random_text(range(2, 14))) for item_id in range(14)]
    assert collect_contamination(
        spark, rows, items, search
    ) == brute_force_contamination(rows, items, search)


def test_applies_ten_word_threshold_and_handles_edge_cases(spark, as_if_large):
    question = [f"q{i}" for i in range(12)]
    ten_words = "-".join(question[2:]).upper()
    nine_words = " ".join(question[:9])
    items = [(1, " ".join(question))] * 2 + [
        (2, None),
        (3, "?!"),
        (None, "one"),
        (4, "two words"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, nine_words),
        (21, ten_words),
        (21, ten_words),
        (21, nine_words),
        (None, ten_words),
    ]
    expected = brute_force_contamination(rows, items, OverlapSearchConfig()) + [
        (30, 100_010, 10, [1])
    ]
    rows.append((30, f"{generate_text(random.Random(8), 100_000)} {ten_words}"))
    assert collect_contamination(spark, rows, items, OverlapSearchConfig()) == expected
    assert [row[0] for row in expected if row[2]] == [None, 3, 4, 21, 21, 30]


def test_long_fully_contaminated_text_takes_linear_time(spark):
    """Re-tokenizing the whole text for every match would take 40 billion steps."""
    rows = [(1, "again " * 200_000)]
    items = [(7, "Again?")]
    assert collect_contamination(spark, rows, items, OverlapSearchConfig()) == [
        (1, 200_000, 200_000, [7])
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_contamination(
        spark, [(1, "some words")], [], OverlapSearchConfig()
    ) == [(1, 2, 0, [])]
    assert (
        collect_contamination(spark, [], [(1, "some words")], OverlapSearchConfig())
        == []
    )
