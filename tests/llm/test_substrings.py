"""Tests for substring deduplication against a brute-force index of all word windows."""

import math
import random

import pytest

from marketsift.llm import queries, sql
from marketsift.llm.substrings import (
    SubstringSearchConfig,
    _route_passages,
    remove_repeated_passages,
)
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def extract_windows(text: str | None) -> list[tuple]:
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        removed_positions = {
            start + offset
            for start, words in enumerate(extract_windows(text))
            if first_doc_by_window.setdefault(words, doc_id) != doc_id
            for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(kept_words) + len(removed_positions),
                len(removed_positions),
                kept_words,
            )
        )
    return sort_rows(result)


def collect_substring_dedup(docs_df, config: SubstringSearchConfig) -> list[tuple]:
    deduped_df = remove_repeated_passages(docs_df, config)
    rows = collect_sorted(deduped_df, "doc_id", "n_words", "n_removed", "kept_text")
    return sort_rows((*fields, words_of(text)) for *fields, text in rows)


def test_sample_documents_match_reference_sql(spark, sample_folder):
    table = queries.read_table(spark, sample_folder, "documents").toArrow()
    expected = run_sql(sql.REPEATED_PASSAGES, documents=table)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 50_000, 10**8])
def test_result_is_independent_of_broadcast_threshold(spark, broadcast_bytes):
    rng = random.Random(5)
    shared_passage = generate_text(rng, 12)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(80)]
    texts += [
        f"{generate_text(rng, 3)} {shared_passage} {generate_text(rng, 3)}"
        for _ in range(60)
    ]
    texts += ["a " * 30] * 3
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts, strict=True))
    config = SubstringSearchConfig(8, 20_000, broadcast_bytes, words_per_copy=300)
    assert collect_substring_dedup(
        make_documents_df(spark, rows), config
    ) == brute_force_substring_dedup(rows, 8)


def test_applies_fifty_word_threshold_and_handles_edge_cases(spark):
    words = [f"w{i}" for i in range(120)]
    first = " ".join(words[:60])
    second = " ".join(words[60:])
    long_text = generate_text(random.Random(6), 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{first} {first}"),
        (20, f"{first} {first}"),
        (20, first),
    ]
    rows += [
        (21, " ".join(words[:49])),
        (22, "\n".join(words[5:55])),
        (23, first.upper()),
    ]
    rows += [
        (None, f"{second} {first}"),
        (None, second),
        (30, long_text),
        (31, f"new {long_text} end"),
    ] * 2
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result = collect_substring_dedup(docs_df, SubstringSearchConfig())
    assert result == brute_force_substring_dedup(rows, 50)
    assert {row[0]: row[2] for row in result if row[2]} == {
        None: 60,
        22: 50,
        31: 60_000,
    }


def test_long_duplicate_document_is_split_into_overlapping_sections(spark):
    long_text = generate_text(random.Random(7), 5_000)
    rows = [(1, long_text), (2, f"new {long_text}"), (3, long_text[9_000:20_000])]
    docs_df = make_documents_df(spark, rows)
    config = SubstringSearchConfig(shard_bytes=30_000, section_words=500)
    assert collect_substring_dedup(docs_df, config) == brute_force_substring_dedup(
        rows, 50
    )
    passages_df = docs_df.selectExpr("doc_id doc", "0L digest", "0L origin", "text")
    sections_df = (
        _route_passages(passages_df, config, 25)
        .where("doc = 1")
        .groupBy("section")
        .sum("n_words")
    )
    assert max(n_words for _, n_words in collect_sorted(sections_df)) < 600


def test_preserves_whitespace_in_kept_text(spark):
    rows = [(1, "a b c"), (2, "\tKeep  this\na b\nc   and\r\nthis "), (3, None)]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), SubstringSearchConfig(window=3)
    )
    assert collect_sorted(deduped_df, "doc_id", "kept_text", "removed_spans") == [
        (1, "a b c", []),
        (2, "\tKeep  this\nand\r\nthis ", [{"start": 2, "stop": 5}]),
        (3, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_passages(make_documents_df(spark, []))) == []
