"""Tests for phrase mining, using brute-force n-gram counts as the reference."""

import random
import re
from collections import ChainMap, Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marketsift.llm import queries, sql
from marketsift.llm.collocations import (
    PhraseMiningConfig,
    association_score,
    frequent_phrases,
    top_collocations,
)
from marketsift.llm.kernels.fm_index import LEFT, RIGHT, FmIndex, Phrases, build_shard
from marketsift.llm.kernels.tallies import (
    partition_phrases,
    partition_tallies,
    build_frequency_masks,
    read_frequency_masks,
    sum_phrase_counts,
)
from tests.builders import make_arrow_table, collect_sorted, make_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

TEXTS_SCHEMA = "lang string, text string"
RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], config: PhraseMiningConfig, top_k: int
) -> list[tuple]:
    counts = count_ngrams(rows, config.max_words)
    n_words = Counter()
    for (lang, ngram), count in counts.items():
        n_words[lang] += count * (len(ngram) == 1)
    frequent = {
        key: n for key, n in counts.items() if n >= config.min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, subphrase)
        for (lang, ngram), count in frequent.items()
        for subphrase in (
            ngram[a:b] for a in range(len(ngram)) for b in range(a + 2, len(ngram) + 1)
        )
        if subphrase != ngram
        and 100 * count >= config.absorbing_percent * counts[lang, subphrase]
    }
    scored = {lang: [] for lang in n_words}
    for lang, ngram in frequent.keys() - subsumed:
        count, n = frequent[lang, ngram], n_words[lang]
        split_counts = [
            (counts[lang, ngram[:i]], counts[lang, ngram[i:]])
            for i in range(1, len(ngram))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * count * n // (pair[0] * pair[1])
        )
        score = 1000 * count * n // (left * right)
        scored[lang].append((" ".join(ngram), count, left, right, n, score))
    return sorted(
        (lang, rank, *row)
        for lang, candidates in scored.items()
        for rank, row in enumerate(
            sorted(candidates, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top_k
    )


def generate_random_text(rng: random.Random, n_words: int) -> str:
    words = [
        "a",
        "B",
        "b",
        "é",
        "😀",
        "￮",
        "new york",
        "x y z",
        "x y z w v u",
        ".",
        ",",
        "\n",
    ]
    return " ".join(rng.choices(words, k=n_words))


def test_sample_documents_match_reference_sql(spark, sample_folder):
    table = queries.read_table(spark, sample_folder, "documents").toArrow()
    expected = run_sql(sql.TOP_PHRASES, documents=table)
    assert expected.num_rows > 0
    assert_same_rows(queries.top_phrases(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "mining",
    [
        PhraseMiningConfig(min_count=8, shard_bytes=1_500, bucket_words=500),
        PhraseMiningConfig(max_words=7, min_count=3, absorbing_percent=60),
    ],
)
def test_counts_are_exact_for_phrases_rare_in_every_shard(spark, mining):
    rng = random.Random(50)
    rows = [
        (rng.choice(["p", "p", "q"]), generate_random_text(rng, 25)) for _ in range(300)
    ]
    actual = collect_sorted(
        top_collocations(make_df(spark, TEXTS_SCHEMA, rows).repartition(3), 60, mining),
        *RANKED_COLUMNS,
    )
    assert actual == brute_force_collocations(rows, mining, 60)
    assert len(actual) == 120


def test_edge_cases_match_brute_force(spark):
    long_text = f"{generate_text(random.Random(51), 100_000)} {'far end. ' * 100}"
    rows = [
        (lang, text) for text in EDGE_CASE_TEXTS for lang in (None, "und", "", "a b")
    ] * 50
    rows += [
        ("long", long_text),
        ("same", "la " * 104),
        ("few", "so near. " * 99),
        ("mute", None),
    ]
    docs_df = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, rows).repartition(3))
    actual = collect_sorted(
        top_collocations(docs_df, mining=PhraseMiningConfig(shard_bytes=100_000)),
        *RANKED_COLUMNS,
    )
    assert actual == brute_force_collocations(rows, PhraseMiningConfig(), 2_000)
    at_min_count = {
        (lang, phrase) for lang, _, phrase, count, *_ in actual if count == 100
    }
    assert {
        ("und", "two words"),
        ("long", "far end"),
        ("same", "la la la la la"),
    } < at_min_count


def test_reports_left_and_right_extension_counts(spark):
    rows = [("p", "in new york city. to New York! new york times; new york city")]
    phrases_df = frequent_phrases(
        make_df(spark, TEXTS_SCHEMA, rows), PhraseMiningConfig(min_count=1)
    )
    new_york_df = phrases_df.where("phrase = 'new york'")
    assert collect_sorted(
        new_york_df, "count", "n_left", "n_right", "longer_count"
    ) == [(4, 2, 2, 2)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(top_collocations(make_df(spark, TEXTS_SCHEMA, []))) == []


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 7 * 10**13 + 1
    n_words = 10**15 + 3
    literals = (lit(value) for value in (count, left, right, n_words))
    expected = 1000 * count * n_words // (left * right)
    assert collect_sorted(spark.range(1), association_score(*literals)) == [expected]


def build_fm_index(rows: list[tuple], depth: int) -> FmIndex:
    (batch,) = make_arrow_table(TEXTS_SCHEMA, rows).to_batches()
    return FmIndex(build_shard(batch, 0, depth).to_struct_array()[0])


def get_phrase_counts(index: FmIndex, phrases: Phrases) -> dict:
    langs, phrase_texts = (column.to_pylist() for column in index.spell(phrases))
    keys = zip(langs, (tuple(phrase.split()) for phrase in phrase_texts), strict=True)
    return dict(zip(keys, phrases.counts.tolist(), strict=True))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("pq"), st.text("ab  .", max_size=40)), min_size=1
    ),
    st.integers(1, 5),
    st.lists(st.sampled_from([LEFT, RIGHT]), min_size=5, max_size=5),
)
def test_extending_in_any_direction_counts_all_ngrams(rows, depth, directions):
    index = build_fm_index(rows, depth)
    expected = count_ngrams(rows, depth + 1)
    phrases, actual = index.single_words(), {}
    for direction in directions[:depth]:
        actual |= get_phrase_counts(index, phrases)
        phrases = index.extend(phrases, direction)
    assert actual | get_phrase_counts(index, phrases) == expected
    levels = islice(index.walk(lambda phrases: phrases), depth + 1)
    assert (
        dict(ChainMap(*(get_phrase_counts(index, phrases) for phrases in levels)))
        == expected
    )


def test_prunes_phrases_with_infrequent_prefix_or_suffix():
    index = build_fm_index([("p", "x a b. a b c. b c y. a b c")], 2)
    counts_by_level = []

    def record_and_prune(phrases: Phrases) -> Phrases:
        counts_by_level.append(get_phrase_counts(index, phrases))
        return phrases.where(phrases.counts > 1)

    list(islice(index.walk(record_and_prune), 3))
    assert counts_by_level[2] == {("p", ("a", "b", "c")): 2}


def test_frequency_masks_flag_globally_frequent_hashes_per_shard():
    shards = {1: {2**63 + 7: 3, 10: 2, 20: 1}, 2: {30: 2, 20: 1, 10: 1}, 3: {7: 1}}
    hashes = {
        shard: np.array(list(counts), np.uint64) for shard, counts in shards.items()
    }
    partial_counts = pa.concat_tables(
        partition_tallies(shard, 1, hashes[shard], np.array(list(counts.values())), 2)
        for shard, counts in shards.items()
    )
    buckets = (partial_counts.filter(pc.field("bucket") == bucket) for bucket in (1, 0))
    masks = pa.concat_tables(
        build_frequency_masks(bucket, min_count=3) for bucket in buckets
    )
    shard_masks = [
        read_frequency_masks(masks.filter(pc.field("shard") == n), hashes[n], 2)
        for n in shards
    ]
    assert [mask.tolist() for mask in shard_masks] == [[1, 1, 0], [0, 0, 1], [0]]


def test_phrases_with_colliding_hashes_are_summed_separately():
    langs = pa.array(["p", "q", "p", "p"]).dictionary_encode()
    phrases = pa.array(["a b", "a b", "c", "a b"])
    counts = np.array([300, 2, 2, 1])
    partitioned = partition_phrases(langs, phrases, np.zeros(4, np.uint64), counts, 5)
    assert sum_phrase_counts(partitioned, 3).to_pylist() == [
        {"lang": "p", "phrase": "a b", "count": 301}
    ]
