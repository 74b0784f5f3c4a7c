"""Tests for the language model: exact counts, normalized probabilities and held-out performance."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from marketsift.llm import queries
from marketsift.llm.kernels.arrays import GOLDEN_GAMMA, mix64
from marketsift.llm.kernels.maxent import END, FEATURES, Tokens, word_codes
from marketsift.llm.language_model import (
    MaxEntTrainingConfig,
    fit_and_score,
    fit_language_model,
    score_texts,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)

SMALL_TRAINING_CONFIG = MaxEntTrainingConfig(
    width=6, bits=12, steps=2, shard_bytes=4_000
)
PHRASE = "red fox runs over green hills"


def compute_unigram_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*words_of(text, lower=True), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    counts_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    scores = sort_rows(
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((n + 1) / total) for n in token_counts),
        )
        for doc_id, token_counts in counts_by_doc
    )
    return [(*row[:3], pytest.approx(row[3], rel=1e-9)) for row in scores]


def get_token_indices_and_counts(model) -> np.ndarray:
    """Return the indices and counts of all training words, the end token and the unknown token."""
    return np.array(
        [*collect_sorted(model.words, "place", "count"), (model.unseen_place, 0)]
    ).T


def score_token_by_token(model, word_to_index: dict, text: str | None) -> float:
    """Compute a text's log10 probability from the fitted weights, one softmax at a time."""
    weights = model.maxent.weights.astype(float)
    classes = model.maxent.classes
    words = [word.decode() for word in words_of(text, lower=True)]
    codes = [0, 0, *(int(word_codes(pa.array([word]))[0]) for word in words)]

    def hash_int(value: int) -> int:
        return int(mix64(np.array([value], np.uint64))[0])

    total = 0.0
    for position, word in enumerate([*words, END]):
        context = codes[position] << 32 | codes[position + 1]
        index = word_to_index.get(word)
        index = model.unseen_place if index is None else index
        is_root = False
        while not is_root:
            class_id, member = divmod(index, weights.shape[1])
            run = max(
                run
                for run, first in enumerate(classes.first_class)
                if first <= class_id
            )
            logits = classes.log_shares[run].astype(float)
            for seed, mask in enumerate(FEATURES, 1):
                key = hash_int(context & mask ^ hash_int(seed)) ^ hash_int(class_id)
                logits += weights[key * GOLDEN_GAMMA % 2**64 * len(weights) >> 64]
            total += math.log10(math.exp(logits[member]) / sum(map(math.exp, logits)))
            index = int(classes.first_place[run] + class_id - classes.first_class[run])
            is_root = class_id == classes.first_class[-1]
    return total


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(14)
    texts = [
        f"{generate_text(rng, 5)} {PHRASE} {generate_text(rng, 5)}" for _ in range(300)
    ]
    return [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_language_model(
        with_clashing_columns(make_documents_df(spark, corpus)), SMALL_TRAINING_CONFIG
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_folder
):
    rows = collect_sorted(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result = (
        queries.language_model_scores(spark, sample_folder)
        .toPandas()
        .sort_values("doc_id")
    )
    baseline = result[["doc_id", "n_tokens", "n_known", "base_score"]]
    assert list(baseline.itertuples(index=False, name=None)) == compute_unigram_scores(
        train_rows, rows
    )
    assert set(result.train_tokens) == {result[~result.held_out].n_tokens.sum()}
    held_out = result[result.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_edge_cases_have_exact_counts_and_finite_scores(spark, corpus, model):
    rows = [
        *corpus,
        (900, "never seen"),
        (901, generate_text(random.Random(15), 200_000)),
    ]
    scores = collect_sorted(
        score_texts(with_clashing_columns(make_documents_df(spark, rows)), model)
    )
    assert [row[:4] for row in scores] == compute_unigram_scores(corpus, rows)
    assert all(-math.inf < row[4] < 0 for row in scores)
    assert collect_sorted(score_texts(make_documents_df(spark, []), model)) == []


def test_score_depends_on_word_order(spark, model):
    texts = [PHRASE.upper(), " ".join(reversed(PHRASE.split()))]
    original_row, reversed_row = collect_sorted(
        score_texts(make_documents_df(spark, enumerate(texts)), model)
    )
    assert original_row[3] == pytest.approx(reversed_row[3])
    assert original_row[4] > reversed_row[4] + 3


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    pairs = [(f"first{n}ing", f"{'second' * (1 + n % 2 * 9)}{n}ing") for n in range(60)]
    texts = [" ".join(pair) for pair in pairs] * 30
    texts += [" ".join(f"common{n}" for n in range(800))] * 50
    model = fit_language_model(make_documents_df(spark, enumerate(texts)))
    seen_bigrams = [" ".join(pair) for pair in pairs]
    unseen_bigrams = [f"{pairs[n - 1][0]} {pairs[n][1]}" for n in range(60)]
    scores = collect_sorted(
        score_texts(
            make_documents_df(spark, enumerate(seen_bigrams + unseen_bigrams)), model
        )
    )
    for seen, unseen in zip(scores[:60], scores[60:], strict=True):
        assert seen[3] == pytest.approx(unseen[3])
        assert seen[4] > unseen[4] + 0.5
    assert model.words.count() == 120 + 800 + 1


@pytest.mark.parametrize("shard_bytes", [500, 10**8])
def test_scores_match_reference_for_any_shard_size(spark, corpus, model, shard_bytes):
    rows = [*corpus[-40:], (900, "never seen")]
    word_to_index = dict(collect_sorted(model.words, "word", "place"))
    scores = collect_sorted(
        score_texts(make_documents_df(spark, rows), model, shard_bytes),
        "doc_id",
        "score",
    )
    expected = sort_rows(
        (doc_id, score_token_by_token(model, word_to_index, text))
        for doc_id, text in rows
    )
    assert scores == [
        (doc_id, pytest.approx(score, abs=1e-4)) for doc_id, score in expected
    ]


def test_token_indices_are_unique_and_probabilities_sum_to_one(model):
    maxent, (indices, counts) = model.maxent, get_token_indices_and_counts(model)
    assert len(set(indices)) == model.n_distinct + 1
    untrained = replace(maxent, weights=0 * maxent.weights)
    codes = [0, 0, *word_codes(pa.array(f"{PHRASE} never seen".split())).tolist()]
    for first_code, second_code in pairwise(codes):
        contexts = np.full(len(indices), first_code << 32 | second_code, np.uint64)
        tokens = Tokens(np.arange(len(indices)), contexts, indices)
        total = (10 ** maxent.log_probabilities(tokens)).sum()
        assert total == pytest.approx(1, abs=1e-5)
        unigram_probs = 10 ** untrained.log_probabilities(tokens)
        assert unigram_probs == pytest.approx(
            (counts + 1) / (counts + 1).sum(), rel=1e-5
        )


def test_trains_on_each_token_once_regardless_of_partitioning(spark, corpus, model):
    refitted = fit_language_model(
        make_documents_df(spark, corpus[::-1]).repartition(7), SMALL_TRAINING_CONFIG
    ).maxent
    assert refitted.weights == pytest.approx(model.maxent.weights, abs=1e-6)
    indices, counts = get_token_indices_and_counts(model)
    assert counts.sum() == model.n_tokens
    n_softmax_evals = counts @ np.bincount(refitted.classes.paths(indices)[0])
    assert refitted.visits.sum() == len(FEATURES) * n_softmax_evals


def test_fit_and_score_scores_held_out_rows_without_training_on_them(
    spark, corpus, model
):
    rows = [
        *corpus,
        *enumerate([*EDGE_CASE_TEXTS, "never seen", PHRASE, f"{PHRASE} " * 500], 1_000),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    refitted, scores_df = fit_and_score(
        docs_df, col("doc_id") >= 1_000, SMALL_TRAINING_CONFIG
    )
    assert refitted.maxent.weights == pytest.approx(model.maxent.weights, abs=1e-6)
    for actual, expected in zip(
        collect_sorted(scores_df),
        collect_sorted(score_texts(docs_df, model)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=1e-5)


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = fit_language_model(
        make_documents_df(spark, []), SMALL_TRAINING_CONFIG
    )
    ((*counts, score),) = collect_sorted(
        score_texts(make_documents_df(spark, [(1, "two words")]), empty_model)
    )
    assert counts == [1, 3, 0, 0.0]
    # Only the end token and the unknown token have an index.
    assert score == pytest.approx(-3 * math.log10(2))
