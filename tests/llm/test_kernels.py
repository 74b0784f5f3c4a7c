"""Tests for the executor-side kernels, using plain Python implementations as the reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.llm.kernels import ngrams
from marketsift.llm.kernels.arrays import iter_text_slices
from marketsift.llm.kernels.automata import SuffixAutomaton
from marketsift.llm.kernels.convnet import (
    CHUNK_BYTES,
    Chunks,
    ConvNet,
    ConvTrainingConfig,
)
from marketsift.llm.kernels.logistic import Ftrl, fit_temperature, softmax
from marketsift.llm.kernels.ngrams import CharNgrams, SparseRows
from marketsift.llm.kernels.words import (
    PRESERVE_CASE,
    LOWER_CASE,
    WITHOUT_PUNCTUATION,
    shingle_hashes,
    split_words,
)
from tests.llm.corpus import words_of

deterministic_settings = settings(database=None, deadline=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("aaabZ1É😀\x00,  \n\x1c ", max_size=40), min_size=1
)


def strings(texts: list) -> pa.Array:
    """Build an Arrow string array with a non-zero offset, like a slice of a record batch."""
    return pa.array(["skipped", *texts], pa.string())[1:]


@deterministic_settings
@given(TEXTS)
def test_split_words_matches_reference_patterns(texts):
    expected = {
        PRESERVE_CASE: [words_of(text) for text in texts],
        LOWER_CASE: [words_of(text, lower=True) for text in texts],
        WITHOUT_PUNCTUATION: [
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
            for text in texts
        ],
    }
    for normalization, expected_tokens in expected.items():
        words = split_words(strings(texts), normalization)
        assert words.counts().tolist() == [len(tokens) for tokens in expected_tokens]
        joined = words.joined(words.offsets[:-1], words.offsets[1:]).to_pylist()
        assert joined == [b" ".join(tokens).decode() for tokens in expected_tokens]


@deterministic_settings
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_shingles_are_equal(texts, length):
    words = split_words(strings(texts), PRESERVE_CASE)
    starts = words.window_starts(length)
    shingles = words.joined(starts, starts + length).to_pylist()
    hashes = shingle_hashes(words.hashes(), length)[starts].tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_slices_cover_batch_and_only_single_texts_exceed_size_limit():
    texts = strings(["aaaa", None, "bb", "c" * 30, "", "dd"])
    assert list(iter_text_slices(texts, 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@pytest.mark.parametrize("block_chars", [7, 1_000])
@pytest.mark.parametrize("bits", [22, 31])
def test_ngram_counts_are_independent_of_block_size(monkeypatch, block_chars, bits):
    monkeypatch.setattr(ngrams, "_BLOCK_CHARS", block_chars)
    texts = ["Banana, BANANA! bandana", None, "", "ÄÖ äö 😀 x"]
    features = CharNgrams((3, 5), bits).count(strings(texts))
    for row_index, text in enumerate(texts):
        padded = [f" {word} " for word in re.split("[ ,!]+", (text or "").lower())]
        counts = Counter(
            word[i : i + n]
            for word in padded
            for n in (3, 5)
            for i in range(len(word) - n + 1)
        )
        assert sorted(features.take(np.array([row_index])).values) == sorted(
            counts.values()
        )


@deterministic_settings
@given(
    st.lists(st.text("ab", max_size=12), min_size=1, max_size=4),
    st.text("abc", max_size=15),
)
def test_matching_statistics_use_only_earlier_documents(references, query):
    def tokenize_chars(texts: list[str]):
        return split_words(strings([" ".join(text) for text in texts]), PRESERVE_CASE)

    automaton = SuffixAutomaton(tokenize_chars(references), np.arange(len(references)))
    for doc_id in range(len(references) + 1):
        earlier_text = "|".join(references[:doc_id])
        expected = [
            max(n for n in range(stop + 1) if query[stop - n : stop] in earlier_text)
            for stop in range(1, len(query) + 1)
        ]
        assert (
            automaton.matching_statistics(
                tokenize_chars([query]), np.array([doc_id])
            ).tolist()
            == expected
        )


@pytest.mark.parametrize("length", [5, CHUNK_BYTES, CHUNK_BYTES + 1, 5_000])
def test_every_receptive_field_is_contained_in_a_chunk(length):
    text = "".join(map(chr, np.random.default_rng(0).integers(33, 127, length)))
    rows = np.concatenate(list(Chunks(strings([text])).blocks()))
    chunks = " ".join("".join(map(chr, row)) for row in rows)
    assert all(text[start : start + 17] in chunks for start in range(length))


def test_convnet_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in ConvTrainingConfig(4, 3, 5, 3).initial()]
    network = ConvNet(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = strings(["", "short", "a longer text, é " * 20])
    labels = np.array([0, 1, 1])

    def loss(weights: list) -> float:
        scores = ConvNet(*weights).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param_index, gradient in enumerate(network.gradient(texts, labels)):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = [w + step if i == param_index else w for i, w in enumerate(network)]
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 3, 600)
    columns = np.column_stack([labels, rng.integers(3, 300, 600)]).ravel()
    features = SparseRows(np.arange(0, 1201, 2), columns, np.ones(1200, np.float32))
    model = Ftrl(0.5, l1=2, l2=0.1).fit(features, (300, 3), labels, np.ones(600))
    assert np.flatnonzero(np.diff(model.weights.offsets)).tolist() == [0, 1, 2]
    assert (model.logits(features).argmax(axis=1) == labels).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(5_000, 3))
    targets = rng.multinomial(1, softmax(logits))
    assert fit_temperature(4 * logits, targets, np.ones(5_000)) == pytest.approx(
        4, rel=0.1
    )
