"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import sys
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.errors import InvalidSettingsError
from marketsift.llm import bpe, queries
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    get_executed_plan,
    sha256,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r  　\x85\x1c'sS-=.0é語😀́²…<",
    "  ",
    "'ll",
    "the",
    "aaaa",
    "----",
    "<|endoftext|>",
    "<|endoftext",
]


@pytest.fixture(scope="module")
def ours():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_FILE}"
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_reference_and_round_trips(ours, library, texts):
    ids = ours.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ours.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_every_code_point(ours, library):
    # This context is pre-tokenized differently for letters, numbers, whitespace and other characters.
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    texts = [
        "".join(f"a{char}'s" for char in batch) for batch in batched(characters, 512)
    ]
    for batch in batched(texts, 256):
        expected = library.encode_batch_fast(list(batch), add_special_tokens=False)
        assert ours.encode(pa.array(batch)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(ours, library, ids):
    decoded = ours.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_sample_documents_match_reference_without_shuffle(
    spark, sample_folder, library
):
    rows = collect_sorted(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    encoded = ((doc_id, library.encode(text).ids, text) for doc_id, text in rows)
    result_df = queries.token_round_trips(spark, sample_folder)
    assert collect_sorted(result_df) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("over_batches") == 1


def test_separate_encode_and_decode_handle_edge_cases(spark, ours, library):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "=" * 200_001, "long text " * 100_000])]
    rows += [(3, "one"), (None, "x")]
    encoded_df = bpe.encode(with_clashing_columns(make_documents_df(spark, rows)), ours)
    assert collect_sorted(
        bpe.decode(encoded_df, ours), "doc_id", "token_ids", "decoded"
    ) == sort_rows(
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )
    assert collect_sorted(bpe.round_trip(make_documents_df(spark, []), ours)) == []
    invalid_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(64, NULL, -1, 127)) AS t(token_ids)"
    )
    assert collect_sorted(bpe.decode(invalid_df, ours), "decoded") == ["", "a�"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InvalidSettingsError, match="byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
