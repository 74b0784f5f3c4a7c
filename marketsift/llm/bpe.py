"""Byte-level BPE encoding and decoding using a vocabulary file from the ``tokenizers`` library.

The vocabulary is broadcast, and each task applies merges to several megabytes of text at a time
using an index of pair occurrences (see ``kernels.merges``). No shuffle is required.
"""

import json
import os
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from marketsift.errors import InvalidSettingsError
from marketsift.llm.kernels.arrays import struct_array
from marketsift.llm.kernels.merges import MergeTable, Tokenizer
from marketsift.llm.tasks import (
    MEBIBYTE,
    apply_batch_udf,
    apply_text_udf,
    broadcast_value,
)

DEFAULT_FILE = "byte_bpe_50k.json"
INDEX_BYTES = 8 * MEBIBYTE

# Vocabulary files map these bytes to their own code points, and the rest, in order, to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# Byte-level pre-tokenization regex, with placeholders for letters (L), numbers (N) and whitespace (S).
_PRE_TOKEN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_SURROGATES = range(0xD800, 0xE000)


@cache
def _pre_token_pattern() -> str:
    """Build the pre-tokenization regex with explicit character ranges that match ``tokenizers``.

    Regex engines support different Unicode versions, so their built-in character classes differ.
    """
    matchers = {
        name: Split(Regex(f"{regex}+"), "removed", True)
        for name, regex in _CHAR_CLASSES.items()
    }
    ranges = {name: [] for name in _CHAR_CLASSES}
    for start in sorted(
        {*range(0, sys.maxunicode, len(_SURROGATES))} - {_SURROGATES.start}
    ):
        code_points = np.arange(start, start + len(_SURROGATES), dtype="<u4")
        block = code_points.tobytes().decode("utf-32-le")
        for name, class_ranges in ranges.items():
            for run, _ in matchers[name].pre_tokenize_str(block):
                is_contiguous = class_ranges and ord(class_ranges[-1][1]) + 1 == ord(
                    run[0]
                )
                class_ranges.append(
                    (class_ranges.pop()[0] if is_contiguous else run[0], run[-1])
                )
    return _PRE_TOKEN.format_map(
        {name: "".join(map("-".join, ranges[name])) for name in ranges}
    )


def _token_to_bytes(token: str) -> bytes:
    if all(char in _CHAR_TO_BYTE for char in token):
        return bytes(_CHAR_TO_BYTE[char] for char in token)
    return token.encode()


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type")
        == (spec.get("decoder") or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(name) for name in model_options)
        and not any(
            token.get(name) for token in spec["added_tokens"] for name in token_options
        )
        and model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
    )


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load a tokenizer from a vocabulary file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Files that require more than plain byte-level BPE are rejected. Truncation, padding and
    special token insertion are not applied.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InvalidSettingsError("name a vocabulary file or set TOKENIZER_DIR")
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    spec = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise InvalidSettingsError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = spec["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    if any(
        rank_by_id.get(part, -1) >= rank
        for rank, ids in enumerate(merges)
        for part in ids[:2]
    ):
        raise InvalidSettingsError(
            f"{path} merges a token before the last merge that makes it"
        )

    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_by_id = {
        idx: _token_to_bytes(token) for token, idx in (vocab | added_tokens).items()
    }
    return Tokenizer(
        tokens=pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()),
        byte_ids=np.array(
            [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
            np.int32,
        ),
        table=MergeTable(merges),
        added=added_tokens,
        pre_token=_pre_token_pattern(),
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation.

    Null text produces an empty list, and added tokens in the text are encoded as their own ids.
    There is one output row per input row, including duplicates, so empty input gives empty output.
    Any existing ``token_ids`` column is replaced.
    """
    broadcast = broadcast_value(docs.sparkSession, tokenizer)
    ids = apply_text_udf(
        "text", lambda texts: broadcast.value.encode(texts), "array<int>", INDEX_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``decoded`` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD. Any existing ``decoded`` column is replaced.
    """
    broadcast = broadcast_value(df.sparkSession, tokenizer)
    decoded = apply_batch_udf(
        col("token_ids"), lambda ids: [broadcast.value.decode(ids)], "string"
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using a single Python UDF."""
    broadcast = broadcast_value(docs.sparkSession, tokenizer)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast.value.encode(texts)
        return struct_array(token_ids=ids, decoded=broadcast.value.decode(ids))

    result = apply_text_udf(
        "text", encode_decode, "token_ids array<int>, decoded string", INDEX_BYTES
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
