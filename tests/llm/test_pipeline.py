"""Tests for the corpus pipeline and CLI, using a corpus with one injected case per stage."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marketsift.llm.__main__ import main
from marketsift.llm.tasks import run_step, broadcast_value
from marketsift.sources import files
from marketsift.sources.scratch import materialize
from tests.builders import collect_sorted, make_df
from tests.llm.corpus import (
    SYLLABLES,
    sort_rows,
    generate_text,
    sha256,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def clean() -> dict[int, tuple[str, str]]:
    rng = random.Random(16)
    return {
        doc_id: (generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    }


def write_tables(spark, folder, texts: dict, question: str) -> str:
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in texts.items()
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1]))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, question)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, clean):
    rng = random.Random(17)
    question = generate_text(rng, 14)
    unique_text = generate_text(rng, 150)
    passage = " ".join(clean[0][0].split()[20:80])
    injected_docs = {
        100: (None, "ka"),
        101: ("12 34 !!", None),
        102: (clean[3][0].upper(), "ka"),
        103: (f"{passage}\n{unique_text}", None),
        104: (passage, "ka"),
        105: (f"{generate_text(rng, 90)} {question}", "ka"),
    }
    folder = write_tables(spark, tmp_path, clean | injected_docs, question)
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        ids_before = set(collect_sorted(docs_df, "doc_id"))
        docs_df = materialize(stage(spark, docs_df, folder))
        removed_ids.append(ids_before - set(collect_sorted(docs_df, "doc_id")))
    assert removed_ids == [{100, 101}, {102}, {104}, {105}, set()]
    expected_texts = {doc_id: text for doc_id, (text, _) in clean.items()} | {
        103: unique_text
    }
    assert collect_sorted(
        docs_df, "doc_id", "text", "n_chars", "decoded_sha256", "score"
    ) == [
        (doc_id, text, len(text), sha256(text), "own")
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    rng = random.Random(18)
    long_text = generate_text(rng, 300_000)
    plain_text = generate_text(rng, 70)
    question = generate_text(rng, 12)
    rows = {
        "null": (1, None),
        "empty": (2, ""),
        "long": (3, long_text),
        "plain": (4, plain_text),
        "repeat": (4, plain_text),
        "copy without id": (None, plain_text),
        "clean without id": (None, generate_text(rng, 30)),
        "leak without id": (None, question),
    }
    removed_cases = {
        "language_id": {"null", "empty"},
        "simhash_near_dedup": {"empty", "repeat", "copy without id"},
        "substring_dedup": {"copy without id"},
        "benchmark_decontamination": {"leak without id"},
        "bpe_encoding": set(),
    }[name]
    extra_columns = dict.fromkeys(
        ["lang", "decoded", "token_ids", "n_tokens"], lit("own")
    )
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows.values())
    )
    docs_df = docs_df.withColumns(extra_columns)
    folder = write_tables(spark, tmp_path, {}, question)
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder))

    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    expected = sort_rows(
        (*row, "own", "own") for case, row in rows.items() if case not in removed_cases
    )
    assert collect_sorted(result_df, "doc_id", "text", "decoded", "row") == expected
    if name == "bpe_encoding":
        for text, n_tokens, digest in collect_sorted(
            result_df, "text", "n_tokens", "decoded_sha256"
        ):
            assert (n_tokens > 0, digest) == (bool(text), sha256(text or ""))
    else:
        assert result_df.dtypes == docs_df.dtypes


def test_run_step_releases_only_its_own_broadcasts_and_tables(spark):
    outer_broadcast = broadcast_value(spark, "lasting")
    step_resources = {}

    def compute():
        step_resources.update(
            shared=broadcast_value(spark, "passing"), table=materialize(spark.range(2))
        )
        return step_resources["table"]

    assert collect_sorted(run_step(spark, compute)) == [0, 1]
    assert (
        outer_broadcast._jbroadcast.isValid(),
        step_resources["shared"]._jbroadcast.isValid(),
    ) == (True, False)
    assert not any(
        files.exists(spark, path) for path in step_resources["table"].inputFiles()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, {}, "a question")
    )
    assert collect_sorted(encoded_df, "token_ids") == []


def test_cli_writes_output(spark, tmp_path, clean):
    folder = write_tables(spark, tmp_path, clean, "a question")
    main(["tokens", "--input", folder, "--output", f"{folder}/tokens"])
    assert collect_sorted(spark.read.parquet(f"{folder}/tokens"), "doc_id") == [
        0,
        *clean,
    ]
