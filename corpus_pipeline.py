"""Convert raw documents to token IDs: identify the language, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from marketsift.llm import bpe, decontamination, language_id, simhash, substrings
from marketsift.llm.documents import unpack
from marketsift.llm.queries import read_table, token_digests
from marketsift.llm.tasks import release_driver_memory, run_step
from marketsift.session import get_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has language confidence below 0.5.

    The model is trained on rows with a ``lang`` label and scores all rows using only their text.
    """
    model = language_id.fit_language_id_model(docs)
    release_driver_memory(spark)
    return language_id.filter_by_language_confidence(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest ID per near-duplicate cluster.

    Null texts and texts with no words form one cluster. Null IDs sort last.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and drop documents left empty.

    Other texts, including nulls, are unchanged. ``n_chars`` is recomputed if present.
    """
    deduplicated_df = substrings.drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null texts are kept, as are clean rows that share an ID (even null) with a contaminated row.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and round-trip digest columns. Null text produces no tokens.

    Existing columns with the same names are overwritten; all other columns are preserved.
    """
    encoded_df = bpe.round_trip(
        docs.select("text", struct("*").alias("row")), bpe.load_tokenizer()
    )
    return unpack(encoded_df, token_ids=col("token_ids"), **token_digests())


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the input ``documents`` table, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded documents"
    )
    options = parser.parse_args()
    run(get_session(), options.input).write.parquet(options.output)
