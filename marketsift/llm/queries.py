"""Queries that run the operators on an input folder with their default parameters.

Each query covers every row of its table. Long outputs are reduced to digests so that runs are cheap
to compare. Queries that train a model flag the rows held out from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from marketsift.llm import (
    bpe,
    chats,
    collocations,
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    lexical_search,
    neighbours,
    quality,
    simhash,
    substrings,
    toxicity,
)
from marketsift.llm.documents import is_held_out
from marketsift.llm.examples import labelled_texts
from marketsift.llm.reply_trees import as_reply_chains

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
QUERY_EVERY = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("bigint")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as one training text with a loss mask."""
    return chats.format_chats(
        as_reply_chains(read_table(spark, folder, "conversations"))
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text used for loss."""
    parsed = chats.parse_formatted_chats(chats.format_chats(as_reply_chains(turns)))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256(col("loss_text")).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(4, 2)
    model = language_id.fit_language_id_model(docs.where(~held_out))
    return language_id.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _load_labelled_examples(spark: SparkSession, folder: str, label: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").where(~is_held_out(5, 0))
    return labelled_texts(read_table(spark, folder, "documents"), labels, label)


def _threshold_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(5, 0).alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels and score every document."""
    model = quality.fit_quality(_load_labelled_examples(spark, folder, "quality"))
    scored = quality.score_quality(read_table(spark, folder, "documents"), model)
    return _threshold_predictions(scored, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity classifier on four fifths of the labels and score every document."""
    model = toxicity.fit_toxicity(_load_labelled_examples(spark, folder, "toxic"))
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), model)
    return _threshold_predictions(scored, MIN_TOXICITY)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, count the removed words and hash the rest."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(regexp_replace(kept_text, r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(item_ids).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_EVERY == 0)
    )


def token_digests() -> dict[str, Column]:
    """Return the columns that summarize a tokenizer round trip."""
    return {
        "n_tokens": _array_size("token_ids"),
        "ids_sha256": _sha256(array_join(col("token_ids").cast("array<string>"), ",")),
        "decoded_sha256": _sha256(col("decoded")),
    }


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with the default tokenizer, and hash both results."""
    encoded = bpe.round_trip(
        read_table(spark, folder, "documents"), bpe.load_tokenizer()
    )
    return encoded.withColumns(token_digests()).select("doc_id", *token_digests())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the language model on six sevenths of the documents and score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(7, 2)
    model, scores = language_model.fit_and_score(docs, held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 frequent phrases per language, ranked by association score."""
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    phrases = collocations.top_collocations(read_table(spark, folder, "documents"))
    return phrases.withColumnsRenamed(short_names).select(
        "lang", "rank", "phrase", *short_names.values(), "score"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    config = exact_dedup.ExactDedupConfig(fold_case=True, keep_largest_id=True)
    groups = exact_dedup.exact_duplicate_groups(
        read_table(spark, folder, "documents"), config
    )
    return groups.withColumn("text_sha256", lower(F.hex("sha"))).drop("sha")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item by BM25 score."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))
