"""Small test corpora. All words, languages and toxic terms are synthetic."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two\tWORDS",
    "  ÄÖÜ İß ΣΑΣ no break   😀😀  ",
    "nul\x00byte \x1c\x85 end",
    "12 345 !!!",
    "w" * 5_000,
]

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "doc",
    "digest",
    "row",
    "words",
    "spans",
    "score",
    "fingerprint",
    "group",
    "label",
    "count",
    "n_words",
    "window",
    "shard",
    "_salt",
    "rank",
    "cell",
    "radius",
    "node",
    "position",
    "a.b",
)

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "mi", "no", "ra"],
    "sch": ["sch", "berg", "ung", "öl", "zw", "eck", "pf", "ü"],
    "zh": ["жи", "ло", "ва", "ду", "ры", "не", "ст", "я"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with three partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit("own").alias(name)
            for name in CLASHING_COLUMNS
            if name not in rows.columns
        ),
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
