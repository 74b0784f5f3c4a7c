"""Helpers for identifying documents, even when their integer ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

KEY = ["doc", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the composite key columns: document id and text hash. Null ids sort last."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(col("text").cast("string")).alias("digest"),
    ]


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Select the key and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def unpack(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same names."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return df.select(row.alias("row")).select("row.*")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``, based only on the CRC32 of its id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
