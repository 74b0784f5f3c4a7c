"""Readers for the input folder: raw vendor responses, stored snapshots and archives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketsift.sources import files
from marketsift.sources.schemas import INPUT_TABLES

# Keep price splits small: each task sorts its rows to find the latest version of each bar, and the
# rows take over ten times their Parquet size in memory.
PRICE_SPLIT_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class Inputs:
    """An input folder that stores each table as ``<name>.parquet``, either a file or a folder.

    ``batch_bytes`` limits the bytes read per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 16 * 1024**3

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = self.path(table)
        schema = INPUT_TABLES[table]
        if table == "bronze_prices":
            return files.read_in_splits(self.spark, path, schema, PRICE_SPLIT_BYTES)
        return self.spark.read.schema(schema).parquet(path)

    def read_or_empty(self, table: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return files.read_or_empty(self.spark, self.path(table), INPUT_TABLES[table])

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream that picks up new files as they arrive."""
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file stream source only accepts folders and globs, so match the file with a glob.
            path = f"{files.escape_glob(self.folder)}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_TABLES[table])
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(path)
