"""Daily snapshots written incrementally, in sub-partitions, as micro-batches arrive."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketsift.sources.datasets import SnapshotDataset
from marketsift.sources.partitions import Partitioning
from marketsift.sources.tables import Table


class SnapshotPieces(Table):
    """One day of a snapshot dataset, split into ``piece`` partitions by the ``home`` column."""

    @classmethod
    def of(
        cls, snapshots: SnapshotDataset, ingestion_date: dt.date
    ) -> "SnapshotPieces":
        """Return the table for one day's snapshot, which need not exist yet."""
        fields = [
            f
            for f in StructType.fromDDL(snapshots.schema)
            if f.name != "ingestion_date"
        ]
        schema = f"{StructType(fields).toDDL()}, home string"
        partitioning = Partitioning("piece", col("home"))
        return cls(
            snapshots.spark, snapshots.folder(ingestion_date), schema, partitioning
        )

    def take_over(self, mapping_df: DataFrame) -> None:
        """Migrate a snapshot written by another job to this partitioning.

        Symbols without a ``home`` in ``mapping_df`` are dropped.
        """
        self._finish_writes()
        if not self.is_partitioned():
            self.overwrite(
                self.read()
                .drop("home")
                .join(mapping_df.select("symbol", "home"), "symbol")
            )

    def add(self, df: DataFrame) -> None:
        """Write only the partitions present in ``df``, overwriting them if they already exist."""
        self._write_some(self._laid_out(df), emptied=[])

    def withdraw(self, symbols_df: DataFrame, partitions: Collection[str]) -> None:
        """Delete the given symbols from the given partitions by rewriting those partitions."""
        self.overwrite(
            self.read_partitions(partitions).join(symbols_df, "symbol", "left_anti"),
            partitions,
        )

    @property
    def _staging(self) -> str:
        dataset_path, _, ingestion_date = self.path.rpartition("/ingestion_date=")
        return f"{dataset_path}.staged/{ingestion_date}"
