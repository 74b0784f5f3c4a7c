"""Plain Parquet tables with crash-safe writes.

New rows are first written to a staging folder, so a failure while computing them leaves the table
untouched. Spark then publishes the staged data by overwriting the table or some of its partitions.
If publishing is interrupted, readers use the staged data and the next write completes the publish.
Each table supports one writer at a time.
"""

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, lit, struct

from marketsift.errors import MarketSiftError
from marketsift.sources import files
from marketsift.sources.datasets import Dataset
from marketsift.sources.partitions import PERIOD_STARTS, Partitioning
from marketsift.sources.scratch import materialize

# Marker files for a fully staged write: pending full overwrite, pending partition overwrite, and
# published.
_WHOLE = "_REPLACES_ALL"
_SOME = "_REPLACES_SOME"
_DONE = "_DONE"


@dataclass(frozen=True)
class Table(Dataset):
    """A dataset that is overwritten in full or, if it has a ``partitioning``, by partition."""

    partitioning: Partitioning | None = None

    def read(self) -> DataFrame:
        """Read all rows. The result is empty before the first write."""
        root, *overlay = self._roots()
        if overlay:
            return self.read_partitions(self.partitions())
        return files.read_or_empty(self.spark, root, self.schema).select(self.columns)

    def is_partitioned(self) -> bool:
        """Return whether the table has a partitioning and its stored data follows it."""
        spec = self.partitioning
        return spec is not None and all(
            spec.fits(self.spark, root) for root in self._roots()
        )

    def partitions(self) -> dict[str, str]:
        """Map each stored partition value to the folder containing its current data."""
        if not self.is_partitioned():
            raise MarketSiftError(f"{self.path} was written with other partitions")
        folders_per_root = (
            self.partitioning.folders(self.spark, root) for root in self._roots()
        )
        return {
            value: path
            for folders in folders_per_root
            for value, path in folders.items()
        }

    def versions(self) -> dict[str, str]:
        """Return a hash of each partition's file names, which changes whenever it is written."""
        return {
            value: hashlib.sha256(
                str(sorted(files.list_visible_entries(self.spark, path))).encode()
            ).hexdigest()
            for value, path in self.partitions().items()
        }

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the given partitions without scanning any other files."""
        paths_by_value = self.partitions()
        folders = [
            paths_by_value[value]
            for value in sorted(paths_by_value.keys() & set(values))
        ]
        if not folders:
            return files.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_periods(
        self, start_date: dt.date | None, end_date: dt.date | None = None
    ) -> DataFrame:
        """Read the partitions that overlap a date range. Requires partitioning by period."""
        period_start = PERIOD_STARTS[self.partitioning.name](start_date or dt.date.min)
        bounds = str(period_start), str(end_date or dt.date.max)
        return self.read_partitions(
            v for v in self.partitions() if bounds[0] <= v <= bounds[1]
        )

    def overwrite(self, df: DataFrame, partitions: Iterable[str] | None = None) -> None:
        """Overwrite the whole table, or only ``partitions``, which must cover all of ``df``."""
        self._finish_writes()
        df = self._laid_out(df)
        if not files.list_visible_entries(self.spark, self.path):
            self._write_whole(df)
            return

        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        marker_path = f"{staging_path}/{_WHOLE if partitions is None else _SOME}"
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_path)
        try:
            df.write.parquet(staging_path, partitionBy=self._partition_column)
            for value in partitions or ():
                files.make_folder(
                    self.spark, f"{staging_path}/{self._partition_column}={value}"
                )
            files.touch(self.spark, marker_path)
            self._publish(marker_path)
        finally:
            if not files.exists(self.spark, marker_path):
                fs.delete(hadoop_path, True)

    @property
    def _partition_column(self) -> str | None:
        return self.partitioning and self.partitioning.name

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, and cluster it unless it has the partition column."""
        if self._partition_column in df.columns:
            return self.conform(df, self._partition_column)
        df = self.conform(df)
        return self.partitioning.clustered(df) if self.partitioning else df

    def _finish_writes(self) -> None:
        for marker_path in self._open_marks():
            self._publish(marker_path)

    def _open_marks(self) -> list[str]:
        return files.glob(self.spark, self._staging, f"*/{{{_WHOLE},{_SOME}}}")

    def _roots(self) -> list[str]:
        """Return the folders with current data. Later folders' partitions override earlier ones."""
        for marker_path in self._open_marks():
            staging_path, _, marker_name = marker_path.rpartition("/")
            return (
                [staging_path] if marker_name == _WHOLE else [self.path, staging_path]
            )
        return [self.path]

    def _publish(self, marker_path: str) -> None:
        staging_path, _, marker_name = marker_path.rpartition("/")
        partition_ddl = (
            f", {self._partition_column} string" if self.partitioning else ""
        )
        staged_df = self.spark.read.schema(self.schema + partition_ddl).parquet(
            staging_path
        )
        if marker_name == _WHOLE:
            self._write_whole(staged_df)
        else:
            folders = self.partitioning.folders(self.spark, staging_path).items()
            emptied = [
                value
                for value, path in folders
                if not files.list_visible_entries(self.spark, path)
            ]
            self._write_some(staged_df, emptied)
        files.rename(self.spark, marker_path, f"{staging_path}/{_DONE}")

    def _write_whole(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path, mode="overwrite", partitionBy=self._partition_column)

    def _write_some(self, df: DataFrame, emptied: list[str]) -> None:
        self.partitioning.overwrite(df, self.path, emptied)


@dataclass(frozen=True, kw_only=True)
class CatalogTable(Table):
    """A table that is also registered in the catalog as ``name``.

    If ``n_buckets`` is set, it is bucketed by symbol instead of partitioned. This adds one shuffle
    at write time but avoids one in every downstream join and per-symbol computation.
    """

    name: str
    n_buckets: int | None = None

    def read(self) -> DataFrame:
        """Read all rows, via the catalog if bucketed, since only it has the bucketing metadata."""
        if (
            self.n_buckets
            and self.spark.catalog.tableExists(self.name)
            and not self._open_marks()
        ):
            return self.spark.table(self.name).select(self.columns)
        return super().read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.overwrite(df)
        return self.read()

    def _write_whole(self, df: DataFrame) -> None:
        if self.n_buckets:
            bucket_aligned_df = df.repartition(self.n_buckets, "symbol")
            writer = bucket_aligned_df.write.bucketBy(self.n_buckets, "symbol").sortBy(
                "symbol"
            )
        else:
            writer = df.write.option("partitionOverwriteMode", "static")
        writer.saveAsTable(
            self.name,
            "parquet",
            "overwrite",
            partitionBy=self._partition_column,
            path=self.path,
        )

    def _write_some(self, df: DataFrame, emptied: list[str]) -> None:
        super()._write_some(df, emptied)
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.recoverPartitions(self.name)


@dataclass(frozen=True, kw_only=True)
class UpsertTable(Table):
    """A table that supports row-level changes. Its partitioning must be derived from ``key``.

    Each change reads and rewrites only the affected partitions.
    """

    key: tuple[str, ...]

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        if self.partitions():
            self._apply(df.select(*self.columns, lit(False).alias("removed")))
        else:
            self.overwrite(df)

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, applying only the differences.

        Keys must not be null.
        """
        if not self.partitions():
            self.overwrite(new_df)
            return
        target_df = old_df.select(*self.key, struct(*self.columns).alias("old"))
        source_df = self.conform(new_df).withColumn("removed", lit(False))
        joined_df = source_df.join(target_df, list(self.key), "full").fillna(
            {"removed": True}
        )
        is_changed = col("removed") | ~equal_null("old", struct(*self.columns))
        self._apply(joined_df.where(is_changed).select(*self.columns, "removed"))

    def _apply(self, changes_df: DataFrame) -> None:
        changes_df = materialize(changes_df)
        affected_partitions = self.partitioning.values_in(changes_df)
        if not affected_partitions:
            return
        join_condition = [
            equal_null(f"stored.{name}", f"change.{name}") for name in self.key
        ]
        stored_df = self.read_partitions(affected_partitions).alias("stored")
        unchanged_df = stored_df.join(
            changes_df.alias("change"), join_condition, "left_anti"
        )
        self.overwrite(
            unchanged_df.union(changes_df.where(~col("removed")).drop("removed")),
            affected_partitions,
        )
