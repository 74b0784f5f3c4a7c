"""Parquet datasets with an explicit schema, including daily snapshot datasets."""

import datetime as dt
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from marketsift.errors import NoDataError
from marketsift.sources import files
from marketsift.sources.partitions import Partitioning

_PARTITION_FILE_PATTERN = re.compile(r".*/ingestion_date=([\d-]+)/(.+)")


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise ``NoDataError`` if ``df`` is empty, to avoid overwriting a table with no data."""
    if df.isEmpty():
        raise NoDataError(message)


@dataclass(frozen=True)
class Dataset:
    """A Parquet directory with an explicit schema."""

    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self._fields.names

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written."""
        return files.read_or_empty(self.spark, self.path, self.schema)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast columns to match the schema, passing ``extra_cols`` through unchanged."""
        return df.select(
            *(col(f.name).cast(f.dataType) for f in self._fields), *extra_cols
        )


class SnapshotDataset(Dataset):
    """A dataset partitioned by ``ingestion_date``. Streaming writes may add subpartitions."""

    def days(self) -> list[dt.date]:
        """List partition dates, oldest first, using only directory names."""
        paths = files.glob(self.spark, self.path, "ingestion_date=????-??-??")
        return [dt.date.fromisoformat(path.rpartition("=")[2]) for path in paths]

    def folder(self, day: dt.date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/ingestion_date={day}"

    def versions(self) -> dict[dt.date, str]:
        """Return a hash of each partition's file names, which changes on every write to it."""
        digests = defaultdict(hashlib.sha256)
        for path in sorted(self.read().inputFiles()):
            day, file_name = _PARTITION_FILE_PATTERN.fullmatch(path).groups()
            digests[dt.date.fromisoformat(day)].update(file_name.encode())
        return {day: digest.hexdigest() for day, digest in digests.items()}

    def read(self) -> DataFrame:
        """Read all partitions, or return an empty DataFrame if nothing has been written."""
        return self.read_days(self.days())

    def read_days(self, days: Iterable[dt.date]) -> DataFrame:
        """Read only the partitions for the given days."""
        subdirs = files.glob(self.spark, self.path, "ingestion_date=????-??-??/*=*")
        subpartition_cols = {
            m[1]: m[2].partition("=")[0]
            for m in map(_PARTITION_FILE_PATTERN.fullmatch, subdirs)
        }
        # All directories in a single scan must have the same partition columns.
        paths_by_layout = defaultdict(list)
        for day in sorted(set(days) & set(self.days())):
            paths_by_layout[subpartition_cols.get(str(day))].append(self.folder(day))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        scans = [
            reader.parquet(*paths).select(self.columns)
            for paths in paths_by_layout.values()
        ]
        return reduce(
            DataFrame.union, scans or [files.create_empty_df(self.spark, self.schema)]
        )

    def read_newest(self) -> DataFrame:
        """Read the latest snapshot, or raise ``NoDataError`` if there is none."""
        days = self.days()
        if not days:
            raise NoDataError(f"there is no snapshot in {self.path}")
        return self.read_days(days[-1:])

    def write(self, df: DataFrame, emptied: Iterable[dt.date] = ()) -> None:
        """Overwrite the partitions in ``df``, truncate those in ``emptied`` and keep the rest."""
        by_day = Partitioning("ingestion_date", col("ingestion_date"))
        by_day.overwrite(
            by_day.clustered(self.conform(df)), self.path, map(str, emptied)
        )

    def replace_days(self, df: DataFrame, days: Iterable[dt.date]) -> None:
        """Like ``write``, but truncate existing partitions in ``days`` with no rows in ``df``."""
        days_to_truncate = set(days) & set(self.days())
        if days_to_truncate:
            days_to_truncate -= set(df.agg(collect_set("ingestion_date")).first()[0])
        self.write(df, days_to_truncate)
