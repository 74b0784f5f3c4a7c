"""Partitioning schemes and dynamic partition overwrite."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, trunc, xxhash64

from marketsift.functions import ColumnOrName, as_column
from marketsift.sources import files

# Maps each supported period to a function that truncates a date to the start of that period.
PERIOD_STARTS = {
    "day": lambda day: day,
    "week": lambda day: day - dt.timedelta(days=day.weekday()),
    "month": lambda day: day.replace(day=1),
    "year": lambda day: day.replace(month=1, day=1),
}


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitioning. The calendar or a setting bounds cardinality."""

    name: str
    value: Column

    def clustered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to minimize the tasks per partition."""
        return df.withColumn(self.name, self.value).hint("rebalance", self.name)

    def values_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of a DataFrame."""
        return set(df.agg(collect_set(self.value)).first()[0])

    def folders(self, spark: SparkSession, root: str) -> dict[str, str]:
        """Map each partition value stored under ``root`` to its path."""
        return {
            path.rpartition("=")[2]: path
            for path in files.glob(spark, root, f"{self.name}=*")
        }

    def fits(self, spark: SparkSession, root: str) -> bool:
        """Return whether every visible entry under ``root`` follows this partitioning."""
        return len(files.list_visible_entries(spark, root)) == len(
            self.folders(spark, root)
        )

    def overwrite(self, df: DataFrame, root: str, emptied: Iterable[str]) -> None:
        """Overwrite the partitions present in ``df`` and truncate those listed in ``emptied``.

        ``df`` must include the partition column.
        """
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(root, mode="overwrite", partitionBy=self.name)
        for value in emptied:
            if files.exists(df.sparkSession, folder := f"{root}/{self.name}={value}"):
                df.drop(self.name).limit(0).write.parquet(folder, mode="overwrite")


def by_period(date_col: ColumnOrName, period: str) -> Partitioning:
    """Partition by day, week, month or year, using the period's start date as the value."""
    period_start = as_column(date_col) if period == "day" else trunc(date_col, period)
    return Partitioning(period, period_start.cast("string"))


def by_hash(n_buckets: int, *columns: str) -> Partitioning:
    """Hash rows into a fixed number of partitions, for tables without a date column."""
    return Partitioning(
        f"of_{n_buckets}", pmod(xxhash64(*columns), n_buckets).cast("string")
    )
