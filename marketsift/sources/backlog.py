"""Tracking of a job's unprocessed snapshots, regardless of date or arrival order."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, map_from_arrays

from marketsift.functions import literal_array
from marketsift.sources.datasets import SnapshotDataset
from marketsift.sources.partitions import by_period
from marketsift.sources.scratch import materialize


class Backlog:
    """The ``days`` whose snapshot is new or changed since a job last committed to its ledger.

    The ledger stores each processed snapshot's version and affected range: the earliest date and
    the periods per symbol. As a result, ``reach`` also covers rows that a rerun deleted from a day
    in ``rerun_days``. Affected ranges are persisted on initialisation, so a job that fails midway
    recovers its pending work even if the snapshot has since been overwritten again.
    """

    def __init__(
        self,
        snapshots: SnapshotDataset,
        ledger: SnapshotDataset,
        date_col: str,
        period: str,
    ):
        self._ledger = ledger
        self._versions = snapshots.versions()
        committed = dict(
            ledger.read().select("ingestion_date", "version").distinct().collect()
        )
        self.days: list[dt.date] = sorted(
            day
            for day in self._versions.keys() | committed.keys()
            if self._versions.get(day, "gone") != committed.get(day)
        )
        self.rerun_days = [day for day in self.days if day in committed]
        self.rows = snapshots.read_days(self.days)
        self._arrived = self.reach = ledger.read_days([])
        if not self.days:
            return
        self._arrived = materialize(
            self.rows.groupBy("symbol", "ingestion_date").agg(
                F.min(date_col).alias("first_date"),
                collect_set(by_period(date_col, period).value).alias("periods"),
            )
        )
        pending_df = (
            ledger.read_days(self.rerun_days).drop("version").unionByName(self._arrived)
        )
        ledger.write(pending_df.withColumn("version", lit(None)))
        self.reach = ledger.read_days(self.days)

    def periods(self) -> list[str]:
        """Collect the periods affected by the backlog, oldest first."""
        periods_df = self.reach.select(explode("periods")).distinct()
        return sorted(period for (period,) in periods_df.collect())

    def settle(self) -> None:
        """Mark the snapshots as processed by committing the versions captured on initialisation."""
        if self.days:
            days = self._versions.keys()
            versions = self._versions.values()
            version_map = map_from_arrays(
                literal_array(days, "date"), literal_array(versions, "string")
            )
            processed_df = self._arrived.withColumn(
                "version", version_map[col("ingestion_date")]
            )
            self._ledger.replace_days(processed_df, self.days)
