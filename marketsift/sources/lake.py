"""Dataset definitions and storage locations for the data lake."""

import atexit
import contextlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marketsift.errors import InvalidSettingsError
from marketsift.functions import ColumnOrName
from marketsift.sources import files, schemas
from marketsift.sources.backlog import Backlog
from marketsift.sources.datasets import Dataset, SnapshotDataset
from marketsift.sources.journals import Journal, keep_all
from marketsift.sources.partitions import (
    PERIOD_STARTS,
    Partitioning,
    by_hash,
    by_period,
)
from marketsift.sources.scratch import new_scratch_path
from marketsift.sources.tables import CatalogTable, Table, UpsertTable


@dataclass(frozen=True)
class Lake:
    """The datasets under one ``root`` folder.

    Catalog tables are registered in ``database``, which must not be shared with another lake.
    If ``n_buckets`` is set, the universe and price tables are bucketed identically by symbol.

    Updates rewrite whole partitions, so keep them to a few gigabytes at most. Dated tables have one
    partition per ``period``; the others have ``n_parts`` hash partitions. Neither setting can
    change once a table has been written.
    """

    spark: SparkSession
    root: str
    database: str = "default"
    n_buckets: int | None = None
    period: str = "month"
    n_parts: int = 8

    def __post_init__(self):
        if self.period not in PERIOD_STARTS:
            raise InvalidSettingsError(
                f"a period is one of: {', '.join(PERIOD_STARTS)}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch space, with its own database that is dropped on exit."""
        database = f"marketsift_scratch_{uuid.uuid4().hex}"
        location = new_scratch_path(spark, "database").replace("'", r"\'")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")

        @atexit.register
        def drop_scratch_database() -> None:
            with contextlib.suppress(Py4JError, PySparkException, ConnectionError):
                spark._jsparkSession.sql(f"DROP DATABASE {database} CASCADE")

        return cls(spark, new_scratch_path(spark, "lake"), database)

    @property
    def bronze_universe(self) -> SnapshotDataset:
        """Daily snapshots of the member list, as received from the vendor."""
        return SnapshotDataset(
            self.spark, self.path("bronze/universe"), schemas.BRONZE_UNIVERSE
        )

    @property
    def bronze_prices(self) -> SnapshotDataset:
        """Daily snapshots of the price bars, as received from the vendor."""
        return SnapshotDataset(
            self.spark, self.path("bronze/prices"), schemas.BRONZE_PRICES
        )

    @property
    def articles(self) -> Dataset:
        """Every fetched version of every article, partitioned by ``batch_no``."""
        return Dataset(self.spark, self.path("bronze/news"), schemas.BRONZE_NEWS)

    @property
    def rejected_pages(self) -> SnapshotDataset:
        """Quarantined member list pages that had no usable response."""
        return SnapshotDataset(
            self.spark, self.path("quarantine/universe"), schemas.REJECTED_PAGES
        )

    @property
    def rejected_prices(self) -> SnapshotDataset:
        """Quarantine records for missing, failed or malformed price responses."""
        return SnapshotDataset(
            self.spark, self.path("quarantine/prices"), schemas.REJECTED_PRICES
        )

    @property
    def silver_universe(self) -> CatalogTable:
        """One row per symbol."""
        return self._silver("universe", schemas.SILVER_UNIVERSE, self.n_buckets)

    @property
    def silver_prices(self) -> CatalogTable:
        """One bar per symbol and date."""
        partitioning = None if self.n_buckets else self.by_period("date")
        return self._silver(
            "price_daily", schemas.SILVER_PRICES, self.n_buckets, partitioning
        )

    @property
    def silver_news(self) -> CatalogTable:
        """One row per symbol and story."""
        return self._silver("news", schemas.SILVER_NEWS)

    @property
    def story_sketches(self) -> CatalogTable:
        """One distinct-count sketch of stories per sector and day."""
        return self._silver("story_sketches", schemas.STORY_SKETCHES)

    @property
    def bar_versions(self) -> CatalogTable:
        """One row per bar version, with its effective date range."""
        return self._silver("bar_versions", schemas.BAR_VERSIONS)

    @property
    def universe_history(self) -> CatalogTable:
        """One row per membership period."""
        return self._silver("universe_history", schemas.UNIVERSE_HISTORY)

    @property
    def merged_prices(self) -> UpsertTable:
        """The bars of ``silver_prices``, maintained incrementally by merging snapshots."""
        return self.upsert_table(
            "silver/price_merged",
            schemas.MERGED_PRICES,
            self.by_period("date"),
            "symbol",
            "date",
        )

    @property
    def signals(self) -> UpsertTable:
        """Signals per symbol and date."""
        return self.daily_table("gold/signals", schemas.SIGNALS)

    @property
    def screens(self) -> UpsertTable:
        """Screen results for each date."""
        return self.daily_table("gold/screens", schemas.SCREENS)

    @property
    def past_reports(self) -> UpsertTable:
        """The summary and bundle for each screen entry, using the news as of its run date."""
        return self.daily_table("gold/reports", schemas.REPORTS)

    @property
    def scored_symbols(self) -> Table:
        """The symbols that were active when the signals were last updated."""
        return Table(self.spark, self.path("ledgers/scored_symbols"), "symbol string")

    @property
    def bar_counts(self) -> Table:
        """Bar counts per symbol and period in ``silver_prices``."""
        schema = "symbol string, period string, n_bars bigint, version string"
        return Table(
            self.spark,
            self.path("ledgers/bar_counts"),
            schema,
            self.by_period("period"),
        )

    def price_backlog(self, job: str) -> Backlog:
        """Return a job's backlog of unprocessed price snapshots."""
        return Backlog(
            self.bronze_prices, self._ledger(job, "prices"), "date", self.period
        )

    def universe_backlog(self, job: str) -> Backlog:
        """Return a job's backlog of unprocessed universe snapshots."""
        ledger = self._ledger(job, "universe")
        return Backlog(self.bronze_universe, ledger, "ingestion_date", self.period)

    def path(self, folder: str) -> str:
        """Return the fully qualified path of a folder under the root."""
        return files.qualify_path(self.spark, f"{self.root}/{folder}")

    def by_period(self, date_col: ColumnOrName) -> Partitioning:
        """Return this lake's partitioning for tables with a date column."""
        return by_period(date_col, self.period)

    def by_hash(self, *columns: str) -> Partitioning:
        """Return this lake's hash partitioning for tables without a date column."""
        return by_hash(self.n_parts, *columns)

    def upsert_table(
        self, folder: str, schema: str, partitioning: Partitioning, *key: str
    ) -> UpsertTable:
        """Return a table under the root that supports row-level upserts on ``key``."""
        return UpsertTable(self.spark, self.path(folder), schema, partitioning, key=key)

    def daily_table(self, folder: str, schema: str) -> UpsertTable:
        """Return an upsert table keyed by ``symbol`` and ``run_date``."""
        return self.upsert_table(
            folder, schema, self.by_period("run_date"), "symbol", "run_date"
        )

    def journal(
        self,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = keep_all,
    ) -> Journal:
        """Return an append-only table under the root that merges its batches on read."""
        return Journal(self.spark, self.path(folder), schema, combine)

    def _ledger(self, job: str, dataset: str) -> SnapshotDataset:
        return SnapshotDataset(
            self.spark, self.path(f"ledgers/{job}/{dataset}"), schemas.LEDGER
        )

    def _silver(
        self,
        name: str,
        schema: str,
        n_buckets: int | None = None,
        partitioning: Partitioning | None = None,
    ) -> CatalogTable:
        path = self.path(f"silver/{name}")
        table = f"{self.database}.silver_{name}"
        return CatalogTable(
            self.spark, path, schema, partitioning, name=table, n_buckets=n_buckets
        )
