"""Helpers for starting streaming queries with durable checkpoints and disk-backed state."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs
from marketsift.sources.journals import Journal
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import short_lived_scratch

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _stream_options(spark: SparkSession, n_partitions: int | None) -> Iterator[None]:
    """Temporarily set the session options that a streaming query copies when it starts.

    State is stored in RocksDB unless the session configures otherwise. Adaptive query execution
    cannot repartition state, so local mode defaults to one partition per core. Clusters get no such
    default because their core count can change.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    if spark.sparkContext.master.partition("[")[0] == "local":
        defaults[_SHUFFLE_PARTITIONS_KEY] = spark.sparkContext.defaultParallelism
    original_conf = {
        option: spark.conf.get(option, None)
        for option in (*defaults, _SHUFFLE_PARTITIONS_KEY)
    }
    overrides = {
        option: value
        for option, value in defaults.items()
        if original_conf[option] is None
    }
    if n_partitions:
        overrides[_SHUFFLE_PARTITIONS_KEY] = n_partitions
    for option, value in overrides.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option in overrides:
            if original_conf[option] is None:
                spark.conf.unset(option)
            else:
                spark.conf.set(option, original_conf[option])


@dataclass(frozen=True)
class StreamContext:
    """The inputs, output lake, settings and trigger shared by streaming queries.

    If ``every`` is set to a trigger interval such as "1 minute", queries keep running. Otherwise
    they process the available files and stop.
    """

    inputs: Inputs
    lake: Lake
    settings: Settings = DEFAULTS
    every: str | None = None

    def update(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Pass each batch of new or updated rows to ``process_batch``, which must be idempotent."""

        def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch(self.lake.spark):
                process_batch(batch_df)

        return self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(apply_batch)
        )

    def record(
        self,
        name: str,
        stream_df: DataFrame,
        journal: Journal,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Apply ``transform`` to each batch and append the result to a journal exactly once.

        The append commits the batch. Any other writes made by ``transform`` must be idempotent.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at 0 with a new checkpoint, so the query ID keeps names unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if journal.last_batch() != (batch_name := f"{query_id}.{batch_id}"):
                with short_lived_scratch(self.lake.spark):
                    journal.append(transform(batch_df), batch_name)

        return self._start(name, stream_df.writeStream.foreachBatch(append_batch))

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append each batch exactly once to the lake's Parquet folder ``live/<name>``."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.lake.path(f"live/{name}")
        )
        return self._start(name, writer)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = self.lake.path(f"checkpoints/{name}")
        with _stream_options(self.lake.spark, self.settings.stream_partitions):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )
