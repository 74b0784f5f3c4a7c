"""Scratch space on shared storage that survives executor loss.

Each application gets its own folder under ``spark.checkpoint.dir``. The application folder is
deleted when the process exits.
"""

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from marketsift.errors import MarketSiftError
from marketsift.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_checkpoint_folder(sc: SparkContext) -> str:
    """Return the checkpoint folder, falling back to the system temp folder in local mode only."""
    checkpoint_folder = (
        sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if sc.master.partition("[")[0] != "local":
        raise MarketSiftError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = _create_application_folder(spark)
    return _application_folders[app_id]


def _create_application_folder(spark: SparkSession) -> str:
    folder = (
        f"{get_checkpoint_folder(spark.sparkContext)}/marketsift-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)

    @atexit.register
    def delete_application_folder() -> None:
        with contextlib.suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)

    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch space."""
    parent = _scoped_scratch_folder.get() or _get_application_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not leak storage."""
    folder = new_scratch_path(spark, "block")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise shuffle files accumulate on executor disks until garbage collection triggers cleanup.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with short_lived_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Parquet also allows column pruning and
    gives the planner accurate size statistics for choosing join strategies.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this suits data with few, large rows.
    """
    spark = rows.sparkSession
    table_name = f"marketsift_scratch_{uuid.uuid4().hex}"
    limit_confs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = rows.write.bucketBy(
        min(int(spark.conf.get(conf)) for conf in limit_confs), key
    )
    with short_lived_shuffles(spark):
        writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "table"))
    # Bucketing metadata is stored only in the catalog, but a resolved DataFrame retains it, so the
    # catalog entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "table")
    with short_lived_scratch(spark):
        return _write_and_reload(compute(), path)
