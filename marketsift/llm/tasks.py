"""Helpers for broadcasting models, running kernels as Arrow UDFs and aggregating partial sums."""

import contextlib
import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import ContextVar
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor

from marketsift.functions import ColumnOrName, as_column
from marketsift.llm.kernels.arrays import SLICE_BYTES, iter_text_slices, release_memory
from marketsift.llm.kernels.sums import BLOCKS_SCHEMA, add_blocks, read_blocks
from marketsift.sources.scratch import materialize_with_cleanup, short_lived_shuffles

MEBIBYTE = 1024**2

_PARTS_PER_SUBTOTAL = 512

_step_broadcasts: ContextVar[list[Broadcast]] = ContextVar("step_broadcasts")


class _PickledValue:
    """A pickle with zero-copy, out-of-band array buffers that unpickles to the original value."""

    def __init__(self, value: object):
        self._arrays = []
        self._rest = cloudpickle.dumps(
            value, protocol=5, buffer_callback=self._arrays.append
        )

    def __reduce__(self) -> tuple:
        return partial(pickle.loads, buffers=self._arrays), (self._rest,)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its kernel classes, which executors may lack."""
    broadcast = spark.sparkContext.broadcast(_PickledValue(value))
    _step_broadcasts.get([]).append(broadcast)
    return broadcast


def run_step(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize one step of a long job, then free its scratch tables, broadcasts and memory."""
    token = _step_broadcasts.set([])
    try:
        return materialize_with_cleanup(spark, compute)
    finally:
        for broadcast in _step_broadcasts.get():
            broadcast.destroy()
        _step_broadcasts.reset(token)
        release_driver_memory(spark)


def release_driver_memory(spark: SparkSession) -> None:
    """Release unused memory from the driver's Python and JVM processes.

    The JVM shrinks its heap only during a full GC, and retains native memory used for JIT
    compilation until it is explicitly trimmed. Trimming is skipped if the JVM does not support it.
    """
    gc.collect()
    release_memory()
    jvm = spark._jvm
    jvm.System.gc()

    def to_java_array(element_type: object, items: Sequence) -> object:
        result = spark.sparkContext._gateway.new_array(element_type, len(items))
        result[:] = items
        return result

    # The MBean server's implementation class is inaccessible, so call it through its interface.
    class_names = ("javax.management.ObjectName", "java.lang.String")
    class_names += ("[Ljava.lang.Object;", "[Ljava.lang.String;")
    signature = to_java_array(
        jvm.Class, [jvm.Class.forName(name) for name in class_names]
    )
    invoke = jvm.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", signature
    )
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with contextlib.suppress(Py4JJavaError):
        invoke.invoke(
            server,
            to_java_array(jvm.Object, [mbean_name, "systemTrimNativeHeap", None, None]),
        )


def apply_batch_udf(
    column: Column, kernel: Callable[[pa.Array], Iterable[pa.Array]], return_type: str
) -> Column:
    """Apply a kernel to a column as an Arrow UDF. The kernel may yield several arrays per batch.

    Chained calls are evaluated in the same Python worker.
    """

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from kernel(batch)
            del batch
            release_memory()

    return process_batches(column)


def apply_text_udf(
    text: ColumnOrName,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a text column in small batches, without splitting individual texts."""
    return apply_batch_udf(
        as_column(text).cast("string"),
        lambda texts: (
            kernel(texts[row_slice])
            for row_slice in iter_text_slices(texts, slice_bytes)
        ),
        return_type,
    )


def collect_block_sums(
    blocks: DataFrame, finalize: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> pa.Table:
    """Sum array blocks across tasks, apply ``finalize`` to each total and collect the results.

    Aggregation runs in two stages so that no task has to read a block from every partition.
    """
    with short_lived_shuffles(blocks.sparkSession):
        # Shuffle cleanup is determined when a DataFrame is defined, not when it is collected.
        return (
            blocks.repartition("start", floor(col("part") / _PARTS_PER_SUBTOTAL))
            .mapInArrow(
                lambda batches: add_blocks(batches, np.float32, np.asarray),
                BLOCKS_SCHEMA,
            )
            .repartition("start")
            .mapInArrow(
                lambda batches: add_blocks(batches, np.float64, finalize), BLOCKS_SCHEMA
            )
            .toArrow()
        )


def sum_partial_arrays(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the blocks of per-task arrays into a single array of the given shape on the driver."""
    result = np.zeros(shape)
    for start, values in read_blocks(collect_block_sums(blocks), np.float64):
        result.ravel()[start : start + len(values)] = values
    return result
