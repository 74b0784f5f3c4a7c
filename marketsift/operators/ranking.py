"""Deduplication, ranking and row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from marketsift.functions import ColumnOrName
from marketsift.sources.scratch import materialize


def latest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` values for each key; nulls sort lowest.

    With map-side aggregation, a key with many versions shuffles only one row per task.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *precedence)]
    sort_key = struct(*precedence)
    latest = (
        max_by(struct(*precedence, *value_cols), sort_key)
        if value_cols
        else F.max(sort_key)
    )
    deduplicated = rows.groupBy(*key).agg(latest.alias("_latest"))
    return deduplicated.select(*key, "_latest.*").select(*rows.columns)


def select_upserts(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the rows with a new key or a higher ``precedence`` than the existing row.

    The ``replaced`` struct holds the existing row's ``precedence`` columns, or null for a new key.
    """
    sort_key = struct(*precedence)
    joined = rows.join(
        existing.select(*key, sort_key.alias("replaced")), list(key), "left"
    )
    return joined.where(isnull("replaced") | (sort_key > col("replaced")))


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= top_n)


def with_group_position(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window would sort each group in a single task. Instead, the rows are range-partitioned and
    each partition's offset is computed from per-partition row counts. Group columns must not be
    null, and ``order_cols`` should end in a unique column so ties can be split across partitions.
    The input is scanned twice, the first time to sample the range boundaries.
    """
    sort_key = [*group_cols, *order_cols]
    partitioned = materialize(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("n_rows"), F.max("_serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*group_cols)
    last_position = F.sum("n_rows").over(group_window.orderBy("_slice"))
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (last_position - col("last_serial")).alias("_offset"),
        F.sum("n_rows").over(group_window).alias("group_size"),
    )
    # Date groups have bounded cardinality, so their offsets are safe to broadcast. For other
    # groups, materializing the offsets gives Spark accurate size statistics.
    is_grouped_by_date = all(
        dtype == "date" for name, dtype in rows.dtypes if name in group_cols
    )
    return (
        partitioned.join(
            broadcast(offsets) if is_grouped_by_date else materialize(offsets),
            [*group_cols, "_slice"],
        )
        .withColumn("position", col("_serial") + col("_offset"))
        .select(*rows.columns, "position", "group_size")
    )


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values as ``output_col``.

    Even-sized groups average the two middle values. Spark's built-in exact median buffers a whole
    group in one task, so this ranks values across range partitions, breaking ties by ``symbol``.
    """
    values = rows.where(isnotnull(value_col)).select(*group_cols, value_col, "symbol")
    midpoint_distance = F.abs(2 * col("position") - col("group_size") - 1)
    middle_rows = with_group_position(values, group_cols, [value_col, "symbol"]).where(
        midpoint_distance <= 1
    )
    return middle_rows.groupBy(*group_cols).agg(avg(value_col).alias(output_col))
