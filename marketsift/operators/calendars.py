"""Trading calendar and snapshot date helpers.

A calendar has one row per day regardless of the number of symbols, so it is small enough to sort
in an unpartitioned window, collect into an array and broadcast.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
)

from marketsift.functions import literal_array


def trading_days(prices: DataFrame) -> DataFrame:
    """Return each date in the daily prices with ``n_symbols`` and ``recency_rank`` (1 is latest)."""
    days = prices.groupBy("date").agg(count("*").alias("n_symbols"))
    return days.withColumn(
        "recency_rank", row_number().over(Window.orderBy(desc("date")))
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> list[dt.date]:
    """Collect a column's distinct dates to the driver in ascending order."""
    return (
        df.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)))
        .first()[0]
    )


def with_day_index(df: DataFrame, date_col: str, days: list[dt.date]) -> DataFrame:
    """Filter to rows whose date is in ``days`` and add ``day_no``, the date's index in that list."""
    calendar = df.sparkSession.tvf.posexplode(literal_array(days, "date")).toDF(
        "day_no", date_col
    )
    return df.join(broadcast(calendar), date_col)


def latest_ingestion_date(snapshots: DataFrame) -> Column:
    """Return the latest ``ingestion_date`` as a scalar subquery, which allows partition pruning."""
    return snapshots.agg(F.max("ingestion_date")).scalar()


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Filter to rows with the latest ``ingestion_date``."""
    return snapshots.where(col("ingestion_date") == latest_ingestion_date(snapshots))


def earlier_snapshots(snapshots: DataFrame) -> DataFrame:
    """Filter to rows ingested before the latest ``ingestion_date``."""
    return snapshots.where(col("ingestion_date") < latest_ingestion_date(snapshots))


def join_next_bar(
    events: DataFrame, date_col: str, signals: DataFrame, max_wait_days: int
) -> DataFrame:
    """Left-join each event to its symbol's first signal row on or after ``date_col``.

    This is a forward as-of join with a tolerance of ``max_wait_days``. Each signal row is exploded
    to the dates for which it is the next row, usually just its own, which makes this an equi-join
    with at most one match per event.
    """
    previous_date = lag("run_date").over(
        Window.partitionBy("symbol").orderBy("run_date")
    )
    start_date = greatest(
        date_add(previous_date, 1), date_sub("run_date", max_wait_days)
    )
    signals_by_date = (
        signals.withColumn("_wait", datediff("run_date", start_date))
        .withColumn("_wait", explode(sequence(lit(0), "_wait")))
        .withColumn(date_col, date_sub("run_date", "_wait"))
        .drop("_wait")
    )
    return events.join(signals_by_date, ["symbol", date_col], "left")
