"""Each symbol's recent returns as a centred unit vector, so that dot products are correlations."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
)

from marketsift.functions.linear import centred, l2_normalize
from marketsift.operators.calendars import with_day_index
from marketsift.sources.scratch import materialize

PROFILE_DAYS = 60
MIN_RETURNS = 30

# Clipping prevents a single stock split or bad print from dominating a symbol's profile.
MAX_MOVE = 0.2


def build_return_profiles(returns: DataFrame, trading_days: list[dt.date]) -> DataFrame:
    """Compute and materialize each symbol's ``profile`` over the most recent trading days.

    Missing returns are filled with 0. Symbols with too few returns or zero variance are excluded.
    """
    days = trading_days[-PROFILE_DAYS:]
    clipped = greatest(least("ret_1d", lit(MAX_MOVE)), lit(-MAX_MOVE))
    returns_by_symbol = (
        with_day_index(returns.dropna(), "run_date", days)
        .groupBy("symbol")
        .agg(map_from_entries(collect_list(struct("day_no", clipped))).alias("by_day"))
        .where(size("by_day") >= MIN_RETURNS)
    )
    vector = transform(
        array_repeat(lit(0.0), len(days)),
        lambda zero, day_index: coalesce(col("by_day")[day_index], zero),
    )
    return materialize(
        returns_by_symbol.withColumn("vector", vector)
        .where(size(array_distinct("vector")) > 1)
        .withColumn("centred", centred("vector"))
        .select("symbol", l2_normalize("centred").alias("profile"))
    )
