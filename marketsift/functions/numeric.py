"""Numeric expressions that return null instead of raising on missing or invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    least,
    lit,
    regexp_extract,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from marketsift.functions import ColumnOrName, as_column

COMPARISON_DECIMALS = 6

# Spark's built-in cast would also accept Java literals such as "1d" and "0x1p3".
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PART = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    return when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, truncating any fractional part."""
    integer_part = regexp_extract(text, _INTEGER_PART, 1)
    # A double loses precision, so it is only used to guard the decimal cast from extreme exponents.
    magnitude = F.abs(parse_double(text))
    decimal_value = (
        when(magnitude < 0.5, lit("0"))
        .when(magnitude < 1e19, text)
        .try_cast("decimal(38,19)")
    )
    return coalesce(
        *(number.try_cast("bigint") for number in (text, integer_part, decimal_value))
    )


def rounded(value: ColumnOrName, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round a double so that floating-point summation error does not affect comparisons.

    Spark's ``round`` uses BigDecimal and is several times slower.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def is_true(flag: ColumnOrName) -> Column:
    """Return a boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def meets_threshold(value: ColumnOrName, threshold: float) -> Column:
    """Check whether the rounded value is at least the threshold; false for null."""
    return is_true(rounded(value) >= threshold)


def capped(value: ColumnOrName, cap: float) -> Column:
    """Apply an upper bound, treating null as 0. ``least`` alone would return the cap for null."""
    return least(coalesce(value, lit(0.0)), lit(cap))


def simple_return(price: ColumnOrName, previous_price: ColumnOrName) -> Column:
    """Return the price change as a fraction of the previous price."""
    return try_divide(as_column(price) - as_column(previous_price), previous_price)


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the change relative to ``abs(base)``, so a rise from a negative base is positive."""
    return try_divide(as_column(value) - as_column(base), F.abs(base))


def zscore(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the z-score, or null when the standard deviation is 0."""
    return try_divide(as_column(value) - as_column(mean), stddev)


def deviation(value: ColumnOrName) -> Column:
    """Aggregate: the population standard deviation, exactly 0 when all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: the Pearson correlation of non-null pairs; null if either side is constant."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return try_divide(covar_pop(x, y), deviation(x) * deviation(y))
