"""Linear algebra on a small number of columns, for fitting per-group models."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    covar_pop,
    lit,
    sqrt,
    transform,
    try_divide,
)

from marketsift.functions import ColumnOrName, as_column


def dot(left: Sequence[ColumnOrName], right: Sequence[ColumnOrName]) -> Column:
    """Return the dot product of two vectors, each given as one column per element."""
    return reduce(
        operator.add,
        (as_column(a) * as_column(b) for a, b in zip(left, right, strict=True)),
    )


def array_sum(
    values: ColumnOrName, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Sum an array of doubles. ``finish`` can reuse the sum without recomputing it."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x, finish)


def centred(vector: ColumnOrName) -> Column:
    """Subtract an array's mean from each element."""
    return array_sum(
        vector, lambda total: transform(vector, lambda x: x - total / F.size(vector))
    )


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale an array to unit L2 norm."""

    def scale(sum_of_squares: Column) -> Column:
        return transform(vector, lambda x: try_divide(x, sqrt(sum_of_squares)))

    return array_sum(transform(vector, lambda x: x * x), scale)


def covariance_column_name(first: str, second: str) -> str:
    """Return the column name for the covariance of two variables."""
    return "cov_" + "_".join(sorted((first, second)))


def covariances(variables: Sequence[str]) -> list[Column]:
    """Return population covariance matrix aggregates, named by ``covariance_column_name``."""
    pairs = combinations_with_replacement(variables, 2)
    return [covar_pop(a, b).alias(covariance_column_name(a, b)) for a, b in pairs]


def solve_ridge(
    df: DataFrame,
    variables: Sequence[str],
    penalty: Column,
    rhs_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Solve (covariances + penalty * I) x = rhs for each row, writing x to ``output_cols``.

    A positive penalty makes the matrix positive definite, so Gauss-Jordan elimination needs no
    pivoting. Each step is a separate projection to avoid exponential growth of the expression tree.
    """
    size = len(variables)
    matrix = [
        [f"_cell_{row}_{column}" for column in range(size)] + [output_cols[row]]
        for row in range(size)
    ]
    system = dict(zip(output_cols, map(col, rhs_cols), strict=True))
    for row, first in enumerate(variables):
        system |= {
            matrix[row][column]: col(covariance_column_name(first, second))
            for column, second in enumerate(variables)
        }
        system[matrix[row][row]] += penalty

    solved_df = df.withColumns(system)
    for pivot in range(size):
        updates = {}
        for column in range(pivot + 1, size + 1):
            scaled = try_divide(matrix[pivot][column], matrix[pivot][pivot])
            updates |= {
                row[column]: col(row[column]) - col(row[pivot]) * scaled
                for row in matrix
            }
            updates[matrix[pivot][column]] = scaled
        solved_df = solved_df.withColumns(updates)
    return solved_df.select(*df.columns, *output_cols)
