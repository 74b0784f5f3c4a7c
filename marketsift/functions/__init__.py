"""Column expressions that use only Spark built-in functions and run in the JVM."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, it is typed when empty and avoids per-element JVM calls."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
