"""Helpers for running reference SQL in DuckDB and comparing tables, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketsift.plans import sql
from marketsift.sources.schemas import INPUT_TABLES


def run_sql(
    statement: str, folder: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run SQL over the input tables in ``folder``. Entries in ``tables`` override them by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES.keys() - tables.keys() if folder else ():
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(
    name: str, folder: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run the named query's reference SQL and return the result."""
    return run_sql(sql.build_statement(name), folder, **tables)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing floats within ``tolerance``."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(expected_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        if not matches.all():
            mismatch_index = int(matches.argmin())
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, such as\n"
                f"{actual.slice(mismatch_index, 1).to_pylist()[0]}\nexpected\n"
                f"{expected.slice(mismatch_index, 1).to_pylist()[0]}"
            )
