"""Helpers for comparing job output with reference SQL run by DuckDB on the same files."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``source_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(source_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(source_dir, sql).to_pylist()]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(records) -> list[tuple]:
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = df.toArrow(), run_sql(source_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, allowing floating-point rounding in the last column."""
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [r[-1] for r in actual], [r[-1] for r in expected], rtol=1e-9
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, reflecting any execution so far."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
