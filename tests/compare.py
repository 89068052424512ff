"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, registering each Parquet file in `data_dir` as a view named after it."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    non_key_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        f.name
        for f in table.schema
        if not any(check(f.type) for check in non_key_checks)
    ]
    return (
        table.sort_by([(key, "ascending") for key in sort_keys]) if sort_keys else table
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-10
) -> None:
    """Assert that column names, types, nulls and values match, with a tolerance for floats."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-8, atol, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
