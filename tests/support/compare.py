"""Compare results regardless of row order, allowing only for floating-point rounding."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "ledger",
    "ledger_raw",
    "chart_payloads",
    "eod_prices",
    "securities",
    "refresh_requests",
)

RELATIVE_TOLERANCE = 1e-9
# Profits are differences of large sums, so values near zero inherit those sums' rounding error.
MONEY_TOLERANCE = 1e-5
RATIO_TOLERANCE = 1e-11


def run_sql(sql: str, snapshot_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB over a snapshot's tables."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{snapshot_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns in order and the same rows in any order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"columns are {actual.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        expected_values = expected[name].cast(actual[name].type)
        if name in float_columns:
            is_money = name.endswith(("_qc", "_gc")) and not name.startswith("return")
            atol = MONEY_TOLERANCE if is_money else RATIO_TOLERANCE
            matches = np.isclose(
                actual[name], expected_values, RELATIVE_TOLERANCE, atol, equal_nan=True
            )
            matches &= np.equal(actual[name].is_null(), expected_values.is_null())
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected_values.to_pylist()
                    )
                ]
            )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, such as\n"
                f"{actual.take(first_mismatch).to_pylist()}\ninstead of {expected_values.take(first_mismatch).to_pylist()}"
            )
