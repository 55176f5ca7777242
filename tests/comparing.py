"""Compare Spark results with DuckDB or brute-force reference results computed from the same input."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "observations",
    "csv_lines",
    "topic_messages",
    "stored_points",
    "point_writes",
    "repaired_bodies",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that the tables have the same schema and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_quantile(estimate: float, quantile: float, values: Sequence[float]) -> None:
    """Assert that the estimate's rank among `values` is within one percentage point of the requested quantile."""
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values) <= (quantile + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.01) * len(values) - 1
    )


def _column_types(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    """Sort by non-float columns first, so that rounding differences cannot misalign rows."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.12g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
