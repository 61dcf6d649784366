"""Helpers for comparing Spark query results against DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from tallyback.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


@contextmanager
def run_queries(request, queries, spark, data_dir: str, one_at_a_time=()):
    """Run the selected tests' queries concurrently and yield their futures, keyed by query name."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_names = {callspec.params.get("name") for callspec in callspecs if callspec}
    parallel_pool = ThreadPoolExecutor(5)
    serial_pool = ThreadPoolExecutor(1)

    def submit_query(name: str):
        pool = serial_pool if name in one_at_a_time else parallel_pool
        return pool.submit(lambda: queries[name](spark, data_dir).toArrow())

    yield {name: submit_query(name) for name in queries if name in selected_names}
    for pool in (parallel_pool, serial_pool):
        pool.shutdown(cancel_futures=True)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not affect the order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
