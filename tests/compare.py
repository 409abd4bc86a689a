"""Helpers for order-insensitive row comparison, query plan checks and DuckDB reference queries."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples of Python values."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual = sorted(
        table_to_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and (
            actual_row == expected_row or all(map(_is_close, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs.

    Single-partition shuffles are allowed only directly after a partial aggregation.
    """
    plan = physical_plan(df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    for line, next_line in pairwise(plan.splitlines()):
        assert "SinglePartition" not in line or "functions=[partial_" in next_line


@contextmanager
def only_plans_that_scale() -> Iterator[None]:
    """Run :func:`assert_scalable_plan` on every DataFrame the block checkpoints, writes or collects."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            assert_scalable_plan(df)
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                ClassicDataFrame, name, with_plan_check(getattr(ClassicDataFrame, name))
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_check(ClassicDataFrame.write.fget)),
        )
        yield


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).replace("Etc/", "")) for field in table.schema]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [(0,) if value is None else (1, value) for value in row]
