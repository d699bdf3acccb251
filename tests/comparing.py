"""Helpers for order-insensitive result comparison and query plan inspection."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.exports import ALL_EXPORTS, CALL_OUTCOMES, CALL_POSTS


@cache
def raw_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for source in (*ALL_EXPORTS, CALL_OUTCOMES, CALL_POSTS):
        connection.read_parquet(f"{data_dir}/{source.name}.parquet").create_view(
            source.name
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and all other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = raw_tables(data_dir).sql(query)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def _normalise_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
    return _normalise_value(a) == _normalise_value(b) and type(a) is type(b)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [(value is None, _normalise_value(value)) for value in row],
    )


def get_shuffled_columns(plans: list[str]) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the formatted plans."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput .*", "\n".join(plans))
    return [set(re.findall(r"(\w+)#\d+", line)) for line in inputs]


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        get_physical_plan(df, "formatted"),
    )
    assert row_counts, "the plan shows no finished shuffle"
    return round(sum(map(float, row_counts)))
