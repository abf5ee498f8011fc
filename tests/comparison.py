"""Helpers for comparing results regardless of row order and running DuckDB queries."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridmargin.plans.sql import build_shared_ctes

TABLES = (
    "fb_domain",
    "domain_revisions",
    "spot_prices",
    "link_domain",
    "spot_file_lines",
    "link_file_lines",
    "zone_groups",
    "zone_targets",
)


def run_sql(data_dir: Path | str, statement: str) -> list[dict]:
    """Run a statement in an in-memory DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()


def select(data_dir: Path | str, query: str) -> list[dict]:
    """Run a query that can reference the shared CTEs, such as `sound` and `first_prices`."""
    return run_sql(data_dir, f"{build_shared_ctes()}SELECT * FROM ({query})")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in sorted(rows, key=_null_safe_sort_key)]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns match in name and order, and rows match within float tolerance."""
    left, right = (
        sorted(
            collect_dicts(side) if isinstance(side, DataFrame) else side,
            key=_floats_last_sort_key,
        )
        for side in (actual, expected)
    )
    for got, wanted in zip(left, right, strict=False):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} is not {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _null_safe_sort_key(row: dict) -> list:
    return [(value is not None, value) for value in row.values()]


def _floats_last_sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
