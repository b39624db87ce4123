"""Compare Spark results against DuckDB reference queries run on the same tables."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cartload.catalogue import all_queries


def get_reference_queries() -> dict[str, str]:
    """Return the reference SQL for each query that has one, keyed by query name.

    The SQL is the uppercase constant of the same name in the package's ``duckdb_sql`` module.
    """
    statements = {}
    for name, query in all_queries().items():
        package = query.__module__.rpartition(".")[0]
        if package != "cartload.learning":
            statements[name] = getattr(
                import_module(f"{package}.duckdb_sql"), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` and return the result as a list of tuples."""
    return list(
        zip(*[column.to_pylist() for column in run_sql(sql, data_dir)], strict=True)
    )


def fetch_sql_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` and return the result as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``sql``, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removesuffix("_view")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
