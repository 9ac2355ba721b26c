"""Helpers for inspecting DataFrames and comparing them with DuckDB results on the same tables."""

import contextlib
import io
from collections.abc import Callable, Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from spokewind.sources import tables
from spokewind.statements import with_views


def run_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``; it may use the shared views."""
    with duckdb.connect() as conn:
        for name in tables.SCHEMAS:
            conn.read_parquet(tables.table_path(data_dir, name)).create_view(name)
        return conn.sql(with_views(query)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    actual, expected = (
        _sort_table(table, exact_cols, float_cols) for table in (actual, expected)
    )
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs:\n   got {actual_row}\nwanted {expected_row}"
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is None, x) for x in row]
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {data_type}")
    return [
        value for _, value in sorted(df.select("place", function(df.value)).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncating metadata."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _sort_table(
    table: pa.Table, exact_cols: list[str], float_cols: list[str]
) -> pa.Table:
    sort_keys = {name: table[name] for name in exact_cols}
    sort_keys |= {
        name: np.round(table[name].to_numpy() + np.pi, 6) for name in float_cols
    }
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return table.take(indices)
