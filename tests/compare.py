"""Helpers for comparing Spark results with DuckDB SQL over the same data directory."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql``."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))
