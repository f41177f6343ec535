"""Compare a DataFrame with a SQL query that DuckDB evaluates over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpace.definitions import get_sql_definition

# Doubles that are copied, or computed by a fixed formula, must match bit for bit.
EXACT_DOUBLE_COLUMNS = {"velocidade_medida", "velocidade_media"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(get_sql_definition(name), data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, including duplicates, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    approx_columns = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) and f.name not in EXACT_DOUBLE_COLUMNS
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=lambda name: name in approx_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in approx_columns:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif actual[name] != expected[name]:
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"first difference in {name}:\n  actual   {actual_row}\n  expected {expected_row}"
            )


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL definition and return its result as input for a brute-force check."""
    return run_sql(get_sql_definition(name), data_dir).to_pandas()
