"""Compare a query's result with SQL that DuckDB runs over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.sources.schemas import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return _as_arrow(data).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    # A non-round scale keeps short decimals away from rounding boundaries, where float error could reorder rows.
    rounded_keys = {
        n: pc.round(pc.multiply(table[n], 31415.9265))
        for n in table.column_names
        if n not in exact_keys
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(field.type):
            equal = np.isclose(left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9)
        else:
            equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(~(equal | both_null))
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, first {actual.take(mismatches[:1]).to_pylist()} "
            f"instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)
