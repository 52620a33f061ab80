"""Helpers for collecting and comparing query results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_type

from firstrung.definitions import build_definition_sql

# Make Spark plan small tables as it would large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Lower the AQE thresholds so a few thousand rows on one key count as a skewed partition.
SKEWED_DATA_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def create_duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `source_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(source_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run a job's reference SQL against the tables in `source_dir`."""
    return (
        create_duckdb_connection(source_dir)
        .sql(build_definition_sql(name))
        .to_arrow_table()
    )


def select_from_reference(
    name: str, source_dir: str, columns: str, clauses: str
) -> pa.Table:
    """Run a SELECT with the named reference SQL as its subquery."""
    query = f"SELECT {columns} FROM ({build_definition_sql(name)}) {clauses}"
    return create_duckdb_connection(source_dir).sql(query).to_arrow_table()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing doubles with a small tolerance."""
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"columns {actual.dtypes} instead of {expected_dtypes}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.14g}"))
    return (0,) if value is None else (1, value)


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return value == wanted
