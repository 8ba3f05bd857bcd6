"""Test helpers for building small tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.sources.schemas import TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}


def write_rows(data_dir, table: TableSpec, rows):
    """Write dict rows to the table's Parquet file in ``data_dir``."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    path = Path(data_dir, f"{table.name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def run_sql(data_dir, query) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def records(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [tuple(map(_strip_timezone, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=_sort_key)


def to_pandas(df: DataFrame):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _comparable_schema(actual) == _comparable_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(records(actual), records(expected)):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} in {actual.column_names}"


def apply_column_function(spark, function, values, data_type="string") -> list:
    """Apply a single-column function to ``values`` and return the results as a list."""
    result_df = create_local_dataframe(spark, zip(values), f"x {data_type}").select(
        function(F.col("x"))
    )
    return [
        _strip_timezone(value) for value in result_df.toArrow().column(0).to_pylist()
    ]


@contextmanager
def side_by_side(spark, calls):
    """Run jobs concurrently and yield a dict of futures that resolve to Arrow tables.

    ``calls`` maps each key to ``(job, *args)``. On small tables, Spark scheduling overhead
    dominates the runtime, so jobs benefit from running concurrently.
    """

    def run_job(job, *args):
        return job(spark, *args).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {key: pool.submit(run_job, *call) for key, call in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override config values on the shared Spark session."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _comparable_schema(table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    rounded = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    return got == wanted
