"""Test helpers for building small tables, comparing Spark results with DuckDB, and injecting job failures."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from donorlens.sources import filesystem, versions
from donorlens.sources.schemas import get_schema_ddl

_VISITS_SCHEMA = pa.schema(
    [("donor_id", pa.int64()), ("visit_date", pa.date32()), ("birth_date", pa.int32())]
)
_COMMIT_TYPE = pa.struct(
    [("author", pa.struct([("date", pa.string())])), ("message", pa.string())]
)
_FILES_TYPE = pa.list_(pa.struct([("filename", pa.string()), ("raw_url", pa.string())]))
SCHEMAS = {
    "visits": _VISITS_SCHEMA,
    "visits_earlier": _VISITS_SCHEMA,
    "donations_state": pa.schema(
        [("date", pa.date32()), ("state", pa.string()), ("daily", pa.int64())]
    ),
    "newdonors_state": pa.schema(
        [("date", pa.date32()), ("state", pa.string()), ("total", pa.string())]
    ),
    "donations_facility": pa.schema(
        [("date", "date32"), ("hospital", "string"), ("daily", "int64")]
    ),
    "newdonors_facility": pa.schema(
        [("date", "date32"), ("hospital", "string"), ("total", "string")]
    ),
    "deliveries": pa.schema(
        [
            ("sha", "string"),
            ("feed_id", "int64"),
            ("commit", _COMMIT_TYPE),
            ("files", _FILES_TYPE),
        ]
    ),
    "downloads": pa.schema(
        [("raw_url", "string"), ("status_code", "int32"), ("body", "string")]
    ),
    "polls": pa.schema(
        [
            ("poll_id", "int64"),
            ("feed_id", "int64"),
            ("polled_at", "timestamp[us]"),
            ("response", "string"),
        ]
    ),
    "processed_deliveries": pa.schema([("feed_id", "int64"), ("sha", "string")]),
}
_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def _create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(
        _create_arrow_table(table_name, rows), get_schema_ddl(table_name)
    )


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(table_name, rows), path)


def append_rows(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for table_name, rows in rows_by_table.items():
        write_parquet(
            data_dir / f"{table_name}.parquet" / f"{uuid4().hex}.parquet",
            table_name,
            rows,
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_rows(df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, within a floating-point tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under the directory, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


def _raise_interrupted(*_: object) -> None:
    raise InterruptedError("stopped by the test")


@contextmanager
def stopped_at(
    owner: object, name: str, stand_in: object = _raise_interrupted
) -> Iterator[None]:
    """Inject a failure into a function or method and assert that the enclosed job raises it."""
    with patch.object(owner, name, stand_in):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def _interrupt_at_marker(
    dir_pattern: str, is_written: bool
) -> AbstractContextManager[None]:
    def patched_touch(spark: SparkSession, path: str) -> None:
        should_interrupt = Path(path).parent.match(dir_pattern)
        if is_written or not should_interrupt:
            filesystem.touch(spark, path)
        if should_interrupt:
            _raise_interrupted()

    return stopped_at(versions, "touch", patched_touch)


def interrupt_before_marker(dir_pattern: str) -> AbstractContextManager[None]:
    """Interrupt the enclosed job after it writes data to a matching directory, but before the commit marker."""
    return _interrupt_at_marker(dir_pattern, is_written=False)


def interrupt_after_marker(dir_pattern: str) -> AbstractContextManager[None]:
    """Interrupt the enclosed job right after it writes the commit marker in a matching directory."""
    return _interrupt_at_marker(dir_pattern, is_written=True)
