"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from donorlens.errors import InputsChangedError, MissingTableError
from donorlens.functions.paths import CSV_SUFFIX
from donorlens.sources.csv_files import read_csv
from donorlens.sources.filesystem import exists, is_directory
from donorlens.sources.schemas import (
    DAILY_TABLES,
    enforce_schema,
    get_column_types,
    get_schema_ddl,
)

_PARQUET_SUFFIXES = (".parquet", "")


def _resolve_table_filename(
    spark: SparkSession, data_dir: str, table: str, suffixes: Iterable[str]
) -> str:
    for suffix in suffixes:
        if exists(spark, f"{data_dir}/{table}{suffix}"):
            return table + suffix
    raise MissingTableError(f"Table '{table}' is not in {data_dir}")


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the table's path, trying ``NAME.parquet``, then ``NAME``, then ``NAME.csv`` (daily tables only)."""
    suffixes = (
        (*_PARQUET_SUFFIXES, CSV_SUFFIX) if table in DAILY_TABLES else _PARQUET_SUFFIXES
    )
    return f"{data_dir}/{_resolve_table_filename(spark, data_dir, table, suffixes)}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Raises on a missing table, missing column or type mismatch."""
    path = resolve_table_path(spark, data_dir, table)
    if path.endswith(CSV_SUFFIX):
        return read_csv(spark, path, get_column_types(table))
    return enforce_schema(spark.read.parquet(path), table)


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visit log."""
    return read_table(spark, data_dir, "visits")


def read_daily_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four daily tables into a dict keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in DAILY_TABLES}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet file or an optionally partitioned directory as a stream."""
    reader = (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    if is_directory(spark, path):
        return reader.parquet(path)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    parent_dir, _, filename = path.rpartition("/")
    return reader.parquet(f"{parent_dir or '.'}/{{{filename}}}")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a Parquet table with its declared schema, treating each new file as new data.

    A stream would read a missing column as nulls, so the schema is validated first if the table has any files.
    """
    path = f"{data_dir}/{_resolve_table_filename(spark, data_dir, table, _PARQUET_SUFFIXES)}"
    if spark.read.schema(get_schema_ddl(table)).parquet(path).inputFiles():
        enforce_schema(spark.read.parquet(path), table)
    return enforce_schema(
        read_parquet_stream(spark, path, get_schema_ddl(table), files_per_batch), table
    )


def get_file_fingerprints(spark: SparkSession, paths: list[str]) -> set[int]:
    """Return a hash of each file's path, size and modification time, without reading its contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return {
        row[0]
        for row in files.select(
            F.xxhash64("path", "length", "modificationTime")
        ).collect()
    }


@contextmanager
def pinned_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the tables by name, pinned to their current files. Files added during the block are ignored.

    Raises ``InputsChangedError`` on exit if a pinned file was modified or deleted.
    """
    paths = [resolve_table_path(spark, data_dir, table) for table in tables]
    initial_fingerprints = get_file_fingerprints(spark, paths)
    # A DataFrame lists its input files only once, at creation.
    yield {table: read_table(spark, data_dir, table) for table in tables}
    if not initial_fingerprints <= get_file_fingerprints(spark, paths):
        raise InputsChangedError(
            f"Files in {data_dir} changed while they were being read"
        )
