"""Read and write CSV files with headers. Columns are always resolved by name, not by position."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.dates import strict_date
from donorlens.functions.paths import CSV_SUFFIX
from donorlens.sources.filesystem import list_stems_with_suffix
from donorlens.sources.schemas import require_columns

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory as one CSV file per partition, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, with all columns as strings.

    A record with too few or too many fields fails the job. ``multi_line`` allows line breaks inside
    quoted fields, but prevents Spark from splitting a file across tasks.
    """
    validation_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    return spark.read.options(
        **_CSV_OPTIONS, **validation_options, multiLine=multi_line
    ).csv(path)


def _cast_or_raise(name: str, data_type: str) -> Column:
    raw_value = F.col(name)
    if data_type == "string":
        return raw_value
    error_message = F.concat(
        F.lit(f"Column '{name}' holds text that is no {data_type}: "), raw_value
    )
    parsed_value = (
        strict_date(raw_value) if data_type == "date" else raw_value.try_cast(data_type)
    )
    return F.when(
        raw_value.isNotNull(), F.coalesce(parsed_value, F.raise_error(error_message))
    ).alias(name)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Read and cast the given columns. Invalid values fail the job; dates must be ``yyyy-MM-dd``."""
    raw_df = read_csv_text(spark, path, multi_line)
    require_columns(raw_df, path, *column_types)
    return raw_df.select(
        [_cast_or_raise(name, data_type) for name, data_type in column_types.items()]
    )


def read_csv_folder(
    spark: SparkSession, directory: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Return a lazy DataFrame of string columns for each top-level ``.csv`` in the directory, keyed by file stem."""
    return {
        name: read_csv_text(spark, f"{directory}/{name}{CSV_SUFFIX}", multi_line)
        for name in list_stems_with_suffix(spark, directory, CSV_SUFFIX)
    }
