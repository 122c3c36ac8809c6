"""Sets of named result tables that are published atomically."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from donorlens.errors import MissingTableError
from donorlens.sources.filesystem import exists, list_stems_with_suffix
from donorlens.sources.versions import VersionStore

_TABLE_SUFFIX = ".parquet"


class Report:
    """The output tables of a single report run."""

    def __init__(self, spark: SparkSession, report_dir: str) -> None:
        self.spark = spark
        self.folder = report_dir
        self._written: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by its Parquet files, for use by downstream tables."""
        df.write.parquet(self._path(name))
        self._written[name] = self.spark.read.schema(df.schema).parquet(
            self._path(name)
        )
        return self._written[name]

    def table_names(self) -> list[str]:
        """Return the table names in sorted order."""
        return list_stems_with_suffix(self.spark, self.folder, _TABLE_SUFFIX)

    def table(self, name: str) -> DataFrame:
        """Return the named table, or raise ``MissingTableError`` if it does not exist."""
        if name in self._written:
            return self._written[name]
        if not exists(self.spark, self._path(name)):
            raise MissingTableError(
                f"The report in {self.folder} has no table '{name}'"
            )
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}{_TABLE_SUFFIX}"


@contextmanager
def publishing_report(spark: SparkSession, output_dir: str) -> Iterator[Report]:
    """Yield an empty report that replaces the current one only if the context exits without an error."""
    with VersionStore(spark, output_dir).publishing() as report_dir:
        yield Report(spark, report_dir)


def get_current_report(spark: SparkSession, output_dir: str) -> Report:
    """Return the latest report published in ``output_dir``."""
    return Report(spark, VersionStore(spark, output_dir).folder())
