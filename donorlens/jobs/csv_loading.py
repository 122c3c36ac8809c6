"""Jobs that load delivered CSV files into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.errors import MissingTableError
from donorlens.functions import csv_text
from donorlens.functions.paths import CSV_SUFFIX
from donorlens.operators.deliveries import (
    filter_dated_deliveries,
    get_file_versions,
    get_latest_versions,
    with_bodies,
)
from donorlens.operators.feed_files import (
    filter_daily_file_downloads,
    parse_daily_files,
)
from donorlens.operators.skew import spread_by_size
from donorlens.sources.schemas import DAILY_TABLES, get_column_types
from donorlens.sources.versions import VersionStore

_QUARANTINE = "quarantine"
_LINES_SCHEMA = (
    "raw_url string, line_no int, date date, state string, hospital string, daily bigint, total double, "
    "problem string, raw_line string, target string"
)
# Memory overhead per parsed line during the pre-write sort, excluding its text and URL.
_LINE_BYTES = 128


def _estimate_parsed_bytes() -> Column:
    """Estimate the in-memory size of a file's parsed rows, each of which includes the file's URL."""
    text_bytes = F.octet_length("body").cast("long")
    newline_count = text_bytes - F.octet_length(F.replace("body", F.lit("\n")))
    return text_bytes + newline_count * (F.octet_length("raw_url") + _LINE_BYTES)


class LoadedDailyFiles:
    """Four typed tables and a quarantine table, one partition each. ``raw_url`` identifies the file version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionStore(spark, root)

    def load(self, downloads: DataFrame) -> None:
        """Parse all downloaded daily files in a single pass and replace the previous load."""
        # Bodies expand to many times their stored size, and each task buffers all its lines to sort them by target.
        lines = parse_daily_files(
            spread_by_size(
                filter_daily_file_downloads(downloads),
                ["raw_url"],
                _estimate_parsed_bytes(),
            )
        )
        is_valid = F.col("problem").isNull()

        def cast_column(name: str, source_col: str, data_type: str) -> Column:
            tables = [
                table for table in DAILY_TABLES if name in get_column_types(table)
            ]
            return F.when(
                F.col("table_name").isin(tables), F.col(source_col).cast(data_type)
            ).alias(name)

        routed_lines = lines.select(
            "raw_url",
            "line_no",
            "date",
            cast_column("state", "place", "string"),
            cast_column("hospital", "place", "string"),
            cast_column("daily", "amount", "bigint"),
            cast_column("total", "amount", "double"),
            "problem",
            F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
            F.when(is_valid, F.col("table_name"))
            .otherwise(_QUARANTINE)
            .alias("target"),
        )
        with self._versions.publishing() as version_dir:
            routed_lines.write.partitionBy("target").parquet(version_dir)

    def table(self, name: str) -> DataFrame:
        """Return the valid rows of one daily table."""
        if name not in DAILY_TABLES:
            raise MissingTableError(f"'{name}' is not a daily table")
        return (
            self._stored()
            .filter(F.col("target") == name)
            .select("raw_url", "line_no", *get_column_types(name))
        )

    def quarantine(self) -> DataFrame:
        """Return the lines that failed validation, with their raw text."""
        return (
            self._stored()
            .filter(F.col("target") == _QUARANTINE)
            .select("raw_url", "line_no", "problem", "raw_line")
        )

    def all_lines(self) -> DataFrame:
        """Return the lines of all tables, including the quarantine, in a common schema."""
        place = F.coalesce("state", "hospital").alias("place")
        amount = F.coalesce("daily", "total").alias("amount")
        return self._stored().select(
            "raw_url", "line_no", "date", place, amount, "problem"
        )

    def _stored(self) -> DataFrame:
        return self._versions.spark.read.schema(_LINES_SCHEMA).parquet(
            self._versions.folder()
        )


class FeedCatalog:
    """A catalog of each feed's current top-level CSV files, exposed as tables named by file stem."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionStore(spark, root)

    def load(self, deliveries: DataFrame, downloads: DataFrame) -> None:
        """Replace the catalog with the latest downloadable version of every file."""
        filename = F.col("filename")
        versions = get_file_versions(
            filter_dated_deliveries(deliveries), downloads
        ).filter(~filename.contains("/"))
        files = with_bodies(get_latest_versions(versions), downloads).withColumn(
            "lines", csv_text.lines(F.col("body"))
        )
        self._versions.write(
            files.select(
                "feed_id",
                F.left(filename, F.length(filename) - len(CSV_SUFFIX)).alias(
                    "table_name"
                ),
                F.coalesce(csv_text.header(F.col("lines")), F.array()).alias("header"),
                F.greatest(F.size("lines") - 1, F.lit(0))
                .cast("long")
                .alias("row_count"),
                "body",
            )
        )

    def listing(self) -> DataFrame:
        """Return each table's column names and row count without reading file bodies."""
        column_names = F.array_join("header", "|").alias("column_names")
        return self._versions.read().select(
            "feed_id", "table_name", column_names, "row_count"
        )

    def table(self, feed_id: int, table_name: str) -> DataFrame:
        """Read a file as string columns, with null for empty or missing fields. Raise if the table does not exist."""
        file_df = self._versions.read().filter(
            (F.col("feed_id") == feed_id) & (F.col("table_name") == table_name)
        )
        header_row = file_df.select("header").first()
        if header_row is None:
            raise MissingTableError(f"Feed {feed_id} has no table '{table_name}'")
        lines = file_df.select(
            F.posexplode(csv_text.lines(F.col("body"))).alias("index", "line")
        ).filter("index > 0")
        return lines.select(
            csv_text.split_raw_fields(F.col("line")).alias("fields")
        ).select(
            [
                F.nullif(
                    csv_text.unquote(F.get("fields", field_index)), F.lit("")
                ).alias(name)
                for field_index, name in enumerate(header_row.header)
            ]
        )
