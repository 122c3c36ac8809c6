"""Parsing of the feeds' daily CSV files from a ``body`` column, with fields resolved by header name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions import csv_text
from donorlens.functions.dates import strict_date
from donorlens.functions.numbers import lenient_number, parse_count, sum_or_zero
from donorlens.functions.paths import CSV_SUFFIX
from donorlens.operators.combine import with_pushdown_barrier
from donorlens.operators.deliveries import (
    DELIVERY_KEY,
    filter_dated_deliveries,
    get_file_versions,
    filter_successful_downloads,
    with_bodies,
)
from donorlens.operators.ordering import with_previous_value
from donorlens.operators.trends import TOTAL_LABEL
from donorlens.sources.schemas import DAILY_TABLES, get_column_types
from donorlens.sources.scratch import materialize

DONATIONS_TABLE = "donations_state"
DONATIONS_FILE = DONATIONS_TABLE + CSV_SUFFIX


def _required_headers(table_name: Column) -> Column:
    """Return the names of a daily table's date, place and amount columns."""
    return F.coalesce(
        *[
            F.when(table_name == table, F.lit(list(get_column_types(table))))
            for table in DAILY_TABLES
        ]
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per data line, with the header ``width`` and required field indexes (``slots``)."""
    required_headers = _required_headers(F.col("table_name"))
    files_with_metadata = (
        files.withColumn("lines", csv_text.lines(F.col("body")))
        .withColumn("header", csv_text.header(F.col("lines")))
        .withColumns(
            {
                "width": F.size("header"),
                "slots": F.transform(
                    required_headers,
                    lambda name: F.array_position("header", name).cast("int") - 1,
                ),
                "is_strict": F.get(required_headers, 2) == "daily",
            }
        )
    )
    data_lines = F.slice("lines", 2, F.size("lines"))
    return files_with_metadata.select(
        "*", F.posexplode(data_lines).alias("index", "raw_line")
    ).drop("body", "lines", "header")


def parse_daily_files(files: DataFrame) -> DataFrame:
    """Parse files, given as ``table_name`` and ``body``, into typed rows. Other columns are passed through.

    Adds ``line_no``, ``raw_line``, ``date``, ``place``, ``amount`` and ``problem``. Dates and donation
    counts are parsed strictly, whereas a non-numeric new-donor count just becomes null. Rows that fail
    validation have a null ``date``, ``place`` and ``amount``.
    """
    raw_fields = _split_lines(files).withColumn(
        "fields", csv_text.split_raw_fields(F.col("raw_line"))
    )
    unquoted_fields = raw_fields.withColumns(
        {
            name: csv_text.unquote(F.get("fields", F.get("slots", index)))
            for index, name in enumerate(["date_text", "place_text", "amount_text"])
        }
    )
    amount_text = F.col("amount_text")
    is_strict = F.col("is_strict")
    parsed_columns = {
        "field_count": F.size("fields"),
        "date": strict_date(F.col("date_text")),
        "place": F.nullif("place_text", F.lit("")),
        "amount": F.when(is_strict, parse_count(amount_text)).otherwise(
            lenient_number(amount_text)
        ),
        "needs_amount": is_strict & (amount_text != ""),
    }
    parsed_lines = with_pushdown_barrier(
        unquoted_fields.withColumns(parsed_columns), *parsed_columns
    )
    problem = (
        F.when(F.array_contains("slots", -1), "header")
        .when(F.col("field_count") != F.col("width"), "fields")
        .when(F.col("date").isNull(), "date")
        .when(F.col("needs_amount") & F.col("amount").isNull(), "number")
    )
    return parsed_lines.withColumn("problem", problem).select(
        *files.drop("body").columns,
        (F.col("index") + 1).alias("line_no"),
        "raw_line",
        *[
            F.when(F.col("problem").isNull(), F.col(name)).alias(name)
            for name in ("date", "place", "amount")
        ],
        "problem",
    )


def filter_daily_file_downloads(downloads: DataFrame) -> DataFrame:
    """Return successful downloads whose URL ends in a daily table's filename, with the matching ``table_name``."""
    table_name = F.coalesce(
        *[
            F.when(F.col("raw_url").endswith(f"/{table}{CSV_SUFFIX}"), table)
            for table in DAILY_TABLES
        ]
    )
    return (
        filter_successful_downloads(downloads)
        .withColumn("table_name", table_name)
        .filter(F.col("table_name").isNotNull())
    )


def _parse_valid_donation_lines(files: DataFrame) -> DataFrame:
    """Parse donation files into ``date``, ``state`` and ``daily``, keeping only valid lines that have a state."""
    return (
        parse_daily_files(files.withColumn("table_name", F.lit(DONATIONS_TABLE)))
        .filter(F.col("place").isNotNull())
        .withColumns(
            {
                "state": F.col("place"),
                "daily": F.coalesce(F.col("amount").cast("long"), F.lit(0)),
            }
        )
    )


def build_feed_digests(
    files: DataFrame, year: int, total_label: str = TOTAL_LABEL
) -> DataFrame:
    """Summarize each feed's current donation file: the latest date, its donation count and the total for ``year``."""
    donation_files = files.filter(F.col("filename") == DONATIONS_FILE).select(
        *DELIVERY_KEY, "body"
    )
    metrics = (
        _parse_valid_donation_lines(donation_files.repartition(*DELIVERY_KEY))
        .filter(F.col("state") == total_label)
        .groupBy(*DELIVERY_KEY, "date")
        .agg(F.sum("daily").alias("donations"))
        .groupBy(DELIVERY_KEY)
        .agg(
            F.max("date").alias("latest_date"),
            F.max_by("donations", "date").alias("latest_count"),
            sum_or_zero("donations", where=F.year("date") == year).alias("year_total"),
        )
    )
    return (
        donation_files.drop("body")
        .join(metrics, DELIVERY_KEY, "left")
        .fillna(0, ["latest_count", "year_total"])
    )


def daily_revision_history(deliveries: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the counts added, revised or removed by each version of a feed's donation file, by date and state.

    Each pair of files is co-located before parsing, so the parsed lines are never shuffled. A file without the
    donation columns still counts as a version but has no lines to compare, so it is filtered out before the shuffle.
    """
    versions = materialize(
        get_file_versions(filter_dated_deliveries(deliveries), downloads)
        .filter(F.col("filename") == DONATIONS_FILE)
        .groupBy(*DELIVERY_KEY, "delivered_at")
        .agg(F.max("raw_url").alias("new_url"))
    )
    unpivoted_urls = F.stack(
        F.lit(2), F.lit(False), F.col("old_url"), F.lit(True), F.col("new_url")
    )
    versions_to_compare = (
        with_previous_value(
            versions, "feed_id", ["delivered_at", "sha"], "new_url", "old_url"
        )
        .filter(F.col("old_url") != F.col("new_url"))
        .select(*DELIVERY_KEY, unpivoted_urls.alias("is_new", "raw_url"))
    )
    candidate_downloads = downloads.filter(
        csv_text.may_have_columns(F.col("body"), get_column_types(DONATIONS_TABLE))
    )
    files = (
        with_bodies(versions_to_compare, candidate_downloads)
        .drop("raw_url")
        .repartition(*DELIVERY_KEY)
    )
    old_daily = F.col("old_daily")
    new_daily = F.col("new_daily")
    return (
        _parse_valid_donation_lines(files)
        .groupBy(*DELIVERY_KEY, "date", "state")
        .agg(
            F.sum(F.when(~F.col("is_new"), F.col("daily"))).alias("old_daily"),
            F.sum(F.when(F.col("is_new"), F.col("daily"))).alias("new_daily"),
        )
        .filter(~old_daily.eqNullSafe(new_daily))
        .withColumn(
            "change",
            F.when(old_daily.isNull(), "added")
            .when(new_daily.isNull(), "removed")
            .otherwise("revised"),
        )
    )
