"""The delivery manifest: which files the feeds have published, and which version of each is current.

Versions are selected using only URLs and status codes. File bodies are joined last, to the selected versions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions import paths
from donorlens.functions.dates import strict_utc_time
from donorlens.sources.scratch import materialize

HTTP_OK = 200
DELIVERY_KEY = ["feed_id", "sha"]
FILE_KEY = ["feed_id", "filename"]


def delivery_time() -> Column:
    """Parse the delivery timestamp in UTC, returning null if it is invalid or not in the expected format."""
    return strict_utc_time(F.col("commit.author.date"))


def filter_dated_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a valid timestamp, parsed as ``delivered_at``. Duplicates are kept."""
    timestamped = deliveries.select(
        *DELIVERY_KEY, delivery_time().alias("delivered_at"), "files"
    )
    return timestamped.filter(F.col("delivered_at").isNotNull())


def explode_csv_listings(dated_deliveries: DataFrame) -> DataFrame:
    """Explode each dated delivery's file list into one row per CSV entry, with its ``raw_url``."""
    return dated_deliveries.select(
        *DELIVERY_KEY, "delivered_at", F.inline("files")
    ).filter(paths.is_csv(F.col("filename")))


def filter_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the URL and ``body`` of each successful download."""
    return downloads.filter(F.col("status_code") == HTTP_OK).select("raw_url", "body")


def get_file_versions(dated_deliveries: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the listed CSV files that were downloaded successfully. Assumes at most one download per URL."""
    return explode_csv_listings(dated_deliveries).join(
        filter_successful_downloads(downloads).select("raw_url"), "raw_url"
    )


def version_sort_key(*extra_columns: str) -> Column:
    """Build a struct that orders file versions by delivery time, then SHA, then URL."""
    return F.struct("delivered_at", "sha", "raw_url", *extra_columns)


def get_latest_versions(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each file per feed, including ``extra_columns``."""
    latest_version = F.max(version_sort_key(*extra_columns)).alias("newest")
    return versions.groupBy(FILE_KEY).agg(latest_version).select(*FILE_KEY, "newest.*")


def get_download_statuses(listings: DataFrame) -> DataFrame:
    """Return each listed file's download ``status`` and ``needs_retry`` flag.

    A pending or failed download needs a retry unless the same or a newer version has been downloaded.
    """
    sort_key = F.struct("delivered_at", "sha")
    status = (
        F.when(F.isnull("raw_url"), "no_address")
        .when(F.isnull("status_code"), "pending")
        .when(F.col("status_code") != HTTP_OK, "failed")
        .otherwise("downloaded")
    )
    latest_downloads = (
        listings.filter(F.col("status_code") == HTTP_OK)
        .groupBy(FILE_KEY)
        .agg(F.max(sort_key).alias("newest"))
    )
    needs_retry = status.isin("pending", "failed") & (
        F.isnull("newest") | (F.col("newest") < sort_key)
    )
    return listings.join(latest_downloads, FILE_KEY, "left").select(
        *DELIVERY_KEY,
        "filename",
        "raw_url",
        "status_code",
        status.alias("status"),
        needs_retry.alias("needs_retry"),
    )


def with_bodies(versions: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add each version's ``body``.

    The versions are materialized first so that Spark has accurate size statistics. If they fit under the broadcast
    threshold, as an hourly batch does, the bodies are not shuffled; otherwise Spark falls back to a shuffle join.
    """
    return materialize(versions).join(filter_successful_downloads(downloads), "raw_url")


def clean_processed_deliveries(processed: DataFrame) -> DataFrame:
    """Trim any whitespace around the stored SHAs and deduplicate the processed deliveries."""
    return processed.select(
        "feed_id", F.btrim("sha", F.lit(" \t\r\n")).alias("sha")
    ).distinct()


def build_delivery_file_index(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery file entry with a non-null filename, along with its path and URL components."""
    filename = F.col("file.filename")
    return (
        deliveries.dropDuplicates(DELIVERY_KEY)
        .select(*DELIVERY_KEY, F.posexplode("files").alias("index", "file"))
        .filter(filename.isNotNull())
        .select(
            *DELIVERY_KEY,
            (F.col("index") + 1).alias("position"),
            filename,
            paths.stem(filename).alias("stem"),
            paths.extension(filename).alias("extension"),
            paths.is_csv(filename).alias("is_csv"),
            paths.url_name(F.col("file.raw_url")).alias("url_name"),
        )
    )


def select_new_files(
    deliveries: DataFrame, processed: DataFrame, today: date
) -> DataFrame:
    """Return the download backlog: the CSV files of all unprocessed deliveries, regardless of age."""
    delivered_on = F.to_date("delivered_at")
    return (
        explode_csv_listings(filter_dated_deliveries(deliveries))
        .filter(F.col("raw_url").isNotNull())
        .select(
            *DELIVERY_KEY, "filename", "raw_url", delivered_on.alias("delivered_on")
        )
        .distinct()
        .join(clean_processed_deliveries(processed), DELIVERY_KEY, "left_anti")
        .withColumn("is_today", F.col("delivered_on") == today)
    )


def classify_latest_deliveries(
    deliveries: DataFrame, processed: DataFrame, today: date
) -> DataFrame:
    """Return each feed's latest delivery with its ``outcome``: ``processed``, ``stale`` or to be ``fetched``."""
    latest_delivery = F.max_by(
        F.struct("sha", "delivered_at", "files"), F.struct("delivered_at", "sha")
    )
    outcome = (
        F.when(F.col("is_processed"), "processed")
        .when(F.to_date("delivered_at") != today, "stale")
        .otherwise("fetched")
    )
    return (
        filter_dated_deliveries(deliveries)
        .groupBy("feed_id")
        .agg(latest_delivery.alias("newest"))
        .select("feed_id", "newest.*")
        .join(
            clean_processed_deliveries(processed).withColumn(
                "is_processed", F.lit(True)
            ),
            DELIVERY_KEY,
            "left",
        )
        .withColumn("outcome", outcome)
        .drop("is_processed")
    )
