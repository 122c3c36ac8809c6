"""Ingest the delivery stream, maintain each feed's current files and publish its digest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators.deliveries import (
    DELIVERY_KEY,
    FILE_KEY,
    HTTP_OK,
    delivery_time,
    get_latest_versions,
    filter_successful_downloads,
    version_sort_key,
)
from donorlens.operators.feed_files import DONATIONS_FILE, build_feed_digests
from donorlens.session import run_concurrently
from donorlens.sources.filesystem import literal_path
from donorlens.sources.incremental import Batch, KeyedTable
from donorlens.sources.schemas import get_schema_ddl
from donorlens.sources.scratch import working_tables
from donorlens.streaming.downloads import DownloadLedger

_FILES_SCHEMA = (
    "feed_id bigint, filename string, delivered_at timestamp_ntz, sha string, raw_url string, "
    "body_bytes bigint, body string"
)
_DIGESTS_SCHEMA = "feed_id bigint, sha string, latest_date date, latest_count bigint, year_total bigint"


class IngestStore:
    """Ingestion tables: current ``files``, a ``ledger`` of listed files, ``rejected`` deliveries and ``digests``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.files = KeyedTable(spark, f"{root}/files", _FILES_SCHEMA, FILE_KEY)
        self.ledger = DownloadLedger(spark, root)
        self.rejected = KeyedTable(
            spark, f"{root}/rejected", get_schema_ddl("deliveries"), DELIVERY_KEY
        )
        self.digests = KeyedTable(
            spark, f"{root}/digests", _DIGESTS_SCHEMA, ["feed_id"]
        )

    def inventory(self) -> DataFrame:
        """Return each current file's delivery SHA, size and number of successfully downloaded versions."""
        downloaded = self.ledger.read().filter(F.col("status_code") == HTTP_OK)
        version_counts = downloaded.groupBy(FILE_KEY).agg(
            F.count_distinct("sha").alias("versions")
        )
        return (
            self.files.read()
            .join(version_counts, FILE_KEY)
            .select(*FILE_KEY, "sha", "body_bytes", "versions")
        )


def _upsert_files(files: KeyedTable, listings: DataFrame, batch: Batch) -> None:
    """Upsert downloads that are newer than the stored version, scanning only the source files that contain them."""
    spark = listings.sparkSession
    with working_tables(spark) as materialize:
        updates = materialize(
            get_latest_versions(
                listings.filter(F.col("status_code") == HTTP_OK), "source_file"
            )
            .join(
                files.read().select(*FILE_KEY, version_sort_key().alias("stored")),
                FILE_KEY,
                "left",
            )
            .filter(F.col("stored").isNull() | (version_sort_key() > F.col("stored")))
        )
        # Collects at most one path per ``downloads`` Parquet file, which the stream's source log already tracks.
        source_paths = updates.agg(F.collect_set("source_file")).first()[0]
        if source_paths:
            bodies = filter_successful_downloads(
                spark.read.schema(get_schema_ddl("downloads")).parquet(
                    *map(literal_path, source_paths)
                )
            )
            body_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).cast("long")
            files.upsert(
                updates.join(bodies, "raw_url").withColumn("body_bytes", body_bytes),
                batch,
            )


def ingest_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str
) -> IngestStore:
    """Ingest the deliveries and downloads that arrived since the last run, regardless of arrival order.

    A file is only ever replaced by a newer version. Files in ``downloads`` must not be moved or deleted.
    """
    store = IngestStore(spark, store_dir)

    def process_batch(deliveries: DataFrame, listings: DataFrame, batch: Batch) -> None:
        undated = deliveries.filter(delivery_time().isNull()).distinct()
        run_concurrently(
            spark,
            lambda: store.rejected.upsert(undated, batch),
            lambda: _upsert_files(store.files, listings, batch),
        )

    store.ledger.update(data_dir, process_batch)
    return store


def publish_digests(store: IngestStore, year: int) -> None:
    """Upsert digests for the feeds whose donations file has changed since digests were last published.

    Digests are committed with the ``files`` batch number, so a failure right after ingestion loses no updates.
    """
    changed_files = store.files.changes_after(store.digests.last_batch()).filter(
        F.col("filename") == DONATIONS_FILE
    )
    if not changed_files.isEmpty():
        store.digests.upsert(
            build_feed_digests(changed_files, year),
            Batch("files", store.files.last_batch()),
        )


def refresh_digests(
    spark: SparkSession, data_dir: str, store_dir: str, year: int
) -> DataFrame:
    """Ingest new deliveries, republish the affected digests, and return every feed's digest.

    A digest keeps the total for the ``year`` it was published with until its feed's next delivery.
    """
    store = ingest_deliveries(spark, data_dir, store_dir)
    publish_digests(store, year)
    return store.digests.read()
