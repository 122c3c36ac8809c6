"""The fetch job: store each feed's latest delivery if it is unprocessed and dated today."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.paths import is_csv
from donorlens.operators.deliveries import (
    DELIVERY_KEY,
    FILE_KEY,
    get_file_versions,
    classify_latest_deliveries,
    get_latest_versions,
    with_bodies,
)
from donorlens.session import run_concurrently
from donorlens.sources.flags import NewDataFlag
from donorlens.sources.incremental import AppendTable, KeyedTable
from donorlens.sources.schemas import get_schema_ddl
from donorlens.sources.scratch import materialize
from donorlens.sources.snapshots import VisitSnapshots
from donorlens.sources.tables import read_table

FILES_SCHEMA = "feed_id bigint, filename string, delivered_at timestamp_ntz, sha string, raw_url string, body string"


class FetchStore:
    """Persistent state of the fetch job: current feed files, visit log snapshots, progress and the new-data flag."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.files = KeyedTable(spark, f"{root}/files", FILES_SCHEMA, FILE_KEY)
        self.visit_log = VisitSnapshots(spark, f"{root}/visit_log")
        self.progress = AppendTable(
            spark, f"{root}/progress", get_schema_ddl("processed_deliveries")
        )
        self.flag = NewDataFlag(spark, f"{root}/flag")

    def superseded(self) -> list[str]:
        """List directories no future fetch or report reads. Excludes current files and each day's latest snapshot."""
        stores = (self.files, self.visit_log, self.progress, self.flag)
        return [directory for store in stores for directory in store.superseded()]


def fetch_latest_delivery(
    spark: SparkSession, data_dir: str, store_dir: str, today: date
) -> DataFrame:
    """Run one fetch and return each feed's outcome, with counts of CSV files listed and stored.

    A failed download leaves the previous version in place. Data is written first, then the flag is set, and
    progress is committed last, so an interrupted run is safe to retry.
    """
    store = FetchStore(spark, store_dir)
    downloads = read_table(spark, data_dir, "downloads")
    processed = read_table(spark, data_dir, "processed_deliveries").unionByName(
        store.progress.read()
    )
    is_fetched = F.col("outcome") == "fetched"
    csv_file_count = F.array_size(
        F.array_distinct(F.filter("files.filename", is_csv))
    ).cast("long")
    latest_deliveries = materialize(
        classify_latest_deliveries(
            read_table(spark, data_dir, "deliveries"), processed, today
        )
        .withColumn("files", F.when(is_fetched, F.col("files")))
        .withColumn("csv_files", F.coalesce(csv_file_count, F.lit(0)))
        .withColumn("data_fetched", F.col("csv_files") > 0)
    )
    any_fetched, has_new_data = latest_deliveries.agg(
        F.bool_or(is_fetched), F.bool_or("data_fetched")
    ).first()

    previous_batch = store.files.last_batch()
    if has_new_data:
        files = with_bodies(
            get_latest_versions(get_file_versions(latest_deliveries, downloads)),
            downloads,
        )
        run_concurrently(
            spark,
            lambda: store.files.upsert(files),
            lambda: store.visit_log.copy_from(data_dir, today),
        )
        store.flag.raise_for(latest_deliveries.filter("data_fetched"))
    if any_fetched:
        store.progress.append(latest_deliveries.filter(is_fetched))

    file_counts = (
        store.files.changes_after(previous_batch)
        .groupBy("feed_id")
        .agg(F.count("*").alias("stored_files"))
    )
    return (
        latest_deliveries.join(file_counts, "feed_id", "left")
        .fillna({"stored_files": 0})
        .select(*DELIVERY_KEY, "outcome", "csv_files", "stored_files", "data_fetched")
    )
